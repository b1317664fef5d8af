"""Decoding raw request messages into a phone number and shard, or a rejection.

A body is accepted when, ignoring surrounding JSON white space, it is exactly one JSON
object whose key ``"number"`` (exact case; the last one wins when repeated) holds a JSON
integer or a string of the form ``[1-9][0-9]*`` that fits a signed 64-bit integer.
Everything is decided with built-in JSON functions on the JVM:

* the body is parsed as the first value of an array that ends with the body's own digest, so
  trailing text, closing brackets, truncation, several values and an empty body all fail;
* ``json_object_keys`` tells a missing key from a null value;
* ``from_json`` reads the value as text, the last duplicate key winning; numbers come back
  in canonical form, so only integers and matching strings can pass the digit pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialsense.operators.contacts import shard_of

# Strict JSON: no single quotes, NaN / Infinity, comments or leading zeros.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "maxNumLen": "2147483647",
}
MAX_LONG_TEXT = "9223372036854775807"

# Rejection categories, in the order they are tested.
REASONS = ("invalid_json", "not_object", "missing_number", "null_number", "out_of_range", "bad_format")


def _trim_json_space(body: Column) -> Column:
    return F.regexp_replace(body, r"^[ \t\n\r]+|[ \t\n\r]+$", "")


def _parsed(df: DataFrame, body: str) -> DataFrame:
    """Add the parse results: one JSON parse per question, each evaluated once per row."""
    text = F.col("_text")
    values = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]')), "array<string>", STRICT_JSON)
    staged = df.withColumn("_text", _trim_json_space(F.col(body))).withColumn("_values", values)
    whole = (F.size("_values") == 2) & (F.get("_values", F.lit(1)) == F.md5(text))
    valid = F.coalesce(whole, F.lit(False)) & ~F.coalesce(text.startswith("\ufeff"), F.lit(False))
    staged = staged.withColumn("_valid", valid)
    is_object = F.col("_valid") & text.startswith("{")
    staged = staged.withColumn("_object", is_object)
    obj = F.when(F.col("_object"), text)
    return staged.select(
        "*",
        F.coalesce(F.array_contains(F.json_object_keys(obj), "number"), F.lit(False)).alias("_has_key"),
        F.from_json(obj, "number string", STRICT_JSON)["number"].alias("_raw"))


def _reason(raw: Column) -> Column:
    digits = raw.rlike(r"\A[1-9][0-9]*\z")
    in_range = (F.length(raw) < 19) | ((F.length(raw) == 19) & (raw <= F.lit(MAX_LONG_TEXT)))
    return (F.when(~F.col("_valid"), F.lit("invalid_json"))
            .when(~F.col("_object"), F.lit("not_object"))
            .when(~F.col("_has_key") & raw.isNull(), F.lit("missing_number"))
            .when(raw.isNull(), F.lit("null_number"))
            .when(digits & ~in_range, F.lit("out_of_range"))
            .when(~digits, F.lit("bad_format")))


def decode_requests(requests: DataFrame, keep_body: bool = False) -> DataFrame:
    """One row per request row: request_id, received_at, number, shard, accepted, reject_reason."""
    parsed = _parsed(requests, "body")
    reasoned = parsed.withColumn("reject_reason", _reason(F.col("_raw")))
    number = F.when(F.col("reject_reason").isNull(), F.col("_raw").try_cast("long"))
    out = reasoned.withColumn("number", number)
    decoded = out.select("request_id", "received_at", *(["body"] if keep_body else []),
                         "number", shard_of(F.col("number")).alias("shard"),
                         F.col("reject_reason").isNull().alias("accepted"), "reject_reason")
    # One-row generator as an optimiser barrier: a later filter on accepted / reject_reason
    # would otherwise be pushed below the projection with the JSON parsing inlined into it,
    # parsing every body twice.
    return decoded.select(F.inline(F.array(F.struct(*decoded.columns))))


def accepted_requests(decoded: DataFrame) -> DataFrame:
    return decoded.where("accepted").select("request_id", "received_at", "number", "shard")


def rejected_requests(decoded: DataFrame) -> DataFrame:
    """The quarantine side: rejected rows with their reason (and body when kept)."""
    return decoded.where(~F.col("accepted")).drop("number", "shard", "accepted")


def reject_reason_summary(decoded: DataFrame) -> DataFrame:
    """Rejected rows per first broken rule, with distinct request ids."""
    return (decoded.where(~F.col("accepted")).groupBy(F.col("reject_reason").alias("category"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("request_id").alias("n_ids")))


def requests_per_number(decoded: DataFrame) -> DataFrame:
    """Request pressure per accepted number, redeliveries included."""
    return (decoded.where("accepted").groupBy("number")
            .agg(F.count(F.lit(1)).alias("n_requests"), F.countDistinct("request_id").alias("n_ids"),
                 F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")))
