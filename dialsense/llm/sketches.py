"""Fingerprint texts by the least hashes of their word shingles.

A sketch is the sorted array of the K least distinct hashes of all runs of five words. The sketch of two
texts together comes from their sketches alone, so parts can be merged in any order, and sketches tell how
much two texts resemble or contain one another and how many distinct shingles a text has.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialsense.llm.common import read_documents, row_key, stored, words_of

#: Hashes in a sketch, and words in a shingle.
K, SHINGLE = 128, 5
#: Documents in one ordered range when texts are compared with their neighbours.
PER_RANGE = 4_000
#: Most quantiles that bound such ranges.
MOST_BOUNDS = 1_000


def _both(hashes: str, others: str, apart: int) -> Column:
    """The joint hash of each of ``hashes`` and the one of ``others`` that many places later, where there is one."""
    pairs = F.greatest(F.size(others) - apart, F.lit(0))
    return F.zip_with(F.slice(hashes, F.lit(1), pairs), F.slice(others, F.lit(apart + 1), pairs), lambda a, b: F.xxhash64(a, b))


def with_sketch(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the sketch of column ``text`` as array column ``name``.

    A text of one to four words has one shingle, all its words; one without words has an empty sketch.
    Each step is a column of its own, as Spark computes a nested array expression anew wherever it is used.
    """
    steps = (rows.withColumn("_one", F.transform(words_of(F.col(text)), lambda w: F.xxhash64(w)))
             .withColumn("_two", _both("_one", "_one", 1)).withColumn("_four", _both("_two", "_two", 2)))
    few = F.when(F.size("_one") > 0, F.array(F.xxhash64("_one"))).otherwise(F.slice("_one", 1, 0))
    shingles = F.when(F.size("_one") < SHINGLE, few).otherwise(_both("_four", "_one", SHINGLE - 1))
    return steps.select(*rows.columns, F.slice(F.sort_array(F.array_distinct(shingles)), 1, K).alias(name))


def merged(a: Column, b: Column) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, K)


def _shared(a: Column, b: Column) -> Column:
    """Hashes of the merged sketch that both sides have."""
    return F.size(F.array_intersect(merged(a, b), F.array_intersect(a, b)))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of shingles in both texts among those in either; 1 for two texts without words."""
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(_shared(a, b) / F.greatest(F.size(merged(a, b)), F.lit(1)))


def distinct_shingles(sketch: Column) -> Column:
    """Estimated number of distinct shingles; exact below K."""
    share = (F.element_at(sketch, K).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(sketch) < K, F.size(sketch).cast("double")).otherwise((K - 1) / share)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if the first has none."""
    both = resemblance(a, b) * distinct_shingles(merged(a, b))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(both / F.greatest(distinct_shingles(a), F.lit(1.0)), F.lit(1.0)))


def hex_of(sketch: Column) -> Column:
    """The sketch as text, 16 digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def _longs(values: list[int]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<long>")


def in_ranges(docs: DataFrame, per_range: int = PER_RANGE) -> DataFrame:
    """(doc_id, text, key1, key2, major, minor): the rows in ranges that rise with doc_id, null ids last.

    Quantiles of the ids bound the major ranges, and equal steps between the bounds the minor ones. Rows
    with an id that very many share, or none, are ordered and split by the hash ``key1`` instead.
    """
    n, doc_id = docs.count(), F.col("doc_id")
    majors = min(MOST_BOUNDS, -(-n // per_range)) or 1
    minors = -(-n // (majors * per_range)) or 1
    rows = docs.select(doc_id.cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *row_key(docs["doc_id"], docs["text"]))
    found = rows.agg(F.percentile_approx("doc_id", [i / majors for i in range(majors + 1)], F.lit(10_000))).first()[0] or []
    crowded = [b for b, times in Counter(found).items() if times > 2]
    bounds = _longs(sorted(set(found)))
    below = F.size(F.filter(bounds, lambda b: b < doc_id))
    low, high = F.get(bounds, below - 1).cast("double"), F.get(bounds, below).cast("double")
    step = F.coalesce(F.floor((doc_id - low) / (high - low) * minors), F.lit(0))
    by_hash = F.floor((F.col("key1") / F.lit(2.0**64) + 0.5) * (majors * minors))
    alone = F.array_contains(_longs(crowded), doc_id)
    return rows.select("*", F.when(doc_id.isNull(), 2 * len(found) + 2).when(alone, 2 * below + 1).otherwise(2 * below).alias("major"),
                       F.when(doc_id.isNull() | alone, by_hash).otherwise(step).alias("minor"))


def range_ends(rows: DataFrame) -> DataFrame:
    """(major, minor, end_text, end_sketch): what follows the last row of each range, the first document after the last."""
    least = rows.groupBy("major", "minor").agg(F.min(F.struct("doc_id", "key1", "key2")).alias("first"))
    ranges = Window.orderBy("major", "minor")  # one small row per range
    following = F.coalesce(F.lead("first").over(ranges), F.first("first").over(ranges.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    after = stored(least.select("major", "minor", following.alias("f")).select("major", "minor", "f.key1", "f.key2"), "range-ends")
    ends = rows.select("key1", "key2", "text").join(after, ["key1", "key2"]).dropDuplicates(["major", "minor"])
    return stored(with_sketch(ends.select("major", "minor", F.col("text").alias("end_text")), "end_text", "end_sketch"), "range-end-texts")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Sketch every text and an edited copy, whose last quarter is the start of the next document's text.

    Returns (doc_id, n_chars, edited_text, sketch, edited_sketch, next_sketch). Null texts count as empty.
    """
    rows = in_ranges(docs)
    inside = Window.partitionBy("major", "minor").orderBy("doc_id", "key1", "key2")
    texts = rows.withColumn("later", F.lead("text").over(inside)).join(range_ends(rows), ["major", "minor"])
    n = F.length("text")
    last = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - last), F.substring(F.coalesce("later", "end_text"), F.lit(1), last))
    copies = texts.select("doc_id", "key1", "key2", "major", "minor", "text", "end_sketch", n.cast("long").alias("n_chars"), edited.alias("edited_text"))
    sketched = with_sketch(with_sketch(copies, "text", "sketch").drop("text"), "edited_text", "edited_sketch")
    following = F.coalesce(F.lead("sketch").over(inside), "end_sketch")
    return sketched.withColumn("next_sketch", following).drop("key1", "key2", "major", "minor", "end_sketch")


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited copy, and how near the copy and the next document are."""
    found = compare_edited(read_documents(spark, tables_dir)).withColumn("edited_sha256", F.sha2("edited_text", 256)).drop("edited_text")
    return found.select(
        "doc_id", "n_chars", "edited_sha256", hex_of(F.col("sketch")).alias("fingerprint"), hex_of(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"), resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
