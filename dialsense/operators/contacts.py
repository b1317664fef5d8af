"""Contacts: owners, current entries, name variants and their counts.

Keys are ``number`` plus ``profile_id`` or ``name_hash``; no step groups by ``number``
alone before the data is reduced, because one service number can hold a large share of
all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTACT_COLUMNS = ["number", "first_name", "last_name", "name_hash", "profile_id", "created_at"]


def is_anonymous(profile_id: Column | None = None) -> Column:
    """An entry without an owner: profile_id NULL or 0."""
    pid = F.col("profile_id") if profile_id is None else profile_id
    return F.coalesce(pid == 0, F.lit(True))


def shard_of(number: Column) -> Column:
    """Shard of a number: the first five characters of its decimal text (all of a shorter one)."""
    return F.substring(number.cast("string"), 1, 5)


def flag_anonymous(contacts: DataFrame) -> DataFrame:
    return contacts.withColumn("is_anonymous", is_anonymous())


def latest_per_profile(contacts: DataFrame) -> DataFrame:
    """Newest non-NULL save time and row count per (number, known owner)."""
    return (contacts.where(~is_anonymous())
            .groupBy("number", "profile_id")
            .agg(F.max("created_at").alias("latest_at"), F.count(F.lit(1)).alias("n_rows")))


ANONYMOUS_SALT = 4096


def current_contacts(contacts: DataFrame, salt: int = ANONYMOUS_SALT) -> DataFrame:
    """Every anonymous row, plus each owner's rows tied at their newest non-NULL time.

    One scan and one window. Owned rows are windowed by (number, profile_id). Anonymous
    rows need no window but share its shuffle under a salted key, so a number with many
    ownerless entries is spread over ``salt`` groups instead of forming one hot partition.
    """
    anonymous = is_anonymous()
    cols = [F.col(c) for c in contacts.columns]
    key = F.when(anonymous, F.pmod(F.xxhash64(*cols), F.lit(salt))).otherwise(F.col("profile_id"))
    window = Window.partitionBy("number", "_anon", "_key")
    keyed = contacts.withColumn("_anon", anonymous).withColumn("_key", key)
    newest = keyed.withColumn("_newest", F.max("created_at").over(window))
    kept = newest.where(F.col("_anon") | (F.col("created_at") == F.col("_newest")))
    return kept.select(*contacts.columns)


def name_variants(current: DataFrame) -> DataFrame:
    """One row per (number, name_hash) with its row count and one spelling.

    The spelling is the smallest (first_name, last_name) pair, NULL before any string, so
    both parts come from the same row. NULL hashes form one variant.
    """
    pair = F.min(F.struct(F.col("first_name"), F.col("last_name")))
    return (current.groupBy("number", "name_hash")
            .agg(F.count(F.lit(1)).alias("count"), pair.alias("_pair"))
            .select("number", "name_hash", F.col("_pair.first_name").alias("first_name"),
                    F.col("_pair.last_name").alias("last_name"), "count"))


def variant_counts(variants: DataFrame) -> DataFrame:
    """Variants and current rows per number; a NULL hash counts as one variant."""
    return (variants.groupBy("number")
            .agg(F.count(F.lit(1)).alias("n_variants"), F.sum("count").alias("n_rows")))


def rank_variants(variants: DataFrame, buckets: int = 256) -> DataFrame:
    """Rank each number's variants by count descending, then name_hash ascending (NULL first).

    A plain window over ``number`` would sort a hot number's variants in one task. Instead
    rows are cut into ordered groups (number, count, hash prefix); a small summary table
    gives each group's offset, and only the group is sorted. The prefix orders like the
    hash itself, so the global order is kept.
    """
    prefix_len = max(1, (buckets - 1).bit_length() // 4) if buckets > 1 else 1
    keyed = variants.withColumn("_prefix", F.substring("name_hash", 1, prefix_len))
    group_keys = ["number", "count", "_prefix"]
    sizes = keyed.groupBy(*group_keys).agg(F.count(F.lit(1)).alias("_size"))
    order = Window.partitionBy("number").orderBy(F.desc("count"), F.asc_nulls_first("_prefix")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(order), F.lit(0))).drop("_size")
    local = Window.partitionBy(*group_keys).orderBy(F.asc_nulls_first("name_hash"))
    ranked = keyed.withColumn("_local", F.row_number().over(local))
    joined = ranked.alias("r").join(
        offsets.alias("o"), [F.col(f"r.{k}").eqNullSafe(F.col(f"o.{k}")) for k in group_keys])
    return joined.select(
        F.col("r.number").alias("number"), F.col("r.name_hash").alias("name_hash"),
        F.col("r.count").alias("count"),
        (F.col("o._offset") + F.col("r._local")).cast("int").alias("rank"))


def duplicate_rows(contacts: DataFrame) -> DataFrame:
    """Distinct rows stored at least twice, NULL equal to NULL, with their copy count."""
    return (contacts.groupBy(*CONTACT_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") > 1))


def rows_per_number(contacts: DataFrame, name: str = "n_rows") -> DataFrame:
    return contacts.groupBy("number").agg(F.count(F.lit(1)).alias(name))


def shard_load(contacts: DataFrame, current: DataFrame) -> DataFrame:
    """Per shard: stored rows, current rows, distinct numbers and the busiest number."""
    stored = rows_per_number(contacts, "n_rows")
    cur = rows_per_number(current, "n_current")
    per_number = stored.join(cur, "number", "left").withColumn("shard", shard_of(F.col("number")))
    top = F.min(F.struct((-F.col("n_rows")).alias("neg"), F.col("number").alias("number")))
    return (per_number.groupBy("shard")
            .agg(F.sum("n_rows").alias("n_rows"),
                 F.coalesce(F.sum("n_current"), F.lit(0)).cast("long").alias("n_current"),
                 F.count(F.lit(1)).alias("n_numbers"),
                 top.alias("_top"))
            .select("shard", "n_rows", "n_current", "n_numbers",
                    F.col("_top.number").alias("top_number"), (-F.col("_top.neg")).alias("top_rows")))


def hot_numbers(contacts: DataFrame, k: int = 20) -> DataFrame:
    """Top-k numbers by stored rows (ties: smaller number) with current rows and variants.

    Counting is a partial aggregation; the top-k is a bounded ``takeOrdered``; current rows
    and variants are computed only for the k winners, which are broadcast into the scan.
    """
    stored = rows_per_number(contacts, "n_rows")
    top = stored.orderBy(F.desc("n_rows"), F.asc("number")).limit(k)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc("number"))).cast("int"))
    subset = contacts.join(F.broadcast(top.select("number")), "number", "left_semi")
    current = current_contacts(subset)
    cur = rows_per_number(current, "n_current")
    nvar = variant_counts(name_variants(current)).select("number", "n_variants")
    return (top.join(cur, "number", "left").join(nvar, "number", "left")
            .select("rank", "number", "n_rows",
                    F.coalesce("n_current", F.lit(0)).cast("long").alias("n_current"),
                    F.coalesce("n_variants", F.lit(0)).cast("long").alias("n_variants")))
