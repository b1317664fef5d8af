"""Mix the sources of a corpus to target weights without sorting it.

Each source gets a budget in words. Whole passes over the source fill most of it; the rest is
taken from the documents whose hash lies below a threshold. The threshold comes from nested
histograms: words summed by source and the top bits of the hash name the bucket in which the
budget runs out, and only the documents of that bucket are counted again by their next bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialsense.llm.common import carried, read_documents, stored, words_of

#: Right shifts that cut a 64-bit hash to 12 bits, to 24 bits, and to itself.
LEVELS = (52, 40, 0)


def count_words(text: Column) -> Column:
    """Number of words of a text; 0 if it is null."""
    return F.size(words_of(text)).cast("long")


def cyclic_weights(sizes: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Add ``weight``: the given weights dealt in turn to the sources by name, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1))


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``, the words each source should give, to (source, source_size, weight).

    The targets add up to ``share`` of all words and follow the weights, except that none is above
    ``most`` times its source's size; what those sources can't give goes to the others by weight.
    There is one row per source, so the ordered windows below stay small.
    """
    cap = F.col("source_size") * F.lit(float(most))
    everything = Window.partitionBy()
    by_ratio = Window.orderBy(F.try_divide(cap, F.col("weight")).asc_nulls_last(), F.col("source"))
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    ranked = sizes.select("*", cap.alias("cap"), F.row_number().over(by_ratio).alias("place"),
                          F.try_divide(left, weight_left).alias("level"))
    # The first source whose cap is above its share sets the level for itself and all after it.
    free = F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct("place", "level"))
    return (ranked.withColumn("free", F.min(free).over(everything))
            .withColumn("target", F.when(F.col("free").isNull() | (F.col("place") < F.col("free.place")), F.col("cap"))
                        .otherwise(F.col("free.level") * F.col("weight")))
            .select(*sizes.columns, "target"))


def hash_limits(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``copies`` and ``limit`` to the targets: every document of the source is taken ``copies``
    times, and once more if its hash is at most ``limit`` (null: none is).

    ``sized`` has (source, hash, size) of every document.
    """
    copies = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0))
    limits = targets.withColumn("copies", copies.cast("long"))
    rest = F.col("target") - F.col("copies") * F.col("source_size")
    found = limits.select(F.col("source").alias("of"), rest.alias("rest"), F.lit(None).cast("long").alias("bucket")).where("rest > 0")
    above = None
    for shift in LEVELS:
        inside = F.col("source").eqNullSafe(F.col("of"))
        if above is not None:
            inside &= F.shiftright("hash", above) == F.col("bucket")
        sums = (sized.join(stored(found, "mix-buckets"), inside)
                .groupBy("of", "rest", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("words")))
        so_far = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        reached = sums.withColumn("upto", so_far).where(F.col("upto") >= F.col("rest"))
        first = reached.groupBy("of").agg(F.min(F.struct("bucket", "rest", "upto", "words")).alias("b"))
        found = first.select("of", (F.col("b.rest") - F.col("b.upto") + F.col("b.words")).alias("rest"), "b.bucket", "b.words")
        above = shift
    # The last document is taken if that comes nearer to the budget than leaving it.
    taken = F.when(F.col("words") - F.col("rest") <= F.col("rest"), F.col("bucket")).otherwise(F.col("bucket") - 1)
    last = stored(found.select("of", taken.alias("limit")), "mix-limits")
    return limits.join(last, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")


def _hash(docs: DataFrame) -> Column:
    return F.shiftright(F.xxhash64(docs["doc_id"], docs["text"]), 1).alias("hash")


def plan_mix(docs: DataFrame, share: float = 1.5, most: float = 2.0) -> tuple[DataFrame, DataFrame]:
    """(doc_id, source, hash, size) of every document, and the limits of every source."""
    sized = stored(docs.select("doc_id", "source", _hash(docs), count_words(docs["text"]).alias("size")), "mix-sizes")
    sizes = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    targets = stored(source_targets(cyclic_weights(sizes), share, most), "mix-targets")
    return sized, stored(hash_limits(sized, targets).withColumnRenamed("source", "of"), "mix-plan")


def times_taken() -> Column:
    """How often the mix takes a document, from its hash and its source's limits."""
    return F.col("copies") + F.when(F.col("hash") <= F.col("limit"), 1).otherwise(0)


def mix_sources(docs: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with the same columns.

    Rows that repeat id and text are taken or left together. A null text has no words; null sources
    are one source, the last. An empty table stays empty.
    """
    _, limits = plan_mix(docs, share, most)
    rows = carried(docs, _hash(docs), docs["source"].alias("source"))
    taken = rows.join(limits, F.col("source").eqNullSafe(F.col("of"))).withColumn("times", times_taken())
    return taken.where("times > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("times")))).select("doc.*")


def mix_report(docs: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """For every document its size, its source's size and target, and the words the mix takes from it."""
    sized, limits = plan_mix(docs, share, most)
    return (sized.join(limits, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * times_taken()).alias("taken"), "source"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document when the corpus is mixed to one and a half times its size."""
    return mix_report(read_documents(spark, tables_dir))
