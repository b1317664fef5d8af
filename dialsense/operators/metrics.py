"""Scoring tagger predictions against gold sentences: exact-span and per-token F1.

Predictions are paired with gold sentences on (file_name, sentence_no), keeping the
smallest output id per (model, file, sentence). A missing or short prediction is padded
with 'O'; predictions past the gold length are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialsense.functions.tags import spans, tag_type

SCORE_COLUMNS = ["model", "split", "type", "tp", "fp", "fn", "precision", "recall", "f1"]
ALL_TYPES = "ALL"


def first_outputs(outputs: DataFrame) -> DataFrame:
    """One prediction per (model, file_name, sentence_no): the smallest output_id."""
    best = F.min(F.struct("output_id", "tokens", "pred"))
    return outputs.groupBy("model", "file_name", "sentence_no").agg(best.alias("_o")) \
        .select("model", "file_name", "sentence_no", F.col("_o.output_id").alias("output_id"),
                F.col("_o.tokens").alias("out_tokens"), F.col("_o.pred").alias("pred"))


def aligned(gold: DataFrame, outputs: DataFrame) -> DataFrame:
    """(model, split, file_name, sentence_no, tags, pred) with pred aligned to the gold length."""
    pairs = gold.join(first_outputs(outputs), ["file_name", "sentence_no"])
    pred = F.transform("tags", lambda t, i: F.coalesce(F.get(F.col("pred"), i), F.lit("O")))
    return pairs.select("model", "split", "file_name", "sentence_no", "tags", pred.alias("pred"))


def _ratios(counts: DataFrame) -> DataFrame:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        "model", "split", "type", "tp", "fp", "fn",
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
        F.when(2 * tp + fp + fn > 0, 2 * tp / (2 * tp + fp + fn)).alias("f1"))


def _summed(events: DataFrame) -> DataFrame:
    """Per (model, split, type) sums of tp / fp / fn events, plus the ALL row per (model, split)."""
    sums = [F.sum(c).cast("long").alias(c) for c in ("tp", "fp", "fn")]
    per_type = events.groupBy("model", "split", "type").agg(*sums)
    total = per_type.groupBy("model", "split").agg(*sums).withColumn("type", F.lit(ALL_TYPES))
    return _ratios(per_type.unionByName(total))


def _event(type_col: Column, tp: Column, fp: Column, fn: Column) -> Column:
    return F.struct(type_col.alias("type"), tp.cast("int").alias("tp"), fp.cast("int").alias("fp"),
                    fn.cast("int").alias("fn"))


def entity_f1(pairs: DataFrame) -> DataFrame:
    """Exact-span precision, recall and F1 per (model, split, entity type) and overall.

    Spans within one sequence are distinct, so set operations on the two span arrays give
    the true positives, false positives and false negatives directly.
    """
    spanned = pairs.select("model", "split", spans(F.col("tags")).alias("g"), spans(F.col("pred")).alias("p"))
    events = F.concat(
        F.transform(F.array_intersect("p", "g"), lambda s: _event(s["type"], F.lit(1), F.lit(0), F.lit(0))),
        F.transform(F.array_except("p", "g"), lambda s: _event(s["type"], F.lit(0), F.lit(1), F.lit(0))),
        F.transform(F.array_except("g", "p"), lambda s: _event(s["type"], F.lit(0), F.lit(0), F.lit(1))))
    exploded = spanned.select("model", "split", F.explode(events).alias("e"))
    return _summed(exploded.select("model", "split", "e.*"))


def token_f1(pairs: DataFrame) -> DataFrame:
    """Per-token precision, recall and F1 per (model, split, entity type) and overall."""
    toks = pairs.select("model", "split", F.explode(F.arrays_zip("tags", "pred")).alias("z"))
    g, p = tag_type(F.col("z.tags")), tag_type(F.col("z.pred"))
    same = F.coalesce(g == p, F.lit(False))
    events = F.filter(F.array(
        F.when(p.isNotNull(), _event(p, same, ~same, F.lit(0))),
        F.when(g.isNotNull() & ~same, _event(g, F.lit(0), F.lit(0), F.lit(1)))), lambda e: e.isNotNull())
    exploded = toks.select("model", "split", F.explode(events).alias("e"))
    return _summed(exploded.select("model", "split", "e.*"))


def alignment_status(outputs: DataFrame, gold: DataFrame) -> DataFrame:
    """Per output_id, the first problem found against its gold sentence, or 'ok'."""
    order = Window.partitionBy("model", "file_name", "sentence_no").orderBy("output_id")
    ranked = outputs.withColumn("_rn", F.row_number().over(order))
    g = gold.select("file_name", "sentence_no", F.col("tokens").alias("_gold"))
    joined = ranked.join(g, ["file_name", "sentence_no"], "left")
    n = F.size("tokens")
    status = (F.when(F.col("_gold").isNull(), F.lit("no_sentence"))
              .when(F.col("pred").isNull(), F.lit("null_pred"))
              .when(F.size("pred") != n, F.lit("length_mismatch"))
              .when((n < F.size("_gold")) & (F.slice("_gold", 1, n) == F.col("tokens")), F.lit("truncated"))
              .when(F.col("tokens") != F.col("_gold"), F.lit("token_mismatch"))
              .when(F.col("_rn") > 1, F.lit("duplicate"))
              .otherwise(F.lit("ok")))
    return joined.select("output_id", status.alias("status"))
