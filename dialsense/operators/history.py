"""Run history and the refresh gate.

A number may be classified again only when it has no past run, or when its past runs
divided by its current name variants lie strictly between 0.85 and 1.15. Written in
integers: ``17 * n_variants < 20 * n_runs < 23 * n_variants``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialsense.functions.times import utc_time

LOW, HIGH = 0.85, 1.15
# The band as integer ratios, 17/20 and 23/20, so the test needs no division.
LOW_NUM, HIGH_NUM, DEN = 17, 23, 20


def run_counts(log: DataFrame) -> DataFrame:
    """Log rows per phone number (the count column plays no part), with the newest row's count."""
    last = F.max(F.struct(F.col("id"), F.col("count")))
    return (log.where(F.col("phone_number").isNotNull()).groupBy("phone_number")
            .agg(F.count(F.lit(1)).alias("n_runs"), last.alias("_last"))
            .select("phone_number", "n_runs", F.col("_last.id").alias("last_id"),
                    F.col("_last.count").alias("last_count")))


def gate_open(n_runs: Column, n_variants: Column) -> Column:
    """The refresh gate for ``n_runs`` past runs and ``n_variants`` variants (n_variants > 0)."""
    return (n_runs == 0) | ((LOW_NUM * n_variants < DEN * n_runs) & (DEN * n_runs < HIGH_NUM * n_variants))


def refresh_gate(counts: DataFrame, runs: DataFrame) -> DataFrame:
    """Per number with variants: n_variants, n_runs (0 without history) and should_run."""
    joined = counts.select("number", "n_variants").join(
        runs.select(F.col("phone_number").alias("number"), "n_runs"), "number", "left")
    n_runs = F.coalesce(F.col("n_runs"), F.lit(0)).cast("long")
    return joined.select("number", "n_variants", n_runs.alias("n_runs"),
                         gate_open(n_runs, F.col("n_variants")).alias("should_run"))


def runs_after(c0: Column, n: Column, k: Column) -> Column:
    """Final run count after ``k`` requests replayed one by one from ``c0`` runs and ``n`` variants.

    Each request adds a run while the gate is open. The gate opens at 0 runs; inside the
    band it stays open until the count reaches the first value at or above the upper edge,
    ``ceil(23n / 20)``; once shut it never reopens, since only an open gate adds runs.
    """
    upper = F.floor((HIGH_NUM * n + DEN - 1) / DEN)
    in_band = (LOW_NUM * n < DEN * c0) & (DEN * c0 < HIGH_NUM * n)
    first = F.lit(1).cast("long")
    after_first = F.when((LOW_NUM * n < DEN) & (DEN < HIGH_NUM * n), F.least(first + (k - 1), upper)).otherwise(first)
    return (F.when((n <= 0) | (k <= 0), c0)
            .when(c0 == 0, after_first)
            .when(in_band, F.least(c0 + k, upper))
            .otherwise(c0)).cast("long")


def replay_gate(accepted: DataFrame, gate: DataFrame) -> DataFrame:
    """New runs per requested number when its requests pass the gate one at a time.

    Contacts are fixed within a batch, so only the request count matters. Numbers without
    variants are skipped and get no run.
    """
    asked = accepted.groupBy("number").agg(F.count(F.lit(1)).alias("n_requests"))
    joined = asked.join(gate.select("number", "n_variants", "n_runs"), "number", "left")
    n = F.coalesce(F.col("n_variants"), F.lit(0)).cast("long")
    c0 = F.coalesce(F.col("n_runs"), F.lit(0)).cast("long")
    final = runs_after(c0, n, F.col("n_requests"))
    return joined.select("number", "n_requests", n.alias("n_variants"), c0.alias("n_runs"),
                         (final - c0).alias("n_new_runs"), (n == 0).alias("skipped"))


def new_log_rows(replay: DataFrame) -> DataFrame:
    """One run-log row per new run: (phone_number, count = n_variants, run_seq 1..n_new_runs)."""
    runs = replay.where(F.col("n_new_runs") > 0)
    return runs.select(F.col("number").alias("phone_number"), F.col("n_variants").cast("int").alias("count"),
                       F.explode(F.sequence(F.lit(1).cast("long"), F.col("n_new_runs"))).alias("run_seq"))


def blocked_numbers(gate: DataFrame, runs: DataFrame) -> DataFrame:
    """Numbers whose gate is shut, the side of the band they are on, and the last logged count."""
    shut = gate.where(~F.col("should_run"))
    reason = F.when(DEN * F.col("n_runs") <= LOW_NUM * F.col("n_variants"), F.lit("below_band")).otherwise(
        F.lit("above_band"))
    last = runs.select(F.col("phone_number").alias("number"), "last_count")
    return shut.join(last, "number", "left").select("number", "n_variants", "n_runs", reason.alias("reason"),
                                                     "last_count")


def variant_drift(counts: DataFrame, runs: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Numbers whose variant count moved more than ``threshold`` since the last logged count."""
    last = runs.where(F.col("last_count") > 0).select(F.col("phone_number").alias("number"), "last_count")
    joined = counts.select("number", "n_variants").join(last, "number")
    drift = (F.col("n_variants") - F.col("last_count")) / F.col("last_count")
    return joined.select("number", "n_variants", "last_count", drift.alias("drift"),
                         (F.abs(drift) > threshold).alias("moved"))


def lost_requests(accepted: DataFrame, gate: DataFrame, answered: DataFrame) -> DataFrame:
    """(request_id, number, received_at) of requests that an open gate let through and no verdict followed.

    Redeliveries of a request are one request, received when it first came. ``answered`` (number, updated_at) holds
    the stored verdicts, stamped in whole seconds of UTC wall time. A shut gate explains a missing verdict, and so
    do missing contacts, which leave the number out of ``gate``.
    """
    asked = accepted.groupBy("request_id", "number").agg(F.min("received_at").alias("received_at"))
    due = asked.join(gate.where("should_run").select("number"), "number", "left_semi")
    last = answered.groupBy("number").agg(F.max("updated_at").alias("answered_at"))
    is_answered = F.coalesce(F.col("answered_at") >= F.date_trunc("second", utc_time(F.col("received_at"))), F.lit(False))
    return due.join(last, "number", "left").where(~is_answered).select("request_id", "number", "received_at")
