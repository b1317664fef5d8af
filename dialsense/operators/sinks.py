"""Outputs: the run log, the verdict table, and how a batch's writes become visible.

The verdict table has one row per (phone_number, type). A batch writes only its changes;
the table as of any moment is the stored base table with each key replaced by its latest
committed change. Every write goes to a folder named by the batch id and is overwritten on
retry, and a batch becomes visible only when its commit marker exists, so run-log rows and
verdicts appear together or not at all, and a replayed batch adds nothing twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from dialsense.functions.times import utc_time
from dialsense.operators.contacts import shard_of
from dialsense.operators.history import run_counts
from dialsense.schemas import COMPANY_FLAGS, FLAG_TYPES, NEW_RUN_LOG
from dialsense.sources.files import child_names, make_folder, path_exists

CONTACTS_TYPE = "contacts"
FLAG_KEY = ["phone_number", "type"]
FLAG_COLUMNS = ["phone_number", "type", "status", "updated_at"]


def upsert_flags(flags: DataFrame, verdicts: DataFrame, now: Column | dt.datetime,
                 flag_type: str = CONTACTS_TYPE) -> DataFrame:
    """Merge (number, status) verdicts into the verdict table under ``flag_type``.

    Each verdict inserts or replaces its key with ``updated_at = now``, even when the status
    is unchanged. Other keys and types are untouched. One grouping keeps the new side of a key,
    so the verdicts are computed once; merging the same verdicts again changes nothing.
    """
    stamp = now if isinstance(now, Column) else F.lit(now).cast("timestamp_ntz")
    new = verdicts.select(F.col("number").alias("phone_number"), F.lit(flag_type).alias("type"),
                          F.col("status").cast("int").alias("status"), stamp.alias("updated_at"))
    both = flags.select(*FLAG_COLUMNS, F.lit(0).alias("side")).unionByName(new.withColumn("side", F.lit(1)))
    newest = F.max(F.struct("side", "status", "updated_at")).alias("_r")
    return both.groupBy(*FLAG_KEY).agg(newest).select(*FLAG_KEY, "_r.status", "_r.updated_at")


def fold_verdicts(flags: DataFrame, verdicts: DataFrame, commits: DataFrame) -> DataFrame:
    """The verdict table ``flags`` after all committed batches.

    ``verdicts`` (batch_id, phone_number, status) of batches in ``commits`` (batch_id, committed_at) count. A number's
    last one, by commit time and then batch id, replaces its stored contacts verdict, unless that is newer. Folding
    batches again changes nothing, and folding them in several goes gives the same table as all at once.
    """
    last = F.max(F.struct("committed_at", "batch_id", "status")).alias("last")
    new = (verdicts.join(commits.select("batch_id", "committed_at"), "batch_id").groupBy("phone_number").agg(last)
           .select("phone_number", F.col("last.status"), utc_time(F.col("last.committed_at")).alias("updated_at"), F.lit(1).alias("is_new")))
    is_contacts = F.col("type").eqNullSafe(CONTACTS_TYPE)
    old = flags.where(is_contacts).select("phone_number", "status", "updated_at", F.lit(0).alias("is_new"))
    newest = F.max(F.struct("updated_at", "is_new", "status")).alias("newest")
    merged = old.unionByName(new).groupBy("phone_number").agg(newest)
    return flags.where(~is_contacts).select(*FLAG_COLUMNS).unionByName(
        merged.select("phone_number", F.lit(CONTACTS_TYPE).alias("type"), "newest.status", "newest.updated_at"))


def publish(table: DataFrame, path: str) -> DataFrame:
    """Write ``table`` as the newest version at ``path`` and return it as readers see it."""
    spark = table.sparkSession
    newest = max((int(name.split("-")[1]) for name in child_names(spark, path) if name.startswith("version-")), default=0)
    table.write.parquet(f"{path}/version-{newest + 1}-{uuid.uuid4().hex[:8]}")
    return published(spark, path)


def published(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version at ``path``. Each has a folder of its own, so readers never see half of one."""
    names = [name for name in child_names(spark, path) if name.startswith("version-") and path_exists(spark, f"{path}/{name}/_SUCCESS")]
    if not names:
        raise FileNotFoundError(f"no complete version at {path}")
    return spark.read.parquet(f"{path}/{max(names, key=lambda name: (int(name.split('-')[1]), name))}")


def validate_flags(flags: DataFrame) -> DataFrame:
    """One row per (stored row, broken rule) of the verdict table's declared rules.

    Repeated keys are found by a pre-aggregated count joined back on the key (null-safe), so a
    key repeated across a large share of the table is counted map-side and its rows are
    spread by the adaptive skew-join split instead of sitting in one window partition.
    """
    repeated = (flags.groupBy(*FLAG_KEY).agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1)
                .select(*[F.col(k).alias(f"_d_{k}") for k in FLAG_KEY], F.lit(True).alias("_dup")))
    cond = [F.col(k).eqNullSafe(F.col(f"_d_{k}")) for k in FLAG_KEY]
    flags = flags.join(repeated, cond, "left")
    dup = F.coalesce(F.col("_dup"), F.lit(False))
    rules = F.array(
        F.when(F.col("phone_number").isNull(), F.lit("null_phone")),
        F.when(F.col("phone_number") <= 0, F.lit("bad_phone")),
        F.when(~F.coalesce(F.col("type").isin(*FLAG_TYPES), F.lit(False)), F.lit("bad_type")),
        F.when(~F.coalesce(F.col("status").isin(0, 1), F.lit(False)), F.lit("bad_status")),
        F.when(F.col("updated_at").isNull(), F.lit("null_updated_at")),
        F.when(dup, F.lit("duplicate_key")),
    )
    return (flags.select("phone_number", "type", F.filter(rules, lambda r: r.isNotNull()).alias("_rules"))
            .select("phone_number", "type", F.explode("_rules").alias("rule")))


# ---------------------------------------------------------------- batch store

COMMITS_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()),
                               T.StructField("committed_at", T.TimestampType())])
_RUNS_SCHEMA = T.StructType(NEW_RUN_LOG.fields + [T.StructField("shard", T.StringType()), T.StructField("batch_id", T.LongType())])
_VERDICTS_SCHEMA = T.StructType(COMPANY_FLAGS.fields + [T.StructField("batch_id", T.LongType())])


_RUN_STATE = "phone_number long, n_runs long, last_id long, last_count int, shard string"


class StoreTaken(RuntimeError):
    """A newer stream writes to the store, so this one must not go on."""


class BatchStore:
    """Run-log rows, verdict changes and quarantined requests written per batch under one folder.

    ``base_log`` and ``base_flags`` are the history and verdict tables the store starts from; they are read,
    never rewritten. After every ``fold_after`` batches the store folds them into new base tables and goes on in
    a folder of its own, so a batch never goes through more than that many earlier ones. Batch ids must rise.
    """

    def __init__(self, spark: SparkSession, path: str, base_log: DataFrame, base_flags: DataFrame, fold_after: int = 100):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base_log = base_log
        self.base_flags = base_flags
        self.fold_after = fold_after

    def _parts(self) -> list[tuple[int, str]]:
        """(greatest batch folded into its base tables, folder) of the store's parts, oldest first."""
        folds = [(int(name.split("-")[1]), f"{self.path}/{name}") for name in child_names(self.spark, self.path) if name.startswith("after-")]
        return [(-1, self.path)] + sorted(fold for fold in folds if path_exists(self.spark, f"{fold[1]}/flags/_SUCCESS"))

    def _part(self, before: int | None = None) -> tuple[int, str]:
        """The newest part whose base tables hold no batch from ``before`` on."""
        return [part for part in self._parts() if before is None or part[0] < before][-1]

    def _read(self, folder: str, name: str, schema: T.StructType | str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{folder}/{name}")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _read_all(self, name: str, schema: T.StructType) -> DataFrame:
        return reduce(DataFrame.unionByName, [self._read(folder, name, schema) for _, folder in self._parts()])

    def commits(self) -> DataFrame:
        return self._read_all("commits", COMMITS_SCHEMA).select("batch_id").distinct()

    def _since(self, folder: str, name: str, schema: T.StructType, before: int | None) -> DataFrame:
        """Rows of a part's committed batches, at most ``fold_after`` of them."""
        rows = self._read(folder, name, schema)
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        return rows.join(F.broadcast(self._read(folder, "commits", COMMITS_SCHEMA).select("batch_id").distinct()), "batch_id", "left_semi")

    def new_runs(self, before: int | None = None) -> DataFrame:
        """Run-log rows of all committed batches (only those before ``before`` when given)."""
        return reduce(DataFrame.unionByName, [self._since(folder, "runs", _RUNS_SCHEMA, before) for _, folder in self._parts()])

    @staticmethod
    def _as_log(runs: DataFrame) -> DataFrame:
        """New runs as log rows: their ids lie above all stored ones and rise with their batch."""
        return runs.select("phone_number", (F.col("batch_id") + F.lit(1 << 62)).alias("id"), "count")

    def run_history(self, before: int | None = None) -> DataFrame:
        """Stored history plus committed new runs, as (phone_number, id, count)."""
        return self.base_log.select("phone_number", "id", "count").unionByName(self._as_log(self.new_runs(before)))

    def _write_run_state(self, state: DataFrame, folder: str) -> None:
        # Range-partitioned on the shard so each task writes a few adjacent shards, not all.
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        (state.withColumn("shard", shard_of(F.col("phone_number"))).repartitionByRange(n, "shard", "phone_number")
         .write.mode("overwrite").partitionBy("shard").parquet(f"{folder}/run_state"))

    def prepare(self) -> "BatchStore":
        """Write the stored history's run count per number once, partitioned by shard.

        Batches then read only the counts of the shards they name instead of scanning the
        whole history every time. Rewriting gives the same table, so this is safe to repeat.
        """
        self._write_run_state(run_counts(self.base_log), self.path)
        return self

    def run_state(self, shards: list[str] | None = None, before: int | None = None) -> DataFrame:
        """(phone_number, n_runs, last_id, last_count): runs so far and the newest one, for ``shards`` when given.

        New runs lie sorted by shard, so of earlier batches only the row groups with these shards are read.
        """
        _, folder = self._part(before)
        new = self._since(folder, "runs", _RUNS_SCHEMA, before)
        stored = path_exists(self.spark, f"{folder}/run_state/_SUCCESS")
        base = self._read(folder, "run_state", _RUN_STATE) if stored else run_counts(self.base_log)
        if shards is not None:
            base = base.where((F.col("shard") if stored else shard_of(F.col("phone_number"))).isin(shards))
            new = new.where(F.col("shard").isin(shards))
        both = base.select("phone_number", "n_runs", "last_id", "last_count").unionByName(run_counts(self._as_log(new)))
        last = F.max(F.struct("last_id", "last_count")).alias("last")
        return both.groupBy("phone_number").agg(F.sum("n_runs").alias("n_runs"), last).select("phone_number", "n_runs", "last.*")

    def run_counts(self, shards: list[str] | None = None, before: int | None = None) -> DataFrame:
        """(phone_number, n_runs) of ``run_state``."""
        return self.run_state(shards, before).select("phone_number", "n_runs")

    def verdicts(self, before: int | None = None) -> DataFrame:
        """The verdict table: base rows with each key replaced by its latest committed change."""
        folded, folder = self._part(before)
        base = self.base_flags if folded < 0 else self._read(folder, "flags", COMPANY_FLAGS)
        latest = self._since(folder, "verdicts", _VERDICTS_SCHEMA, before).groupBy(*FLAG_KEY).agg(F.max_by(F.struct(*FLAG_COLUMNS), "batch_id").alias("_r"))
        latest = latest.select("_r.*")
        return base.select(*FLAG_COLUMNS).join(latest.select(*FLAG_KEY), FLAG_KEY, "left_anti").unionByName(latest)

    def batches(self) -> DataFrame:
        """(batch_id, n_log_rows, n_verdicts, committed) of every batch with rows or a marker.

        Readers see the rows of committed batches only; the others stopped before their marker.
        """
        wrote = (self._read_all("runs", _RUNS_SCHEMA).select("batch_id", F.lit(1).alias("log"), F.lit(0).alias("verdict"), F.lit(False).alias("done"))
                 .unionAll(self._read_all("verdicts", _VERDICTS_SCHEMA).select("batch_id", F.lit(0), F.lit(1), F.lit(False)))
                 .unionAll(self.commits().select("batch_id", F.lit(0), F.lit(0), F.lit(True))))
        return wrote.groupBy("batch_id").agg(F.sum("log").alias("n_log_rows"), F.sum("verdict").alias("n_verdicts"), F.max("done").alias("committed"))

    def _is_committed(self, batch_id: int) -> bool:
        _, folder = self._part(batch_id)
        return path_exists(self.spark, f"{folder}/commits/batch_id={batch_id}/_SUCCESS")

    def write_batch(self, batch_id: int, runs: DataFrame, verdicts: DataFrame,
                    rejected: DataFrame | None = None, skipped: DataFrame | None = None) -> None:
        """Write one batch's outputs, then its commit marker.

        Each output overwrites its own ``batch_id=`` folder, so a retry replaces a partial
        earlier attempt; nothing is visible to readers until the marker is written. A batch
        that has its marker is left as it is: a replay must not touch what readers see.
        """
        if self._is_committed(batch_id):
            return
        folded, folder = self._part()
        if batch_id <= folded:
            raise ValueError(f"batch {batch_id} comes too late: the store has folded batches up to {folded}")
        part = f"batch_id={batch_id}"
        log = runs.select(*NEW_RUN_LOG.fieldNames(), shard_of(F.col("phone_number")).alias("shard"))
        log.sortWithinPartitions("shard").write.mode("overwrite").parquet(f"{folder}/runs/{part}")
        verdicts.select(*FLAG_COLUMNS).write.mode("overwrite").parquet(f"{folder}/verdicts/{part}")
        if rejected is not None:
            rejected.write.mode("overwrite").parquet(f"{folder}/rejected/{part}")
        if skipped is not None:
            skipped.write.mode("overwrite").parquet(f"{folder}/skipped/{part}")
        marker = self.spark.createDataFrame(
            [(batch_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], "batch_id long, committed_at timestamp")
        marker.select("committed_at").write.mode("overwrite").parquet(f"{folder}/commits/{part}")
        if len(self._batch_ids(folder, "commits")) >= self.fold_after:
            self.fold()

    def _batch_ids(self, folder: str, name: str) -> list[int]:
        return [int(child.split("=")[1]) for child in child_names(self.spark, f"{folder}/{name}") if child.startswith("batch_id=")]

    def fold(self) -> None:
        """Fold all committed batches into new base tables, from which the next batches start.

        The verdict table is written last and only counts once complete, so readers see the old tables or the
        new ones. Nothing is deleted; the log rows of folded batches stay where they are.
        """
        folded = max(self._batch_ids(self._part()[1], "commits"), default=None)
        if folded is None:
            return
        target = f"{self.path}/after-{folded}-{uuid.uuid4().hex[:8]}"
        self._write_run_state(self.run_state(), target)
        self.verdicts().write.parquet(f"{target}/flags")

    def first_batch(self, stream: str) -> int:
        """The batch id that the first batch of ``stream`` has in this store.

        A stream's own batch numbers start at 0 again with every new checkpoint, so each stream gets ids above all
        earlier ones when it first comes here. From then on the stream before it is refused: it raises ``StoreTaken``.
        """
        known = sorted((int(first), name) for first, name in (child.split("-", 1) for child in child_names(self.spark, f"{self.path}/streams")))
        if known and known[-1][1] == stream:
            return known[-1][0]
        if stream in [name for _, name in known]:
            raise StoreTaken(f"stream {known[-1][1]} has taken over the store at {self.path}")
        folded, folder = self._part()
        first = 1 + max([folded, *[first for first, _ in known], *self._batch_ids(folder, "runs"), *self._batch_ids(folder, "commits")])
        make_folder(self.spark, f"{self.path}/streams/{first}-{stream}")
        return first
