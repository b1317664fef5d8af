"""Structured Streaming over the request queue.

The queue is read as a file stream of Parquet request rows (any streaming DataFrame with
``request_id, body, received_at`` works the same way). Every sink writes one folder per
micro-batch id and overwrites it on replay, and progress lives in a checkpoint, so a query
stopped at any point resumes without losing or repeating requests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialsense.operators.sinks import BatchStore
from dialsense.operators.tagging import DEFAULT_MODEL
from dialsense.plans.batch import run_batch
from dialsense.plans.classify import Tagging
from dialsense.schemas import REQUESTS
from dialsense.sources.files import is_directory
from dialsense.sources.requests import accepted_requests, decode_requests, rejected_requests


def request_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Requests arriving as Parquet files under ``path`` (a folder, or one file), with the fixed schema."""
    reader = spark.readStream.schema(REQUESTS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if not is_directory(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.parquet(path)


def _run(query_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingest_requests(requests: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Validate each message; land accepted rows in ``out/accepted``, rejected in ``out/rejected``."""
    def land(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_requests(batch, keep_body=True).persist()
        part = f"batch_id={batch_id}"
        accepted_requests(decoded).write.mode("overwrite").parquet(f"{out}/accepted/{part}")
        rejected_requests(decoded).write.mode("overwrite").parquet(f"{out}/rejected/{part}")
        decoded.unpersist()

    return _run(requests.writeStream.foreachBatch(land), f"{out}/_checkpoint", available_now)


def hourly_counts(requests: DataFrame) -> DataFrame:
    """Accepted and rejected requests per UTC hour of arrival; no watermark, so nothing is late."""
    decoded = decode_requests(requests)
    return (decoded.groupBy(F.window("received_at", "1 hour").alias("w"))
            .agg(F.count_if("accepted").alias("n_accepted"), F.count_if(~F.col("accepted")).alias("n_rejected"))
            .select(F.col("w.start").alias("window_start"), "n_accepted", "n_rejected"))


def monitor_hourly(requests: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Run ``hourly_counts`` in update mode, writing each micro-batch's changed hours."""
    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch_id={batch_id}")

    writer = hourly_counts(requests).writeStream.outputMode("update").foreachBatch(land)
    return _run(writer, f"{out}/_checkpoint", available_now)


def read_hourly(spark: SparkSession, out: str) -> DataFrame:
    """The latest count of every hour across the written micro-batches."""
    updates = spark.read.schema("window_start timestamp, n_accepted long, n_rejected long, batch_id long") \
        .parquet(f"{out}/updates")
    latest = updates.groupBy("window_start").agg(F.max_by(F.struct("n_accepted", "n_rejected"), "batch_id").alias("r"))
    return latest.select("window_start", "r.n_accepted", "r.n_rejected")


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream of a checkpoint when it first started; restarts keep it."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()["value"])["id"]


def requeue(lost: DataFrame, queue: str) -> None:
    """Append a message for each of ``lost`` (request_id, number, received_at) to the files that feed the stream."""
    body = F.to_json(F.struct("number")).alias("body")
    lost.select("request_id", body, "received_at").write.mode("append").parquet(queue)


def classify_requests(requests: DataFrame, store: BatchStore, contacts: DataFrame, lexicon: DataFrame | None,
                      checkpoint: str, model: str = DEFAULT_MODEL, available_now: bool = True,
                      tagging: Tagging | None = None) -> StreamingQuery:
    """Classify requests per micro-batch; all state lives in the store's run log and verdicts.

    Each micro-batch replays the gate against the stored history plus the log rows of
    earlier committed micro-batches, and writes its own outputs under its batch id.
    ``updated_at`` is the micro-batch's processing time. A new checkpoint may go on with an old
    store: its batches come after all that the store has, and the stream before it is refused.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        run_batch(store, store.first_batch(stream_id(batch.sparkSession, checkpoint)) + batch_id, batch, contacts, lexicon, now, model, tagging)
        batch.unpersist()

    return _run(requests.writeStream.foreachBatch(handle), checkpoint, available_now)
