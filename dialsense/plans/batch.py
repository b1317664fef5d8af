"""One batch of classification requests against stored history, end to end.

decode -> requested contacts (their shards only) -> variants -> gate replay against the
run log of earlier committed batches -> verdicts for numbers that earned a run -> run-log
rows, verdict changes, rejected and skipped requests written under the batch id, then
committed. The same function serves a backfill batch and each micro-batch of the stream.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialsense.operators.contacts import current_contacts, name_variants, variant_counts
from dialsense.operators.history import new_log_rows, refresh_gate, replay_gate, variant_drift
from dialsense.operators.sinks import CONTACTS_TYPE, BatchStore
from dialsense.operators.tagging import DEFAULT_MODEL, fits
from dialsense.plans.classify import Tagging, label_variants, verdicts
from dialsense.sources.requests import accepted_requests, decode_requests, rejected_requests
from dialsense.sources.shards import shards_of_numbers


def requested_contacts(contacts: DataFrame, accepted: DataFrame) -> DataFrame:
    """Contact rows of requested numbers, each row once however often it was requested.

    ``contacts`` carries a ``shard`` column; joining on (shard, number) lets a shard store
    prune partitions at run time as well.
    """
    wanted = accepted.select("shard", "number").distinct()
    return contacts.join(wanted, ["shard", "number"], "left_semi")


def classify_requested(accepted: DataFrame, contacts: DataFrame, lexicon: DataFrame,
                       model: str = DEFAULT_MODEL) -> DataFrame:
    """Verdicts of just the requested numbers, without the gate."""
    asked = accepted.groupBy("number").agg(F.count(F.lit(1)).alias("n_requests"))
    found = verdicts(label_variants(name_variants(current_contacts(requested_contacts(contacts, accepted))),
                                    lexicon, model))
    joined = asked.join(found, "number", "left")
    return joined.select("number", "n_requests", F.col("n_variants").isNotNull().alias("has_contacts"),
                         "label", "weight", "status")


def plan_batch(requests: DataFrame, contacts: DataFrame, runs_for: Callable[[list[str]], DataFrame],
               lexicon: DataFrame | None, model: str = DEFAULT_MODEL,
               tagging: Tagging | None = None) -> dict[str, DataFrame]:
    """The outputs of one batch, unwritten: replay, new log rows, verdicts, rejected, skipped.

    ``contacts`` must carry ``shard`` (a shard store, ideally, so that only the shards the
    batch names are read); ``runs_for(shards)`` returns (phone_number, n_runs) of the run
    history visible to this batch, for at least the numbers of those shards.
    The decoded requests, the requested numbers' variants and the replay feed several
    outputs, so they are cached for the batch (a lost cache block is recomputed from the
    batch's input, which is fixed).
    """
    decoded = decode_requests(requests, keep_body=True).persist()
    accepted = accepted_requests(decoded)
    # A static partition filter: only the shards this batch names are listed and read.
    shards = shards_of_numbers(accepted)
    contacts = contacts.where(F.col("shard").isin(shards))
    asked = accepted.select("number").distinct()
    # Too many numbers to broadcast take in most contacts of their shards. Shuffling all contacts to drop the others would
    # cost more than it saves: the gate's replay leaves them out.
    if fits(asked):
        contacts = contacts.join(F.broadcast(asked), "number", "left_semi")
    variants = name_variants(current_contacts(contacts)).persist()
    counts = variant_counts(variants)
    runs = runs_for(shards).join(asked.withColumnRenamed("number", "phone_number"), "phone_number", "left_semi")
    replay = replay_gate(accepted, refresh_gate(counts, runs)).persist()
    earned = replay.where(F.col("n_new_runs") > 0).select("number")
    # Spread by variant, as one busy number may have most of them and tagging is the costly step.
    due = variants.join(earned, "number", "left_semi").repartition("number", "name_hash")
    verdict = verdicts(label_variants(due, lexicon, model, tagging))
    return {
        "decoded": decoded,
        "variants": variants,
        "replay": replay,
        "runs": new_log_rows(replay),
        "verdicts": verdict,
        "rejected": rejected_requests(decoded),
        "skipped": replay.where("skipped").select("number", "n_requests"),
    }


def _changes(verdict: DataFrame, now: dt.datetime) -> DataFrame:
    """Verdicts as rows of the verdict table."""
    return verdict.select(
        F.col("number").alias("phone_number"), F.lit(CONTACTS_TYPE).alias("type"),
        F.col("status").cast("int").alias("status"), F.lit(now).cast("timestamp_ntz").alias("updated_at"))


def run_batch(store: BatchStore, batch_id: int, requests: DataFrame, contacts: DataFrame, lexicon: DataFrame | None,
              now: dt.datetime, model: str = DEFAULT_MODEL, tagging: Tagging | None = None) -> None:
    """Plan a batch against the history of earlier committed batches, write it, commit it.

    Re-running a batch that wasn't committed overwrites its own folders and reads only earlier
    batches, so a retry neither sees its own log rows nor adds a second set. Names are tagged
    by the lexicon, or by ``tagging`` if given.
    """
    requests = requests.select("request_id", "body", "received_at")
    out = plan_batch(requests, contacts, lambda shards: store.run_counts(shards, before=batch_id), lexicon, model, tagging)
    store.write_batch(batch_id, out["runs"], _changes(out["verdicts"], now), out["rejected"], out["skipped"])
    for name in ("replay", "variants", "decoded"):
        out[name].unpersist()


def reclassify_drifted(store: BatchStore, batch_id: int, contacts: DataFrame, lexicon: DataFrame | None,
                       now: dt.datetime, model: str = DEFAULT_MODEL, tagging: Tagging | None = None) -> None:
    """Classify every number whose names changed by more than 15% since its last run, as one batch.

    The gate plays no part, as it may stay shut for such numbers. Each gets one run-log row with its
    present variant count, so a second run finds nothing to do.
    """
    variants = name_variants(current_contacts(contacts)).persist()
    drift = variant_drift(variant_counts(variants), store.run_state(before=batch_id))
    moved = drift.where("moved").select("number", "n_variants").persist()
    due = variants.join(moved, "number", "left_semi").repartition("number", "name_hash")
    verdict = verdicts(label_variants(due, lexicon, model, tagging))
    runs = moved.select(F.col("number").alias("phone_number"), F.col("n_variants").cast("int").alias("count"),
                        F.lit(1).cast("long").alias("run_seq"))
    store.write_batch(batch_id, runs, _changes(verdict, now))
    moved.unpersist()
    variants.unpersist()
