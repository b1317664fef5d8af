"""Place documents on shards so that few of them move when a shard comes or goes.

A table with a prime number of slots is filled by the shards in turn: each claims the next free slot in
its own order of preference. A document's hash names its slot and so its shard, in constant time, and all
shards get the same number of slots within one.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialsense.llm.common import carried, read_documents

#: Slots of the table; a prime, some hundred times the number of shards.
SLOTS = 65_537
SHARDS = tuple(f"shard-{i:04d}" for i in range(256))


def fill_table(shards: tuple[str, ...], slots: int = SLOTS) -> list[int]:
    """The place in ``shards`` of the shard that owns each slot. ``slots`` must be prime and at least as many."""
    if not shards or len(set(shards)) < len(shards) or slots < len(shards) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("need different shard names and a prime number of slots, no fewer than the shards")
    # A shard prefers the slots start, start + step, start + 2 * step, ...: as slots is prime, that is all of them.
    at = [zlib.crc32(s.encode()) % slots for s in shards]
    steps = [zlib.crc32(b"step " + s.encode()) % (slots - 1) + 1 for s in shards]
    owner, claimed = [-1] * slots, 0
    while True:
        for i, step in enumerate(steps):
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step) % slots
            owner[at[i]] = i
            claimed += 1
            if claimed == slots:
                return owner


def slot_table(spark: SparkSession, shards: tuple[str, ...], slots: int = SLOTS) -> DataFrame:
    """(slot, shard), one row per slot."""
    owners, names = F.lit(json.dumps(fill_table(shards, slots))), F.lit(json.dumps(shards))
    table = spark.range(1).select(F.from_json(names, "array<string>").alias("names"), F.posexplode(F.from_json(owners, "array<int>")).alias("slot", "owner"))
    return table.select("slot", F.col("names")[F.col("owner")].alias("shard"))


def slot_of(doc_id: Column, text: Column, slots: int = SLOTS) -> Column:
    """A document's slot, by its id; rows without an id are spread by their text."""
    key = F.when(doc_id.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(doc_id))
    return F.pmod(key, F.lit(slots)).cast("int")


def place(docs: DataFrame, shards: tuple[str, ...] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """(doc, slot, shard): each row of ``docs`` as a struct, and its place. Rows with the same id share a shard."""
    table = F.broadcast(slot_table(docs.sparkSession, shards, slots))  # one small row for each slot
    return carried(docs, slot_of(docs["doc_id"], docs["text"], slots).alias("slot")).join(table, "slot").select("doc", "slot", "shard")


def write_shards(docs: DataFrame, path: str, shards: tuple[str, ...] = SHARDS, slots: int = SLOTS) -> None:
    """Write ``docs`` as Parquet with one folder per shard. Slots spread a shard's rows over several tasks."""
    placed = place(docs, shards, slots).repartition("slot")
    placed.select("doc", "shard").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot and shard of every document."""
    return place(read_documents(spark, tables_dir)).select("doc.doc_id", "slot", "shard")
