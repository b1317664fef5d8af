"""The contact shard store: contacts partitioned by shard, the number's first five characters.

Lookups of one number, or of the numbers a request batch names, read only their shards:
the shard filter is a partition filter, and rows are sorted by number inside each shard so
Parquet row-group statistics skip most of a shard as well.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialsense.operators.contacts import CONTACT_COLUMNS, shard_of
from dialsense.schemas import CONTACTS
from dialsense.sources.files import folder_stamp, path_exists
from dialsense.session import work_root

SHARD_SCHEMA = T.StructType(CONTACTS.fields + [T.StructField("shard", T.StringType())])
SALT_BUCKETS = 64


def write_shards(contacts: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write all contact rows partitioned by shard.

    Rows are range-partitioned on (shard, number, salt): each task writes a few adjacent
    shards, so the file count stays near the task count, and the salt lets even a number
    holding a large share of all rows spread over several tasks.
    """
    spark = contacts.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64(*CONTACT_COLUMNS), F.lit(SALT_BUCKETS))
    (contacts.repartitionByRange(n, shard_of(F.col("number")), "number", salt)
     .withColumn("shard", shard_of(F.col("number")))
     .sortWithinPartitions("shard", "number")
     .write.mode("overwrite").partitionBy("shard").parquet(path))


def read_shards(spark: SparkSession, path: str, shards: list[str] | None = None) -> DataFrame:
    """Read the shard store; with ``shards`` only those partitions are listed and scanned."""
    df = spark.read.schema(SHARD_SCHEMA).parquet(path)
    if shards is not None:
        df = df.where(F.col("shard").isin(list(shards)))
    return df


def shard_store(spark: SparkSession, contacts_path: str, contacts: DataFrame) -> str:
    """A shard store of ``contacts`` under the work folder, written once per state of the input files."""
    stamp = f"{contacts_path}:{folder_stamp(spark, contacts_path)}"
    digest = hashlib.sha1(stamp.encode()).hexdigest()[:16]
    path = f"{work_root(spark)}/contact-shards-{digest}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        write_shards(contacts, path)
    return path


def shards_of_numbers(numbers: DataFrame) -> list[str]:
    """Distinct shards of a set of numbers, collected for partition pruning.

    Shards are prefixes of up to five digits, so there are at most 99,999, however many numbers come.
    """
    shards = numbers.select(shard_of(F.col("number")).alias("s")).where(F.col("s").isNotNull()).distinct()
    return sorted(r["s"] for r in shards.collect())
