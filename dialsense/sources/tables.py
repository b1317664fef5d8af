"""Reading stored tables with explicit schemas."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialsense.schemas import TABLES
from dialsense.session import table_path


class SchemaMismatch(ValueError):
    """A stored file does not carry the columns and types a job declares."""


def _compatible(found: T.DataType, wanted: T.DataType) -> bool:
    if isinstance(wanted, T.ArrayType) and isinstance(found, T.ArrayType):
        return _compatible(found.elementType, wanted.elementType)
    return type(found) is type(wanted)


def check_schema(found: T.StructType, wanted: T.StructType, what: str = "table") -> None:
    """Raise ``SchemaMismatch`` unless every wanted column exists with the wanted type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in wanted.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif not _compatible(have[field.name], field.dataType):
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType, what: str | None = None) -> DataFrame:
    """Read Parquet with a declared schema after checking the files' own footer schema.

    Only footers are read for the check; the scan itself uses the declared schema, so
    columns are pruned and filters pushed down as usual.
    """
    check_schema(spark.read.parquet(path).schema, schema, what or path)
    return spark.read.schema(schema).parquet(path)


def _file_path(uri: str) -> str:
    """The path of a file's URI as Spark's readers take it: decoded, and with no part read as a wildcard."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(uri))


def check_every_file(spark: SparkSession, path: str, schema: T.StructType, at_once: int = 16) -> None:
    """Raise ``SchemaMismatch`` if any file at ``path`` lacks a wanted column.

    Spark reads a column that a file lacks as nulls. So one scan finds the files in which some
    column has no value at all, and only the footers of those few are looked at, ``at_once`` at a
    time; each is read by a task of its own.
    """
    counts = [F.count(name) for name in schema.fieldNames()]
    files = spark.read.schema(schema).parquet(path).groupBy(F.col("_metadata.file_path").alias("file"))
    suspects = (row["file"] for row in files.agg(F.least(*counts).alias("least")).where("least = 0").toLocalIterator())

    def check(uri: str) -> None:
        check_schema(spark.read.parquet(_file_path(uri)).schema, schema, unquote(uri))

    with ThreadPoolExecutor(at_once) as pool:
        while batch := list(islice(suspects, at_once)):
            list(pool.map(check, batch))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` tables with its fixed schema."""
    return read_parquet(spark, table_path(root, name), TABLES[name], name)


def spread(df: DataFrame, parallelism: int | None = None) -> DataFrame:
    """Spread a scan over all cores when it comes from fewer files than there are cores.

    Per-row text work (parsing, normalising, n-grams) runs where the rows are read. A
    table stored as a few large single-row-group files is read by a few tasks, so such an
    input is first dealt round-robin over ``parallelism`` partitions (default: the
    session's default parallelism). An input of many files is left as it is: its scan is
    already parallel and a shuffle would only add cost.
    """
    n = parallelism or df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= n:
        return df
    return df.repartition(n)
