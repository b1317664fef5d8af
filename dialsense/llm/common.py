"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialsense.session import new_run_dir, table_path

#: White space that separates words: the blank and the controls from tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def words_of(text: Column) -> Column:
    """The words of a text, maximal runs of anything but white space; none if it is null."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, "documents"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared work folder and read it back.

    Later steps then read files that every executor can reach, so a lost executor costs no
    recomputation, and Spark knows the table's true size when it picks a join.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(doc_id: Column, text: Column) -> list[Column]:
    """Two independent 64-bit hashes that name a row by its id and text; never null.

    Rows that repeat both share the key.
    """
    return [F.xxhash64(doc_id, text).alias("key1"), F.xxhash64(F.lit("row"), text, doc_id).alias("key2")]


def carried(docs: DataFrame, *more: Column) -> DataFrame:
    """The whole row as one struct ``doc`` beside derived columns, so that names cannot clash."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *more)
