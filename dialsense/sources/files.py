"""File-system checks through Hadoop's FileSystem API, so they work on any storage Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _status(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _status(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _status(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders right under ``path``; none if it doesn't exist."""
    fs, jpath = _status(spark, path)
    return [child.getPath().getName() for child in fs.listStatus(jpath)] if fs.exists(jpath) else []


def make_folder(spark: SparkSession, path: str) -> None:
    fs, jpath = _status(spark, path)
    fs.mkdirs(jpath)


def folder_stamp(spark: SparkSession, path: str) -> str:
    """Number, total size and newest time of the files at ``path``, on any file system Spark reads."""
    fs, target = _status(spark, path)
    files, n, size, newest = fs.listFiles(target, True), 0, 0, 0
    while files.hasNext():
        status = files.next()
        n, size, newest = n + 1, size + status.getLen(), max(newest, status.getModificationTime())
    return f"{n}:{size}:{newest}"
