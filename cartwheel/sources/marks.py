"""Marks: empty files whose names record what has been committed.

Adding one is a single step of the file system, so readers see a commit whole or
not at all.  Marks are never changed or removed.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def marks(spark: SparkSession, path: str) -> list[str]:
    """The names of all marks under ``path``."""
    files, folder = _folder(spark, path)
    return [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []


def add_mark(spark: SparkSession, path: str, name: str) -> None:
    """Add a mark; fails if it is there already."""
    files, folder = _folder(spark, path)
    files.mkdirs(folder)
    files.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, name), False).close()
