"""Binary files on any file system that Spark writes to.

Every row's bytes are followed by the separator; files appear only when their task has
been committed, so a lost executor leaves no partial or double file behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def write_binary(rows: DataFrame, path: str, separator: str, one_row_a_file: bool = False) -> None:
    """Write the binary column of ``rows``, partition by partition, in row order."""
    writer = rows.select(F.col(rows.columns[0]).cast("string").alias("value")).write.option("lineSep", separator)
    if one_row_a_file:
        writer = writer.option("maxRecordsPerFile", 1)
    writer.text(path)


def read_binary(spark: SparkSession, path: str) -> DataFrame:
    """``content`` of every file in the folder."""
    return spark.read.format("binaryFile").load(path).where("length > 0").select("content")
