"""Reading the corpus tables, and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cartwheel.session import shared_dir


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One corpus table, ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused path in the folder that all executors share."""
    return f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    Later stages then start from files that survive the loss of an executor, and
    nothing above is computed again.
    """
    spark = frame.sparkSession
    path = new_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
