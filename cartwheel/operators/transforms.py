"""Row-level repairs and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nan_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn NaN into null: in Spark NaN compares greater than every number."""
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in columns})


def keep_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order``; drop ``order``.

    Written as an aggregation (``min_by`` of the row) rather than a
    ``row_number`` window, so each executor reduces its own rows of a key before
    the shuffle: a key repeated millions of times still sends one row per
    partition, and no task ever holds a whole group.
    """
    values = [c for c in df.columns if c not in keys and c not in order]
    rank = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in values]), rank).alias("__first"))
    return picked.select(*keys, *[F.col(f"__first.{c}").alias(c) for c in values])


def default_missing(df: DataFrame, defaults: dict[str, object], types: dict[str, str]) -> DataFrame:
    """Add each column of ``defaults`` that ``df`` lacks, as a typed constant."""
    missing = {c: F.lit(v).cast(types[c]) for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df
