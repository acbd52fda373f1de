"""Cutting groups of rows into tiles of bounded size whose pairs are compared in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Rows of a group up to which it is compared in one piece.
TILE_ROWS = 2048


def tiled(rows: DataFrame, group: str, spread: str, total: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Deal ``rows`` to tiles so that any two rows of a ``group`` value meet in exactly one.

    Groups of a single row are left out.  Small groups share tiles, about ``tile_rows``
    rows in each (``total`` is an upper bound of all rows).  A larger group is cut into
    blocks by the hash of column ``spread``, and each pair of blocks gets its own tile,
    so no task ever holds a whole large group.  Adds ``tile``; ``cross``, true where only
    rows of different ``side`` are to be compared; and ``side``, 0 or 1.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / tile_rows)
    own = F.pmod(F.xxhash64(spread), blocks)
    bins = max(1, -(-total // tile_rows))
    tile = F.when(blocks == 1, F.pmod(F.xxhash64(group), F.lit(bins))).otherwise(
        F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))
    return (rows.join(sizes, group)
            .withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .withColumn("tile", tile)
            .withColumn("cross", F.col("own") != F.col("other"))
            .withColumn("side", (F.col("own") > F.col("other")).cast("int"))
            .drop("own", "other", "members"))
