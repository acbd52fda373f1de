"""Connected components of link tables, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from cartwheel.llm.tables import stored


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and links left[k]-right[k]: the smallest node reachable from each."""
    root = np.arange(n)
    while len(left):
        before = root.copy()
        low = np.minimum(root[left], root[right])
        for ends in (left, right):
            np.minimum.at(root, root[ends], low)
            np.minimum.at(root, ends, low)
        root = root[root]
        if np.array_equal(root, before):
            break
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that a link touches.

    ``links`` has two columns of node ids; the component is the smallest id that
    can be reached.  Each pass hangs every node's larger neighbours on its smallest
    one, then its smaller neighbours, until only stars are left (a logarithmic
    number of passes).  Minima are combined before they are shuffled, so a node with
    very many links costs no more than its links; the link table itself never leaves
    the executors.  Links with a null end and links from a node to itself are ignored.
    """
    a, b = links.columns
    stars = stored(
        links.where(f"`{a}` <> `{b}`")
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    while True:
        ends = F.explode(F.array(F.struct(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                 F.struct(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
        unfinished = (stars.select(ends.alias("end")).groupBy("end.node")
                      .agg(F.sum("end.up").alias("up"), F.sum("end.down").alias("down"))
                      .where("up > 1 or (up > 0 and down > 0)"))
        if unfinished.isEmpty():
            break
        stars = stored(_small_star(_large_star(stars)), "links")
    return (stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(stars.select("low", "low").distinct()))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    return (links.join(least, "high")
            .select(F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"),
                    F.col("least").alias("low"))
            .distinct())
