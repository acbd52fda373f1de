"""Near-duplicate embeddings by tiled comparison in principal-component order.

Vectors are turned so that their leading coordinates carry most of what tells them apart.
Near ones lie close on the first coordinate, which cuts each label into strips; strips are
compared in tiles.  In a tile the products of the leading coordinates are added up first.
What the remaining coordinates can still add is at most the product of the two remainders'
norms, so pairs that cannot reach the threshold are given up early.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwheel.llm.components import connected_components, local_roots
from cartwheel.llm.tables import read_table, stored
from cartwheel.llm.tiles import tiled

THRESHOLD = 0.98
LEADING = 16
ROWS_AT_ONCE = 256
#: Rounding of unit vectors' products, allowed for in bounds.
SLACK = 1e-9


def principal_axes(vectors: DataFrame, dimension: int) -> np.ndarray:
    """Principal axes of all unit vectors in the column ``unit``, strongest first, as columns."""
    from pyspark.ml.feature import PCA
    from pyspark.ml.functions import array_to_vector

    rows = vectors.select(array_to_vector("unit").alias("unit"))
    if len(rows.take(2)) < 2:
        return np.eye(dimension)
    axes = PCA(k=dimension, inputCol="unit", outputCol="turned").fit(rows).pc.toArray()
    return axes if np.allclose(axes.T @ axes, np.eye(dimension), atol=1e-10) else np.eye(dimension)


def _compare_tile(axes: np.ndarray, threshold: float):
    def run(tile: pa.Table) -> pa.Table:
        n, dimension = len(tile), len(axes)
        vectors = tile["vector"].combine_chunks().flatten().to_numpy().reshape(n, dimension)
        unit = vectors / np.sqrt((vectors ** 2).sum(axis=1))[:, None]
        turned = unit @ axes
        lead = turned[:, :LEADING]
        rest = np.sqrt((turned[:, LEADING:] ** 2).sum(axis=1))
        home, side = tile["home"].combine_chunks().to_numpy(zero_copy_only=False), tile["side"].to_numpy()
        strip = tile["strip"].to_numpy()
        cross, weight = tile["cross"][0].as_py(), tile["weight"].to_numpy()
        links = np.zeros(n, np.int64)
        left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for k in range(0, n, ROWS_AT_ONCE):
            part = slice(k, min(k + ROWS_AT_ONCE, n))
            open_ = lead[part] @ lead.T + rest[part, None] * rest >= threshold - SLACK
            open_ &= np.arange(k, part.stop)[:, None] < np.arange(n)
            open_ &= home[part, None] | home  # two guests meet in their own strip
            open_ &= strip[part, None] == strip  # small strips share a tile
            if cross:
                open_ &= side[part, None] != side
            i, j = np.nonzero(open_)
            for begin in range(0, len(i), 1 << 16):
                a, b = i[begin:begin + (1 << 16)] + k, j[begin:begin + (1 << 16)]
                near = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
                left.append(a[near])
                right.append(b[near])
        i, j = np.concatenate(left), np.concatenate(right)
        np.add.at(links, i, weight[j])
        np.add.at(links, j, weight[i])
        linked = np.flatnonzero(links)
        root = local_roots(n, i, j)[linked]
        ids = tile["id"].combine_chunks()
        return pa.table({"id": ids.take(pa.array(linked)), "links": links[linked], "near": ids.take(pa.array(root))})
    return run


def embedding_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label", threshold: float = THRESHOLD) -> DataFrame:
    """``id, n_links, component`` of every row.

    Vectors with the same label are linked if their cosine is at least ``threshold``
    (above 0); the component is the smallest id reachable.  Equal vectors are compared once
    and count with all their copies.  Vectors that are null, zero or hold null or non-finite
    numbers, and those with a null label, have no links and are their own component, as are
    rows with a null id (component null).  Vectors of different lengths are never linked.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    kind = rows.schema["id"].dataType.simpleString()
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)) & F.col("label").isNotNull() & F.col("id").isNotNull()
    classes = stored(rows.where(valid).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"))
                     .withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))
                     .withColumn("unit", F.transform("vector", lambda x: x / F.col("norm"))), "vectors")
    found = None
    for size, total in classes.groupBy(F.size("vector")).count().collect():  # one row per vector length
        part = _links(classes.where(F.size("vector") == size), size, total, threshold, kind)
        found = part if found is None else found.union(part)
    own = classes.select("label", "vector", F.col("id").alias("class"), "weight")
    if found is None:
        own = own.select("*", F.lit(0).cast("long").alias("links"), F.col("class").alias("component"))
    else:
        found = stored(found, "links")
        counts = found.groupBy(F.col("id").alias("class")).agg(F.sum("links").alias("links"))
        groups = connected_components(found.select("id", "near")).withColumnRenamed("node", "class")
        own = own.join(counts, "class", "left").join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))
    known = rows.where(valid).select("id", "label", "vector").join(own, ["label", "vector"]).select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component")
    return known.union(rows.where(~valid).select("id", F.lit(0).cast("long"), "id"))


def _links(classes: DataFrame, dimension: int, total: int, threshold: float, kind: str) -> DataFrame:
    axes = principal_axes(classes, dimension)
    first = F.aggregate(F.zip_with("unit", F.array(*map(F.lit, axes[:, 0].tolist())), lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    width = float(np.sqrt(max(2 - 2 * threshold, 0))) + 1e-6  # near vectors differ by less on any axis
    strips = classes.select("id", "weight", "vector", "label", F.floor(first / width).alias("at"))
    rows = strips.select("id", "weight", "vector", F.explode(F.array(
        F.struct(F.xxhash64("label", "at").alias("strip"), F.lit(True).alias("home")),
        F.struct(F.xxhash64("label", F.col("at") - 1).alias("strip"), F.lit(False).alias("home")))).alias("to")).select(
        "id", "weight", "vector", "to.strip", "to.home")
    return (tiled(rows, "strip", "id", 2 * total).groupBy("tile", "cross")
            .applyInArrow(_compare_tile(axes, threshold), f"id {kind}, links long, near {kind}"))


def near_embeddings_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, and whether it is the one to keep."""
    groups = embedding_groups(read_table(spark, source_dir, "embeddings"))
    return groups.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                         (F.col("id") == F.col("component")).alias("kept"))
