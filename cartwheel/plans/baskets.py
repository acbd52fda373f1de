"""Which products are bought together, and how much more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans.cleaning import CleanTables
from cartwheel.sources.stages import staged

#: Products of one order that are paired in one task.
BLOCK_PRODUCTS = 1000


def products_bought_together(items: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Every pair of products found in the same order: orders with both, orders with each, and lift.

    Several lines of a product in an order count once.  Lift is how many times more orders
    hold both products than if they were bought independently.

    An order with very many products is cut into blocks of products, and each pair of blocks
    is joined on its own.  So no task gets all pairs of such an order, and every pair is
    still met exactly once.
    """
    baskets = staged(items.select("order_id", "product_id").distinct(), "baskets")
    sizes = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("products"))
    total = sizes.count()
    shared = sizes.where("products > 1").select(
        "order_id", F.ceil(F.col("products") / block_products).cast("int").alias("blocks"))
    lines = baskets.join(shared, "order_id").withColumn(
        "own", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = lines.select("order_id", F.col("own").alias("block_a"), every.alias("block_b"), F.col("product_id").alias("product_a"))
    right = lines.select("order_id", every.alias("block_a"), F.col("own").alias("block_b"), F.col("product_id").alias("product_b"))
    pairs = (left.join(right, ["order_id", "block_a", "block_b"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("order_count")))
    holders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    return (pairs.join(holders.toDF("product_a", "orders_a"), "product_a").join(holders.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "order_count", "orders_a", "orders_b",
                    (F.col("order_count") * F.lit(float(total)) / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def products_bought_together_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs of ``source_dir``'s clean lines; no rows when those are rejected."""
    return products_bought_together(CleanTables.of(spark, source_dir).frame_or_empty("order_items"))

