"""How sellers ship, how buyers answer, and who comes back.

Reports over the clean tables.  Each reduces its lines to one row per key before it joins or
counts further, so that a seller or person with very many lines costs one row per partition.
A rejected input table gives an empty report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.time import elapsed_days
from cartwheel.plans.cleaning import CleanTables

#: A letter or decimal digit with the letters, digits and combining marks behind it.
WORD = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"


def seller_delivery_lateness(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivered lines per seller, and the share that arrived after the estimated date."""
    late = F.coalesce(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), F.lit(False))
    delivered = orders.where(F.col("order_delivered_customer_date").isNotNull()).select("order_id", late.alias("late"))
    return (items.select("order_id", "seller_id").join(delivered, "order_id").groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("delivered_lines"), F.count_if("late").alias("late_lines"))
            .withColumn("late_share", F.col("late_lines") / F.col("delivered_lines")))


def category_freight_share(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Freight as a share of line value per purchase month and category; null where the value is 0."""
    bought = F.col("order_purchase_timestamp")
    return (items.select("order_id", "product_id", "freight_value", "total_price")
            .join(products.select("product_id", "product_category_name"), "product_id")
            .join(orders.select("order_id", F.year(bought).alias("year"), F.month(bought).alias("month")), "order_id")
            .groupBy("year", "month", "product_category_name")
            .agg(F.sum("freight_value").alias("total_freight"), F.sum("total_price").alias("total_value"))
            .withColumn("freight_share", F.try_divide("total_freight", "total_value")))


def review_response_time(reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Reviews, answered reviews and mean days to the answer: per score, then per seller.

    A review counts once for each seller with a line in its order.
    """
    answered = reviews.select("review_id", "order_id", "review_score",
                              elapsed_days("review_creation_date", "review_answer_timestamp").alias("days"))
    sold = (answered.join(items.select("order_id", "seller_id").distinct(), "order_id")
            .select("review_id", "seller_id", "days").distinct())
    measures = (F.count(F.lit(1)).alias("review_count"), F.count("days").alias("answered_count"), F.avg("days").alias("mean_days"))
    by_score = answered.groupBy("review_score").agg(*measures).select(
        F.lit("score").alias("breakdown"), "review_score", F.lit(None).cast("string").alias("seller_id"),
        "review_count", "answered_count", "mean_days")
    by_seller = sold.groupBy("seller_id").agg(*measures).select(
        F.lit("seller").alias("breakdown"), F.lit(None).cast("bigint").alias("review_score"), "seller_id",
        "review_count", "answered_count", "mean_days")
    return by_score.unionByName(by_seller)


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Of the persons who first bought in a month, how many bought again in each later month.

    A person is reduced to the distinct months of their orders in one pass.
    """
    month = F.trunc(F.to_date("order_purchase_timestamp"), "month")
    months = (orders.where(F.col("order_purchase_timestamp").isNotNull()).select("customer_id", month.alias("month"))
              .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
              .groupBy("customer_unique_id").agg(F.collect_set("month").alias("months")))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_persons"))
    sizes = counts.where("months_since = 0").select("cohort_month", F.col("active_persons").alias("cohort_size"))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "active_persons", "cohort_size",
                    (F.col("active_persons") / F.col("cohort_size")).alias("retention")))


def shipping_lanes(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Shipments, mean handling and transit days and mean freight per route between states.

    A shipment is what one seller sends for one order.
    """
    shipments = items.groupBy("order_id", "seller_id").agg(F.sum("freight_value").alias("freight"))
    stamps = orders.select(
        "order_id", "customer_id",
        elapsed_days("order_approved_at", "order_delivered_carrier_date").alias("handling"),
        elapsed_days("order_delivered_carrier_date", "order_delivered_customer_date").alias("transit"))
    return (shipments.join(stamps, "order_id")
            .join(customers.select("customer_id", "customer_state"), "customer_id")
            .join(sellers.select("seller_id", "seller_state"), "seller_id")
            .groupBy("seller_state", "customer_state")
            .agg(F.count(F.lit(1)).alias("shipments"), F.avg("handling").alias("mean_handling_days"),
                 F.avg("transit").alias("mean_transit_days"),
                 (F.sum("freight").cast("double") / F.count(F.lit(1))).alias("mean_freight")))


def review_word_scores(reviews: DataFrame) -> DataFrame:
    """In how many reviews each word of the messages occurs, and how those reviews score."""
    found = F.array_distinct(F.regexp_extract_all(F.lower("review_comment_message"), F.lit(WORD), F.lit(0)))
    return (reviews.select("review_score", F.explode(found).alias("word")).groupBy("word")
            .agg(F.count(F.lit(1)).alias("review_count"), F.avg("review_score").alias("mean_score"),
                 F.count_if(F.col("review_score").isin(1, 2)).alias("low_scores")))


def _tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    clean = CleanTables.of(spark, source_dir)
    clean.warm(*names)
    return [clean.frame_or_empty(name) for name in names]


def seller_delivery_lateness_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return seller_delivery_lateness(*_tables(spark, source_dir, "order_items", "orders"))


def category_freight_share_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_freight_share(*_tables(spark, source_dir, "order_items", "orders", "products"))


def review_response_time_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_response_time(*_tables(spark, source_dir, "order_reviews", "order_items"))


def cohort_retention_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_retention(*_tables(spark, source_dir, "orders", "customers"))


def shipping_lanes_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipping_lanes(*_tables(spark, source_dir, "order_items", "orders", "customers", "sellers"))


def review_word_scores_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_word_scores(*_tables(spark, source_dir, "order_reviews"))
