"""Analytics over the clean tables.

``customer_sales`` and ``category_delivery_time`` are the two published window
analytics.  Their groups (a buying person, a product category) can be very
large - one reseller account or one category may hold a big share of all lines
- so their ordered windows use the bucket-split operators of
:mod:`cartwheel.operators.windows` instead of one task per group.

The other functions are per-group profiles (spend per person, lateness per
state, payments per type, ...).  They are plain aggregates, combined on every
executor before the shuffle, so a hot key costs one partial row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.numeric import round2
from cartwheel.functions.text import title_case
from cartwheel.functions.time import elapsed_days
from cartwheel.operators.windows import (
    GROUP_ROWS, POSITION, dense_rank_split, exact_median, rolling_means, running_totals,
)
from cartwheel.plans.cleaning import CleanTables, length_medians, order_installments, sized_products
from cartwheel.plans.warehouse import zip_centroids
from cartwheel.schemas import ddl

CUSTOMER_SALES_COLUMNS = (
    ("customer_unique_id", "string"), ("order_id", "string"), ("price", "double"),
    ("cumulative_sales", "double"), ("total_customer_sales", "double"), ("percent_of_total", "double"),
    ("price_rank", "int"),
)
CATEGORY_DELIVERY_COLUMNS = (
    ("order_id", "string"), ("product_id", "string"), ("product_category_name", "string"),
    ("delivery_time_days", "double"), ("rolling_avg_3d", "double"), ("rolling_avg_7d", "double"),
    ("rolling_avg_14d", "double"), ("category_mean", "double"),
)
# Delivery durations are split into one bucket per minute: a hot category spreads
# over thousands of buckets, while the per-category prefix window still sees only
# one row per minute of duration.
MINUTES_PER_DAY = 1440
# Rolling frames of category_delivery_time: output column -> rows in the frame.
ROLLING_FRAMES = {"rolling_avg_3d": 3, "rolling_avg_7d": 7, "rolling_avg_14d": 14}


def customer_sales(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per line: the person's running spend, lifetime spend, cumulative share and price rank.

    Lines are ordered within each ``customer_unique_id`` by shipping limit,
    order and line number (lines without a number last, then by price, so
    the order is the same every run).  The running sum is split by shipping day; the
    price rank is a dense rank over the person's distinct prices, split by
    whole price.  Freight is excluded.  The share is rounded half to even on the
    binary value and is null when the person's total is 0.
    """
    lines = (
        items.select("order_id", "order_item_id", "shipping_limit_date", "price")
        .join(orders.select("order_id", "customer_id"), "order_id")
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    )
    person = ["customer_unique_id"]
    totals = running_totals(
        lines, person,
        [F.col("shipping_limit_date"), F.col("order_id"), F.col("order_item_id").asc_nulls_last(), F.col("price")],
        F.to_date("shipping_limit_date"),
        {"cumulative_sales": F.col("price")},
    )
    ranked = dense_rank_split(totals, person, "price", -F.floor("price"), name="price_rank")
    running = F.col("cumulative_sales").cast("double")
    total = F.col("__total_cumulative_sales").cast("double")
    return ranked.select(
        "customer_unique_id", "order_id", "price", running.alias("cumulative_sales"),
        total.alias("total_customer_sales"),
        round2(F.try_divide(running, total) * 100).alias("percent_of_total"),
        "price_rank",
    )


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Orders with both stamps and a strictly positive delivery time, in fractional days."""
    days = elapsed_days("order_purchase_timestamp", "order_delivered_customer_date")
    return (
        orders.na.drop(subset=["order_delivered_customer_date", "order_purchase_timestamp"])
        .select("order_id", days.alias("delivery_time_days"))
        .where(F.col("delivery_time_days") > 0)
    )


def delivered_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of clean products in positively delivered orders, with their category."""
    return (
        items.select("order_id", "order_item_id", "product_id")
        .join(products.select("product_id", "product_category_name"), "product_id")
        .join(delivered_orders(orders), "order_id")
    )


def category_delivery_time(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per delivered line: its category's rolling means over 3, 7 and 14 rows, and the mean.

    Rows are ordered within each category by delivery days, order and line
    number (lines without a number last, then by product); the frames count
    rows, not days.  Positions are computed split by
    delivery minute, then the rolling frames run per chunk of consecutive rows.
    The category mean comes from the same pass's totals.  All means are
    rounded half to even on the binary value.
    """
    lines = delivered_lines(items, orders, products)
    cat = ["product_category_name"]
    positioned = running_totals(
        lines, cat,
        [F.col("delivery_time_days"), F.col("order_id"), F.col("order_item_id").asc_nulls_last(),
         F.col("product_id")],
        F.floor(F.col("delivery_time_days") * MINUTES_PER_DAY),
        {"__days": F.col("delivery_time_days")},
    )
    rolled = rolling_means(positioned, cat, ROLLING_FRAMES, "delivery_time_days")
    mean = F.col("__total___days") / F.col(GROUP_ROWS)
    return rolled.select(
        "order_id", "product_id", "product_category_name", "delivery_time_days",
        *[round2(name).alias(name) for name in ROLLING_FRAMES],
        round2(mean).alias("category_mean"),
    ).drop(POSITION)


def category_delivery_median(rows: DataFrame) -> DataFrame:
    """Exact median, count and maximum of delivery days per category (unrounded).

    The median comes from counts per distinct duration and exact positions
    (split by delivery minute), so a large category is never gathered into one
    task.
    """
    cat = ["product_category_name"]
    stats = rows.groupBy(*cat).agg(F.count(F.lit(1)).alias("line_count"),
                                   F.max("delivery_time_days").alias("max_days"))
    minute = F.floor(F.col("delivery_time_days") * MINUTES_PER_DAY)
    median = exact_median(rows, cat, "delivery_time_days", minute, "median_days")
    return stats.join(median, cat).select("product_category_name", "line_count", "median_days", "max_days")


def approx_category_delivery_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per category.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    about ``1 / accuracy``), merged across executors, so no group is buffered
    whole.
    """
    q = F.percentile_approx("delivery_time_days", [0.5, 0.9], accuracy)
    return rows.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("line_count"), q.alias("__q")
    ).select("product_category_name", "line_count",
             F.col("__q")[0].alias("p50_days"), F.col("__q")[1].alias("p90_days"))


def approx_state_persons(customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct persons per state (HyperLogLog++), with the exact row count."""
    return customers.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("approx_persons"),
        F.count(F.lit(1)).alias("exact_customers"),
    )


def person_lines(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    return (
        items.select("order_id", "price", "freight_value")
        .join(orders.select("order_id", "customer_id", "order_purchase_timestamp"), "order_id")
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    )


def customer_lifetime_spend(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person: orders, lines, spend, freight and first and last purchase."""
    return person_lines(items, orders, customers).groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("price").alias("total_spend"),
        F.sum("freight_value").alias("total_freight"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )


def customer_order_frequency(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How many persons placed exactly n orders, for each n present."""
    per_person = (
        orders.select("order_id", "customer_id")
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id").agg(F.count_distinct("order_id").alias("orders_per_person"))
    )
    return per_person.groupBy("orders_per_person").agg(F.count(F.lit(1)).alias("person_count"))


def late_delivery_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders, late ones (after the estimate) and the late share, per state."""
    delivered = orders.where(F.col("order_delivered_customer_date").isNotNull()).select(
        "customer_id",
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late"))
    joined = delivered.join(customers.select("customer_id", "customer_state"), "customer_id")
    out = joined.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.col("late")).alias("late_orders"),
    )
    return out.withColumn("late_share", F.col("late_orders") / F.col("delivered_orders"))


def payment_type_summary(payments: DataFrame) -> DataFrame:
    """Rows, orders, value and mean installments per payment type."""
    return payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("payment_value").alias("total_value"),
        F.avg("payment_installments").alias("mean_installments"),
    )


def order_payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order in lines or payments: what the lines cost, what was paid, the difference.

    Both sides are reduced to one row per order before the full outer join.
    """
    cost = items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("items_total"))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid_total"))
    both = cost.join(paid, "order_id", "full_outer")
    return both.select("order_id", F.col("items_total").cast("double").alias("items_total"),
                       F.col("paid_total").cast("double").alias("paid_total"),
                       (F.col("paid_total") - F.col("items_total")).cast("double").alias("difference"))


def category_review_scores(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews and mean score per category, each (review, category) pair once."""
    pairs = (
        reviews.select("review_id", "order_id", "review_score")
        .join(items.select("order_id", "product_id"), "order_id")
        .join(products.select("product_id", "product_category_name"), "product_id")
        .select("review_id", "product_category_name", "review_score")
        .distinct()
    )
    return pairs.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("review_score").alias("mean_score"),
    )


def seller_review_scores(reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Reviews, mean score and low scores per seller, each (review, seller) pair once."""
    pairs = (
        reviews.select("review_id", "order_id", "review_score")
        .join(items.select("order_id", "seller_id"), "order_id")
        .select("review_id", "seller_id", "review_score")
        .distinct()
    )
    return pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("review_score").alias("mean_score"),
        F.count_if(F.col("review_score").isin(1, 2)).alias("low_scores"),
    )


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Orders per status and how many carry each lifecycle stamp."""
    return orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("order_approved_at").alias("approved"),
        F.count("order_delivered_carrier_date").alias("handed_to_carrier"),
        F.count("order_delivered_customer_date").alias("delivered"),
        F.count_if(F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp"))
        .alias("delivered_before_purchase"),
    )


def city_name_title_case(*cities: DataFrame) -> DataFrame:
    """Every distinct raw city text mapped to its title case.

    Each input is a one-column frame of raw city texts; duplicates are removed
    (per executor first) before title casing, so each spelling is cased once.
    """
    names = cities[0]
    for other in cities[1:]:
        names = names.unionByName(other)
    distinct = names.where(F.col("raw_city").isNotNull()).distinct()
    return distinct.select("raw_city", title_case("raw_city").alias("clean_city"))


# Jobs over one raw input folder.

def _clean(spark: SparkSession, source_dir: str, *needed: str) -> CleanTables:
    clean = CleanTables.of(spark, source_dir)
    if len(needed) > 1:
        clean.warm(*needed)
    return clean


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def customer_sales_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the sales of every person, line by line, and return them; no rows when an input is rejected."""
    c = _clean(spark, source_dir, "order_items", "orders", "customers")
    if not all(c.has(t) for t in ("order_items", "orders", "customers")):
        return _empty(spark, ddl(CUSTOMER_SALES_COLUMNS))
    return c.written("window_customer_sales", customer_sales(c.get("order_items"), c.get("orders"), c.get("customers")))


def category_delivery_time_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the delivery times of every category, line by line, and return them; no rows when an input is rejected."""
    c = _clean(spark, source_dir, "order_items", "orders", "products")
    if not all(c.has(t) for t in ("order_items", "orders", "products")):
        return _empty(spark, ddl(CATEGORY_DELIVERY_COLUMNS))
    return c.written("window_category_delivery_time",
                     category_delivery_time(c.get("order_items"), c.get("orders"), c.get("products")))


def _delivered_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lines that category_delivery_time has, without its rolling means."""
    c = _clean(spark, source_dir, "order_items", "orders", "products")
    return delivered_lines(c.frame_or_empty("order_items"), c.frame_or_empty("orders"), c.frame_or_empty("products"))


def category_delivery_median_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_delivery_median(_delivered_lines(spark, source_dir))


def approx_category_delivery_quantiles_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_category_delivery_quantiles(_delivered_lines(spark, source_dir))


def approx_state_persons_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_state_persons(_clean(spark, source_dir).frame_or_empty("customers"))


def customer_lifetime_spend_table(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _clean(spark, source_dir, "order_items", "orders", "customers")
    return customer_lifetime_spend(c.frame_or_empty("order_items"), c.frame_or_empty("orders"),
                                   c.frame_or_empty("customers"))


def customer_order_frequency_table(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _clean(spark, source_dir, "orders", "customers")
    return customer_order_frequency(c.frame_or_empty("orders"), c.frame_or_empty("customers"))


def late_delivery_by_state_table(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _clean(spark, source_dir, "orders", "customers")
    return late_delivery_by_state(c.frame_or_empty("orders"), c.frame_or_empty("customers"))


def payment_type_summary_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_type_summary(_clean(spark, source_dir).frame_or_empty("order_payments"))


def order_payment_reconciliation_table(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _clean(spark, source_dir, "order_items", "order_payments")
    return order_payment_reconciliation(c.frame_or_empty("order_items"), c.frame_or_empty("order_payments"))


def category_review_scores_table(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _clean(spark, source_dir, "order_reviews", "order_items", "products")
    return category_review_scores(c.frame_or_empty("order_reviews"), c.frame_or_empty("order_items"),
                                  c.frame_or_empty("products"))


def seller_review_scores_table(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _clean(spark, source_dir, "order_reviews", "order_items")
    return seller_review_scores(c.frame_or_empty("order_reviews"), c.frame_or_empty("order_items"))


def order_status_counts_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_status_counts(_clean(spark, source_dir).frame_or_empty("orders"))


def order_installments_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Installments summed per order, with its payment row count."""
    return order_installments(_clean(spark, source_dir).frame_or_empty("order_payments"))


def zip_centroids_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean coordinates and point count per zip prefix of the clean geolocation."""
    return zip_centroids(_clean(spark, source_dir).frame_or_empty("geolocation"))


def product_length_medians_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exact medians that fill missing product name and description lengths."""
    sized = sized_products(_clean(spark, source_dir).raw("raw_products"))
    return length_medians(sized).select(F.col("product_name_length").alias("median_name_length"),
                                        F.col("product_description_length").alias("median_description_length"))


def city_name_title_case_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw city spellings of customers, sellers and geolocation, title-cased."""
    c = _clean(spark, source_dir)
    return city_name_title_case(
        c.raw("raw_customers").select(F.col("customer_city").alias("raw_city")),
        c.raw("raw_sellers").select(F.col("seller_city").alias("raw_city")),
        c.raw("raw_geolocation").select(F.col("geolocation_city").alias("raw_city")),
    )
