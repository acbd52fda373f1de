"""Reports over the star schema.

Each report is a function of star-table frames, planned by Catalyst: fact rows
join their dimensions on unique keys (so joins never fan out), aggregates are
partially computed on every executor before the shuffle, and adaptive execution
broadcasts a dimension only when its measured size is below the broadcast
threshold.  The ``(spark, source_dir)`` jobs read the star tables back from the
loaded warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.numeric import haversine_km
from cartwheel.plans.cleaning import CleanTables
from cartwheel.plans.warehouse import StarTables, star_frames, zip_centroids


def category_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, total and mean line value per category, largest total first.

    Groups are (English name, source name), and only the English name is
    shown, so each untranslated category is its own row with a null name.
    Lines of products dropped by cleaning have no dimension row and vanish.
    """
    joined = fact.join(products.select("product_id", "product_category_name", "product_category_name_english"),
                       "product_id")
    out = joined.groupBy("product_category_name_english", "product_category_name").agg(
        F.count("order_id").alias("order_count"),
        F.sum("total_price").alias("total_sales"),
        F.avg("total_price").alias("average_order_value"),
    )
    return out.select(F.col("product_category_name_english").alias("category"), "order_count",
                      "total_sales", "average_order_value").orderBy(F.desc("total_sales"))


def seller_delivery(fact: DataFrame, sellers: DataFrame, dates: DataFrame) -> DataFrame:
    """Average whole delivery days per seller over delivered lines, slowest first.

    Lines whose delivery key is the sentinel 0 match no date and drop out.  The
    average of integers truncates toward zero (``sum div count``).  Both
    dimension joins only filter, so they are semi joins.
    """
    delivered = (
        fact.join(sellers.select("seller_id"), "seller_id", "left_semi")
        .join(dates.select(F.col("date_id").alias("delivery_date_id")), "delivery_date_id", "left_semi")
    )
    out = delivered.groupBy("seller_id").agg(
        F.expr("sum(delivery_time) div count(delivery_time)").alias("avg_delivery"))
    return out.select("avg_delivery", "seller_id").orderBy(F.desc("avg_delivery"))


def state_orders(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders and distinct customer IDs per customer state, most orders first."""
    joined = fact.select("order_id", "customer_id").join(
        customers.select("customer_id", "customer_state"), "customer_id")
    out = joined.groupBy("customer_state").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )
    return out.orderBy(F.desc("order_count"))


def _purchase_dates(fact: DataFrame, dates: DataFrame) -> DataFrame:
    return fact.join(dates.withColumnRenamed("date_id", "purchase_date_id"), "purchase_date_id")


def monthly_category_sales(fact: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Lines, orders and sales per purchase month and product category."""
    joined = _purchase_dates(fact, dates).join(products.select("product_id", "product_category_name"), "product_id")
    return joined.groupBy("year", "month", "product_category_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("total_price").alias("total_sales"),
    )


def quarterly_sales(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Lines, orders, price and freight per purchase year and quarter."""
    return _purchase_dates(fact, dates).groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("price").alias("total_price_sum"),
        F.sum("freight_value").alias("total_freight"),
    )


def weekday_sales(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Lines and sales per purchase weekday (Monday 0), with the weekend flag."""
    return _purchase_dates(fact, dates).groupBy("day_of_week", "is_weekend").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("total_price").alias("total_sales"),
    )


def seller_state_sales(fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Active sellers, lines and sales per seller state."""
    joined = fact.join(sellers.select("seller_id", "seller_state"), "seller_id")
    return joined.groupBy("seller_state").agg(
        F.count_distinct("seller_id").alias("active_sellers"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("total_price").alias("total_sales"),
    )


def state_monthly_orders(fact: DataFrame, customers: DataFrame, dates: DataFrame) -> DataFrame:
    """Orders and distinct buying persons per customer state and purchase month."""
    joined = _purchase_dates(fact, dates).join(
        customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
    return joined.groupBy("customer_state", "year", "month").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("customer_unique_id").alias("person_count"),
    )


def seller_monthly_running_sales(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Per seller and month: the month's sales, running sales to date and the month's rank.

    Lines are first reduced to one row per (seller, month), so the per-seller
    windows see at most one row per calendar month, however hot the seller.
    """
    monthly = _purchase_dates(fact, dates).groupBy("seller_id", "year", "month").agg(
        F.sum("price").alias("month_sales"))
    by_seller = Window.partitionBy("seller_id")
    running = by_seller.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "seller_id", "year", "month", F.col("month_sales").cast("double").alias("month_sales"),
        F.sum("month_sales").over(running).cast("double").alias("running_sales"),
        F.dense_rank().over(by_seller.orderBy(F.desc("month_sales"))).cast("int").alias("month_rank"),
    )


def seller_customer_distance(fact: DataFrame, sellers: DataFrame, customers: DataFrame,
                             centroids: DataFrame) -> DataFrame:
    """Great-circle km between the seller's and the customer's zip centroids, per line.

    Lines whose seller or customer zip has no centroid are left out.
    """
    cent = centroids.select(F.col("geolocation_zip_code_prefix").alias("zip"),
                            F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"))
    seller_pos = sellers.join(cent, sellers["seller_zip_code_prefix"] == cent["zip"]).select(
        "seller_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    cust_pos = customers.join(cent, customers["customer_zip_code_prefix"] == cent["zip"]).select(
        "customer_id", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    lines = fact.select("order_id", "order_item_id", "seller_id", "customer_id")
    joined = lines.join(seller_pos, "seller_id").join(cust_pos, "customer_id")
    return joined.select(
        "order_id", "order_item_id", "seller_id", "customer_id",
        haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng")).alias("distance_km"),
    )


def customer_geo_coverage(customers: DataFrame) -> DataFrame:
    """Per customer state: customers, those without coordinates, those without a zip."""
    return customers.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("geolocation_lat").isNull()).alias("without_coordinates"),
        F.count_if(F.col("customer_zip_code_prefix").isNull()).alias("null_zip"),
    )


# Jobs over one raw input folder.  The three warehouse reports read the loaded
# warehouse back; the others use the star tables as built from the clean tables.

def _star(spark: SparkSession, source_dir: str) -> StarTables:
    return StarTables.of(spark, source_dir)


def report_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by product category, read from the loaded warehouse."""
    s = _star(spark, source_dir)
    return category_sales(s.table("fact_order_items"), s.table("dim_products"))


def report_seller_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average whole delivery days per seller, read from the loaded warehouse."""
    s = _star(spark, source_dir)
    return seller_delivery(s.table("fact_order_items"), s.table("dim_sellers"), s.table("dim_date"))


def report_state_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and customer IDs per customer state, read from the loaded warehouse."""
    s = _star(spark, source_dir)
    return state_orders(s.table("fact_order_items"), s.table("dim_customers"))


def monthly_category_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star_frames(spark, source_dir, "fact_order_items", "dim_products", "dim_date")
    return monthly_category_sales(s["fact_order_items"], s["dim_products"], s["dim_date"])


def quarterly_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star_frames(spark, source_dir, "fact_order_items", "dim_date")
    return quarterly_sales(s["fact_order_items"], s["dim_date"])


def weekday_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star_frames(spark, source_dir, "fact_order_items", "dim_date")
    return weekday_sales(s["fact_order_items"], s["dim_date"])


def seller_state_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star_frames(spark, source_dir, "fact_order_items", "dim_sellers")
    return seller_state_sales(s["fact_order_items"], s["dim_sellers"])


def state_monthly_orders_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star_frames(spark, source_dir, "fact_order_items", "dim_customers", "dim_date")
    return state_monthly_orders(s["fact_order_items"], s["dim_customers"], s["dim_date"])


def seller_monthly_running_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star_frames(spark, source_dir, "fact_order_items", "dim_date")
    return seller_monthly_running_sales(s["fact_order_items"], s["dim_date"])


def seller_customer_distance_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star_frames(spark, source_dir, "fact_order_items", "dim_sellers", "dim_customers")
    clean = CleanTables.of(spark, source_dir)
    if clean.has("geolocation"):
        cent = zip_centroids(clean.get("geolocation"))
    else:
        cent = spark.createDataFrame(
            [], "geolocation_zip_code_prefix bigint, geolocation_lat double, geolocation_lng double")
    return seller_customer_distance(s["fact_order_items"], s["dim_sellers"], s["dim_customers"], cent)


def customer_geo_coverage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_geo_coverage(star_frames(spark, source_dir, "dim_customers")["dim_customers"])
