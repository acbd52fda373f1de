"""The star schema: four dimensions and the line-grain sales fact.

Builders take clean tables and return lazy frames.  :func:`load_star` builds
all five, stages each as Parquet in the cluster's shared checkpoint folder,
checks them, and only then replaces the five warehouse tables; if a required
input is missing or a build fails, nothing is replaced and one row is appended
to the error log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.time import calendar_parts, date_key, elapsed_whole_days
from cartwheel.operators.transforms import default_missing
from cartwheel.plans.cleaning import CleanTables, order_installments
from cartwheel.schemas import STAR_ORDER, STAR_TABLES, ddl
from cartwheel.session import job_dir, remove_own_folder, run_parallel, shared_dir
from cartwheel.sources.warehouse import ErrorLog, Warehouse, conform_star

# The clean tables a load needs, in the order a missing one is reported.
REQUIRED_INPUTS = ("order_items", "customers", "products", "sellers", "orders")


def dim_date(orders: DataFrame) -> DataFrame:
    """Calendar dates on which orders were bought or delivered, with attributes.

    One scan: each order emits its two dates, nulls are dropped and dates are
    made distinct (a partial aggregate per executor, then a small shuffle).
    Only observed dates appear, so the dimension has gaps and no row 0.
    """
    dates = orders.select(F.explode(F.array(
        F.to_date("order_purchase_timestamp"), F.to_date("order_delivered_customer_date"))).alias("date"))
    days = dates.where(F.col("date").isNotNull()).distinct()
    return conform_star(days.withColumns(calendar_parts("date")), "dim_date")


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude per non-null zip prefix, with the point count."""
    return (
        geolocation.where(F.col("geolocation_zip_code_prefix").isNotNull())
        .groupBy("geolocation_zip_code_prefix")
        .agg(F.avg("geolocation_lat").alias("geolocation_lat"),
             F.avg("geolocation_lng").alias("geolocation_lng"),
             F.count(F.lit(1)).alias("point_count"))
    )


def dim_customers(customers: DataFrame, geolocation: DataFrame | None) -> DataFrame:
    """Clean customers with their zip centroid; null coordinates without one.

    Geolocation is reduced to one row per zip before the join, so the join is
    one-to-one on the customer side and never fans out.
    """
    if geolocation is None:
        out = customers.withColumns({
            "geolocation_lat": F.lit(None).cast("double"),
            "geolocation_lng": F.lit(None).cast("double"),
        })
    else:
        cent = zip_centroids(geolocation).drop("point_count")
        out = customers.join(
            cent, customers["customer_zip_code_prefix"] == cent["geolocation_zip_code_prefix"], "left")
    return conform_star(out, "dim_customers")


def dim_products(products: DataFrame, translation: DataFrame | None) -> DataFrame:
    """Clean products with the English category; ``Unknown`` without a lookup.

    A product whose category has no lookup row gets null.  The match is exact
    and case-sensitive.
    """
    if translation is None:
        out = products.withColumn("product_category_name_english", F.lit("Unknown"))
    else:
        out = products.join(translation, "product_category_name", "left")
    return conform_star(out, "dim_products")


def dim_sellers(sellers: DataFrame) -> DataFrame:
    return conform_star(sellers, "dim_sellers")


def fact_order_items(items: DataFrame, orders: DataFrame, payments: DataFrame | None = None,
                     payments_available: bool = True) -> DataFrame:
    """One row per clean line, left-joined to its order.

    Date keys are computed from the stamps (``yyyyMMdd``), which equals a
    lookup in ``dim_date`` because both come from the same orders.  An
    undelivered line gets ``delivery_date_id`` 0, which matches no date.
    Whole delivery days truncate toward zero and are 0 when unknown.

    When the lines carry no ``payment_installments`` they are derived from
    ``payments``: the order's sum, or 1 when it has no payment rows (or when
    payments are unavailable).
    """
    order_cols = orders.select("order_id", "customer_id", "order_purchase_timestamp",
                               "order_delivered_customer_date")
    out = items.join(order_cols, "order_id", "left")
    if "payment_installments" not in items.columns:
        if payments is not None and payments_available:
            inst = order_installments(payments).drop("payment_rows")
            out = out.join(inst, "order_id", "left")
            out = out.withColumn("payment_installments",
                                 F.coalesce(F.col("payment_installments"), F.lit(1).cast("bigint")))
        else:
            out = default_missing(out, {"payment_installments": 1}, {"payment_installments": "bigint"})
    out = out.withColumns({
        "purchase_date_id": date_key("order_purchase_timestamp"),
        "delivery_date_id": F.coalesce(date_key("order_delivered_customer_date"), F.lit(0)),
        "delivery_time": elapsed_whole_days("order_purchase_timestamp", "order_delivered_customer_date"),
    })
    return conform_star(out, "fact_order_items")


# The clean tables each star table is built from, and those it can do without.
STAR_INPUTS = {
    "dim_date": (("orders",), ()),
    "dim_customers": (("customers",), ("geolocation",)),
    "dim_products": (("products",), ("category_translation",)),
    "dim_sellers": (("sellers",), ()),
    "fact_order_items": (("order_items", "orders"), ()),
}
STAR_BUILDERS = {"dim_date": dim_date, "dim_customers": dim_customers, "dim_products": dim_products,
                 "dim_sellers": dim_sellers, "fact_order_items": fact_order_items}


def build_star_table(clean: CleanTables, name: str) -> DataFrame:
    """Build one star table from the clean tables (lazy)."""
    needed, optional = STAR_INPUTS[name]
    return STAR_BUILDERS[name](*[clean.get(t) for t in needed], *[clean.get(t) if clean.has(t) else None for t in optional])


def build_star(clean: CleanTables) -> dict[str, DataFrame]:
    """Build the five star tables from the clean tables (lazy)."""
    return {name: build_star_table(clean, name) for name in STAR_ORDER}


STATUS_SCHEMA = "table_name string, status string, row_count bigint"


@dataclass
class LoadResult:
    statuses: list[tuple[str, str, int]]
    tables: dict[str, DataFrame]
    error: str = ""


def load_star(clean: CleanTables, warehouse: Warehouse, error_log: ErrorLog, staging_root: str | None = None
              ) -> LoadResult:
    """Build, stage and check all five star tables, then replace them in ``warehouse``.

    Each table is computed once, into a staging folder of this run; row counts are
    taken from the staged files; only when all five are staged are the warehouse
    tables replaced.  A Parquet warehouse then switches to the staged files in one
    step; for other kinds they are copied and the staging folder is removed.
    """
    spark = clean.spark
    clean.warm(*REQUIRED_INPUTS, "geolocation", "category_translation")
    missing = [t for t in REQUIRED_INPUTS if not clean.has(t)]
    if missing:
        msg = f"required clean input {missing[0]} is unavailable: {clean.result(missing[0]).reason}"
        error_log.append(missing[0], msg)
        return LoadResult([(t, "failed", 0) for t in STAR_ORDER], {}, msg)
    staging = warehouse.new_load(staging_root or shared_dir(spark))
    published = False
    try:
        built = build_star(clean)
        stage_writes = run_parallel({n: (lambda n=n: built[n].write.parquet(f"{staging}/{n}")) for n in STAR_ORDER})
        raise_first(stage_writes)
        staged = {n: spark.read.parquet(f"{staging}/{n}") for n in STAR_ORDER}
        counts = run_parallel({n: staged[n].count for n in STAR_ORDER})
        raise_first(counts)
        warehouse.publish(staging, STAR_ORDER)
        published = warehouse.kind == "parquet"
    except Exception as exc:  # the load is all-or-nothing from the caller's view
        table = getattr(exc, "table_name", "fact_order_items")
        msg = f"{type(exc).__name__}: {exc}"
        error_log.append(table, msg)
        return LoadResult([(t, "failed", 0) for t in STAR_ORDER], {}, msg)
    finally:
        if not published:
            remove_own_folder(spark, staging)
    return LoadResult([(t, "ok", counts[t]) for t in STAR_ORDER], {t: warehouse.read(t) for t in STAR_ORDER})


def raise_first(results: dict) -> None:
    """Re-raise the first exception among parallel step results, tagged with its step name."""
    for name, res in results.items():
        if isinstance(res, Exception):
            res.table_name = name
            raise res


class StarTables:
    """The loaded warehouse of one raw input folder, loaded once per session and state of its files."""

    _shared: dict[tuple[int, str], "StarTables"] = {}

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self.clean = CleanTables.of(spark, source_dir)
        root = job_dir(spark, "warehouse", source_dir)
        self.warehouse = Warehouse.parquet(spark, f"{root}/dw")
        self.error_log = ErrorLog(spark, f"{root}/etl_error_log")
        self._result: LoadResult | None = None

    @classmethod
    def of(cls, spark: SparkSession, source_dir: str) -> "StarTables":
        key = (id(spark), source_dir)
        if key not in cls._shared or cls._shared[key].clean is not CleanTables.of(spark, source_dir):
            cls._shared[key] = cls(spark, source_dir)
        return cls._shared[key]

    @classmethod
    def forget(cls) -> None:
        cls._shared.clear()

    def load(self) -> LoadResult:
        if self._result is None:
            self._result = load_star(self.clean, self.warehouse, self.error_log)
        return self._result

    def table(self, name: str) -> DataFrame:
        """A star table read back from the warehouse; no rows when the load failed."""
        res = self.load()
        if name in res.tables:
            return res.tables[name]
        return self.spark.createDataFrame([], ddl(STAR_TABLES[name].columns))


def _star_job(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Write one star table and return it; no rows, and nothing written, when an input it needs is rejected."""
    clean = CleanTables.of(spark, source_dir)
    frame = star_frames(spark, source_dir, name)[name]
    return clean.written(name, frame) if all(clean.has(t) for t in STAR_INPUTS[name][0]) else frame


def dim_date_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the date dimension of ``source_dir``'s clean orders and return it."""
    return _star_job(spark, source_dir, "dim_date")


def dim_customers_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the customer dimension, clean customers with zip centroids of clean geolocation, and return it."""
    return _star_job(spark, source_dir, "dim_customers")


def dim_customers_ungeocoded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension built as if geolocation were absent: null coordinates."""
    clean = CleanTables.of(spark, source_dir)
    if not clean.has("customers"):
        return spark.createDataFrame([], ddl(STAR_TABLES["dim_customers"].columns))
    return dim_customers(clean.get("customers"), None)


def dim_products_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the product dimension, with English names from the clean lookup, and return it."""
    return _star_job(spark, source_dir, "dim_products")


def dim_products_untranslated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension built as if the lookup were absent: every English name is ``Unknown``."""
    clean = CleanTables.of(spark, source_dir)
    if not clean.has("products"):
        return spark.createDataFrame([], ddl(STAR_TABLES["dim_products"].columns))
    return dim_products(clean.get("products"), None)


def dim_sellers_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the seller dimension, the clean sellers unchanged, and return it."""
    return _star_job(spark, source_dir, "dim_sellers")


def fact_order_items_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the line-grain fact of ``source_dir``'s clean lines and orders and return it."""
    return _star_job(spark, source_dir, "fact_order_items")


def star_frames(spark: SparkSession, source_dir: str, *names: str) -> dict[str, DataFrame]:
    """Star tables (by default all five) as built from the clean tables, without loading them.

    Only the clean tables that they are built from are read and checked.  Each is available
    when the inputs it needs were accepted (no rows otherwise), whatever happened to the
    others - unlike the loaded warehouse, which is all or nothing.
    """
    clean, names = CleanTables.of(spark, source_dir), names or STAR_ORDER
    clean.warm(*dict.fromkeys(t for name in names for tables in STAR_INPUTS[name] for t in tables))
    return {name: build_star_table(clean, name) if all(clean.has(t) for t in STAR_INPUTS[name][0])
            else spark.createDataFrame([], ddl(STAR_TABLES[name].columns)) for name in names}


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, check and replace the five warehouse tables; one status row per table."""
    res = StarTables.of(spark, source_dir).load()
    return spark.createDataFrame(res.statuses, STATUS_SCHEMA)
