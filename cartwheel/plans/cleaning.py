"""Cleaning of the nine raw tables, each checked against its contract.

Each ``prepare_*`` function applies one table's cleaning steps lazily and
returns a staged frame: the contract's columns plus, for strictly parsed stamp
columns, the raw text under a ``__raw_`` name so the parse rule can be counted.
:class:`CleanTables` runs the contract on each staged frame once, keeps the
accepted tables and remembers why a rejected one failed, so that a failure
skips only the tables that depend on it.

The ``clean_*`` functions taking ``(spark, source_dir)`` are the user-facing
jobs: they return the clean table, or no rows when it was rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.text import slugify, title_case
from cartwheel.functions.time import elapsed_days, parse_timestamp
from cartwheel.operators.quality import ContractViolation, check_table, conform, drop_raw_text, raw_text_column
from cartwheel.operators.transforms import keep_first, nan_to_null
from cartwheel.schemas import CONTRACTS, INDEPENDENT_TABLES, PRODUCT_HEADER_FIXES, RAW_OF, RAW_TABLES, ddl
from cartwheel.session import folder_state, job_dir, run_parallel
from cartwheel.sources.raw import ORDER_COLUMNS, raw_path, read_raw

ORDER_STAMPS = (
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
)
SIZE_COLUMNS = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")
LENGTH_COLUMNS = ("product_name_length", "product_description_length")


def _strict_stamp(df: DataFrame, column: str) -> DataFrame:
    """Parse a stamp column strictly: keep its text for the parse rule."""
    return df.withColumns({raw_text_column(column): F.col(column), column: parse_timestamp(column)})


def prepare_customers(raw: DataFrame) -> DataFrame:
    return raw.withColumn("customer_city", title_case("customer_city"))


def prepare_sellers(raw: DataFrame) -> DataFrame:
    return raw.withColumn("seller_city", title_case("seller_city"))


def prepare_geolocation(raw: DataFrame) -> DataFrame:
    """Drop exact repeats first, then title-case: case variants stay separate rows."""
    points = nan_to_null(raw, ["geolocation_lat", "geolocation_lng"]).distinct()
    return points.withColumn("geolocation_city", title_case("geolocation_city"))


def prepare_orders(raw: DataFrame) -> DataFrame:
    """Parse the five stamps leniently: junk text becomes null."""
    return raw.withColumns({c: parse_timestamp(c) for c in ORDER_STAMPS})


def prepare_order_payments(raw: DataFrame) -> DataFrame:
    inst = F.col("payment_installments")
    return raw.withColumns({
        "payment_installments": F.when(inst == 0, F.lit(1).cast("bigint")).otherwise(inst),
        "payment_type": F.coalesce(F.col("payment_type"), F.lit("not_defined")),
    })


def prepare_order_reviews(raw: DataFrame) -> DataFrame:
    """Keep the first row per review ID in export order, parse dates, blank comments.

    ``raw`` must carry the reader's order columns.
    """
    first = keep_first(raw, ["review_id"], list(ORDER_COLUMNS))
    staged = _strict_stamp(_strict_stamp(first, "review_creation_date"), "review_answer_timestamp")
    return staged.withColumns({
        "review_comment_title": F.coalesce(F.col("review_comment_title"), F.lit("")),
        "review_comment_message": F.coalesce(F.col("review_comment_message"), F.lit("")),
    })


def rename_product_headers(raw: DataFrame) -> DataFrame:
    """Fix the two misspelled length headers; a no-op when already fixed."""
    return raw.withColumnsRenamed({k: v for k, v in PRODUCT_HEADER_FIXES.items() if k in raw.columns})


def sized_products(raw: DataFrame) -> DataFrame:
    """Products with all four size columns; the rest are dropped by cleaning."""
    return rename_product_headers(raw).na.drop(how="any", subset=list(SIZE_COLUMNS))


def length_medians(sized: DataFrame) -> DataFrame:
    """Exact medians of the two length columns (one row).

    ``median`` is Spark's exact percentile: it keeps a count per distinct value,
    merged from every partition, and takes the mean of the two middle values for
    an even count.  Text lengths have few distinct values, so the state is small.
    """
    return sized.agg(*[F.median(c).cast("double").alias(c) for c in LENGTH_COLUMNS])


def fill_products(sized: DataFrame, medians: Row | dict) -> DataFrame:
    """Fill missing categories, photo counts and lengths; lengths stay missing where ``medians`` holds none."""
    fills = {c: F.coalesce(F.col(c).cast("double"), F.lit(medians[c]).cast("double")) for c in LENGTH_COLUMNS}
    return sized.withColumns({
        "product_category_name": F.coalesce(F.col("product_category_name"), F.lit("unknown")),
        **fills,
        "product_photos_qty": F.coalesce(F.col("product_photos_qty"), F.lit(1).cast("bigint")),
    })


def prepare_products(raw: DataFrame) -> DataFrame:
    """Drop unsized products, then fill category, lengths (by median) and photos."""
    sized = nan_to_null(sized_products(raw), list(LENGTH_COLUMNS))
    return fill_products(sized, length_medians(sized).first())


def prepare_category_translation(raw: DataFrame) -> DataFrame:
    """Drop exact repeats, name the null source ``unknown``, slug both names."""
    rows = raw.distinct()
    return rows.select(
        slugify(F.coalesce(F.col("product_category_name"), F.lit("unknown"))).alias("product_category_name"),
        slugify(F.col("product_category_name_english")).alias("product_category_name_english"),
    )


def prepare_order_items(raw: DataFrame) -> DataFrame:
    """Parse the shipping limit strictly and add the two price measures."""
    staged = _strict_stamp(raw, "shipping_limit_date")
    return staged.withColumns({
        "total_price": F.col("price") + F.col("freight_value"),
        "profit_margin": F.col("price") - F.col("freight_value"),
    })


def order_installments(payments: DataFrame) -> DataFrame:
    """Installments summed per order (repeats included; 0 when all are null), and row count.

    The sum is partially aggregated on every executor before the shuffle, so a
    hot order costs one row per partition, not one per payment.
    """
    return payments.groupBy("order_id").agg(
        F.coalesce(F.sum("payment_installments"), F.lit(0)).cast("bigint").alias("payment_installments"),
        F.count(F.lit(1)).alias("payment_rows"),
    )


def order_delivery_days(orders: DataFrame) -> DataFrame:
    """Signed fractional days from purchase to delivery, per order."""
    return orders.select(
        "order_id",
        elapsed_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_time_days"),
    )


def enrich_order_items(items: DataFrame, orders: DataFrame | None, payments: DataFrame | None) -> DataFrame:
    """Add delivery days from the order and summed installments from payments.

    Both lookups are unique per order (orders by contract, installments by
    aggregation), so the left joins never change the line count.
    """
    out = items
    if orders is not None:
        out = out.join(order_delivery_days(orders), "order_id", "left")
    else:
        out = out.withColumn("delivery_time_days", F.lit(None).cast("double"))
    if payments is not None:
        out = out.join(order_installments(payments).drop("payment_rows"), "order_id", "left")
    else:
        out = out.withColumn("payment_installments", F.lit(None).cast("bigint"))
    return conform(out, CONTRACTS["order_items"])


PREPARE = {
    "customers": prepare_customers,
    "geolocation": prepare_geolocation,
    "order_payments": prepare_order_payments,
    "order_reviews": prepare_order_reviews,
    "orders": prepare_orders,
    "products": prepare_products,
    "sellers": prepare_sellers,
    "category_translation": prepare_category_translation,
    "order_items": prepare_order_items,
}

# Stage -> the stages it needs.
ITEM_INPUTS = ("orders", "order_payments")


class TableRejected(RuntimeError):
    """A clean table is unavailable because it, or an input it needs, failed."""

    def __init__(self, table: str, status: str, reason: str):
        self.table, self.status, self.reason = table, status, reason
        super().__init__(f"{table} {status}: {reason}")


@dataclass
class StageResult:
    name: str
    status: str  # ok, failed or skipped
    frame: DataFrame | None = None
    reason: str = ""


def empty_frame(spark: SparkSession, columns: tuple[tuple[str, str], ...]) -> DataFrame:
    return spark.createDataFrame([], ddl(columns))


class CleanTables:
    """The clean tables of one raw input folder, each cleaned and checked once.

    Validation runs one aggregate per table, on first use; accepted tables are
    kept as lazy plans over the raw scan, so nothing is materialised here.
    """

    _shared: dict[tuple[int, str], tuple[tuple, "CleanTables"]] = {}

    def __init__(self, spark: SparkSession, source_dir: str, reader=None):
        self.spark = spark
        self.source_dir = source_dir
        self._reader = reader or (lambda name, with_order=False: read_raw(spark, source_dir, name, with_order))
        self._results: dict[str, StageResult] = {}
        self._written: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, source_dir: str) -> "CleanTables":
        """The session's shared view of ``source_dir``: validation runs once per table, until its files change."""
        key, state = (id(spark), source_dir), tuple(folder_state(spark, raw_path(source_dir, name)) for name in RAW_TABLES)
        if key not in cls._shared or cls._shared[key][0] != state:
            cls._shared[key] = state, cls(spark, source_dir)
        return cls._shared[key][1]

    @classmethod
    def forget(cls) -> None:
        cls._shared.clear()

    def raw(self, name: str, with_order: bool = False) -> DataFrame:
        return self._reader(name, with_order)

    def staged(self, table: str) -> DataFrame:
        """The table after its cleaning steps, before the contract is applied."""
        raw = self.raw(RAW_OF[table], with_order=(table == "order_reviews"))
        return PREPARE[table](raw)

    def checked(self, table: str) -> DataFrame:
        """The table's own columns after its contract is checked, before any lookup is joined.

        Raises :class:`ContractViolation` when a rule is broken.
        """
        staged = self.staged(table)
        check_table(staged, CONTRACTS[table])
        return drop_raw_text(staged)

    def result(self, table: str) -> StageResult:
        if table not in self._results:
            self._results[table] = self._build(table)
        return self._results[table]

    def _build(self, table: str) -> StageResult:
        if table == "order_items":
            blocked = [t for t in ITEM_INPUTS if self.result(t).status != "ok"]
            if blocked:
                return StageResult(table, "skipped", reason=f"needs {', '.join(blocked)}")
        try:
            valid = self.checked(table)
            if table == "order_items":
                valid = enrich_order_items(valid, self.get("orders"), self.get("order_payments"))
            else:
                valid = conform(valid, CONTRACTS[table])
            return StageResult(table, "ok", valid)
        except ContractViolation as exc:
            return StageResult(table, "failed", reason=str(exc))
        except Exception as exc:  # reading or casting failed: the table is rejected
            return StageResult(table, "failed", reason=f"{type(exc).__name__}: {exc}")

    def warm(self, *tables: str) -> None:
        """Clean and check several tables at once (order lines after their inputs)."""
        wanted = [t for t in (tables or (*INDEPENDENT_TABLES, "order_items")) if t not in self._results]
        first = [t for t in wanted if t != "order_items"]
        if "order_items" in wanted:
            first += [t for t in ITEM_INPUTS if t not in self._results and t not in first]
        done = run_parallel({t: (lambda t=t: self.result(t)) for t in first})
        for t, res in done.items():
            if isinstance(res, Exception):
                self._results[t] = StageResult(t, "failed", reason=f"{type(res).__name__}: {res}")
        if "order_items" in wanted:
            self.result("order_items")

    def get(self, table: str) -> DataFrame:
        res = self.result(table)
        if res.status != "ok":
            raise TableRejected(table, res.status, res.reason)
        return res.frame

    def has(self, table: str) -> bool:
        return self.result(table).status == "ok"

    def frame_or_empty(self, table: str) -> DataFrame:
        res = self.result(table)
        if res.status == "ok":
            return res.frame
        return empty_frame(self.spark, CONTRACTS[table].columns)

    def written(self, name: str, frame: DataFrame) -> DataFrame:
        """The table ``name``, replaced by ``frame`` and read back; done once until the raw files change."""
        if name not in self._written:
            path = f"{job_dir(self.spark, 'tables', self.source_dir)}/{name}"
            frame.write.mode("overwrite").parquet(path)
            self._written[name] = self.spark.read.schema(frame.schema).parquet(path)
        return self._written[name]

    def all_results(self) -> list[StageResult]:
        self.warm()
        return [self.result(t) for t in (*INDEPENDENT_TABLES, "order_items")]


def _clean(table: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        clean = CleanTables.of(spark, source_dir)
        return clean.written(f"clean_{table}", clean.get(table)) if clean.has(table) else clean.frame_or_empty(table)

    job.__name__ = f"clean_{table}"
    job.__doc__ = (f"Write the clean {table} table of ``source_dir`` and return it; when its contract rejects it, "
                   "there are no rows and nothing is written.")
    return job


clean_customers = _clean("customers")
clean_geolocation = _clean("geolocation")
clean_orders = _clean("orders")
clean_order_payments = _clean("order_payments")
clean_order_reviews = _clean("order_reviews")
clean_products = _clean("products")
clean_sellers = _clean("sellers")
clean_category_translation = _clean("category_translation")
clean_order_items = _clean("order_items")
