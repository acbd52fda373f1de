"""Reports that describe data quality without rejecting anything.

* ``validation_report``: every contract rule counted on every cleaned table.
* ``raw_schema_check``: raw columns against the declared read schemas.
* ``raw_null_profile`` / ``raw_duplicate_profile``: per-column nulls and
  per-table repetition of the raw inputs.
* ``check_primary_keys`` / ``check_foreign_keys`` /
  ``check_warehouse_columns``: the warehouse's declared keys, references,
  widths and not-null columns, reported instead of enforced.
* ``conform_star_schema``: the schema the star tables were written with.

Each table is summarised by one aggregate (partial on every executor), so only
one row per rule, column or table reaches the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.time import parse_timestamp
from cartwheel.operators.quality import rule_violations
from cartwheel.plans.cleaning import CleanTables
from cartwheel.plans.warehouse import StarTables, fact_order_items_table, star_frames
from cartwheel.schemas import (
    CONTRACTS,
    PRODUCT_HEADER_FIXES,
    RAW_TABLES,
    STAR_ORDER,
    STAR_TABLES,
    TEXT_WIDTHS,
)
from cartwheel.sources.raw import raw_path

VALIDATION_ORDER = (
    "customers", "geolocation", "order_items", "order_payments", "order_reviews",
    "orders", "products", "sellers", "category_translation",
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _unpivot(agg: DataFrame, fixed: dict[str, str], rows: list[dict[str, object]]) -> DataFrame:
    """Turn a one-row aggregate into one row per entry of ``rows``.

    Each entry maps output column -> literal value or aggregate column name
    (given as ``("col", name)``).
    """
    def val(v):
        return F.col(v[1]) if isinstance(v, tuple) else F.lit(v)

    structs = F.array(*[F.struct(*[val(v).alias(k) for k, v in r.items()]) for r in rows])
    return agg.select(*[F.lit(v).alias(k) for k, v in fixed.items()], F.inline(structs))


def validation_report(clean: CleanTables) -> DataFrame:
    """Violations of every rule of every contract, after each table's cleaning steps."""
    parts = []
    for table in VALIDATION_ORDER:
        parts.append(rule_violations(clean.staged(table), CONTRACTS[table], table))
    return _union(parts)


def _bad_value(col: str, declared: str, actual: str):
    c = F.col(col)
    if declared == "timestamp":
        return c.isNotNull() & parse_timestamp(c.cast("string")).isNull()
    if actual == declared or (declared == "bigint" and actual in ("int", "smallint", "tinyint")):
        return F.lit(False)
    value = c.try_cast(declared)
    unreadable = c.isNotNull() & value.isNull()
    return unreadable | (value != c.try_cast("double")) if declared == "bigint" else unreadable


def raw_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw column: ``ok``, ``missing`` or ``extra``, and unreadable values."""
    parts = []
    for name, declared in RAW_TABLES.items():
        df = spark.read.parquet(raw_path(source_dir, name))
        actual = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
        alias = {v: k for k, v in PRODUCT_HEADER_FIXES.items()} if name == "raw_products" else {}
        present = {alias.get(c, c): c for c in actual}
        declared_names = [c for c, _ in declared]
        rows, exprs = [], []
        for i, (col, typ) in enumerate(declared):
            if col in present:
                exprs.append(F.count_if(_bad_value(present[col], typ, actual[present[col]])).alias(f"b{i}"))
                rows.append({"column_name": present[col], "status": "ok", "bad_values": ("col", f"b{i}")})
            else:
                rows.append({"column_name": col, "status": "missing", "bad_values": 0})
        for col in actual:
            if alias.get(col, col) not in declared_names:
                rows.append({"column_name": col, "status": "extra", "bad_values": 0})
        agg = df.agg(*exprs) if exprs else spark.range(1)
        out = _unpivot(agg, {"table_name": name}, rows)
        parts.append(out.select("table_name", "column_name", "status",
                                F.col("bad_values").cast("bigint").alias("bad_values")))
    return _union(parts)


def raw_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and nulls of every column of every raw table."""
    parts = []
    for name in RAW_TABLES:
        df = spark.read.parquet(raw_path(source_dir, name))
        agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
        rows = [{"column_name": c, "row_count": ("col", "__rows"), "null_count": ("col", f"n{i}")}
                for i, c in enumerate(df.columns)]
        parts.append(_unpivot(agg, {"table_name": name}, rows))
    return _union(parts).select("table_name", "column_name", F.col("row_count").cast("bigint"),
                                F.col("null_count").cast("bigint"))


def raw_duplicate_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and repeated first-column values of every raw table.

    Distinct rows come from grouping on every column (nulls group together),
    which also yields the row count; the first column is then grouped alone.
    """
    parts = []
    for name in RAW_TABLES:
        df = spark.read.parquet(raw_path(source_dir, name))
        by_row = df.groupBy(*df.columns).count().agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        first = df.columns[0]
        repeated = (df.where(F.col(first).isNotNull()).groupBy(first).count()
                    .agg(F.count_if(F.col("count") > 1).alias("repeated_first_values")))
        parts.append(_side_by_side(name, "table_name", [by_row, repeated],
                                   ["row_count", "distinct_rows", "repeated_first_values"]))
    return _union(parts)


def _side_by_side(label: str, label_column: str, frames: list[DataFrame], columns: list[str]) -> DataFrame:
    """Combine one-row aggregates that each hold some of ``columns`` into one row.

    The rows are stacked (missing columns null) and folded with ``max``, which
    keeps the one non-null value of each column.
    """
    stacked = _union([
        f.select(*[(F.col(c) if c in f.columns else F.lit(None)).cast("bigint").alias(c) for c in columns])
        for f in frames
    ])
    return stacked.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in columns]).select(
        F.lit(label).alias(label_column), *columns)


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, rows with a null key part, and repeated key values per star table."""
    parts = []
    for name in STAR_ORDER:
        keys = list(STAR_TABLES[name].key)
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        per_key = tables[name].groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_key.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum(F.when(any_null, F.col("n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
            F.count_if(~any_null & (F.col("n") > 1)).cast("bigint").alias("repeated_keys"),
        ).select(F.lit(name).alias("table_name"), "*"))
    return _union(parts)


# Fact column -> (dimension, dimension key, sentinel value or None).
FACT_REFERENCES = (
    ("product_id", "dim_products", "product_id", None),
    ("seller_id", "dim_sellers", "seller_id", None),
    ("customer_id", "dim_customers", "customer_id", None),
    ("purchase_date_id", "dim_date", "date_id", None),
    ("delivery_date_id", "dim_date", "date_id", 0),
)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Per fact reference: null values, sentinel values and values missing from the dimension.

    The fact is first reduced to one row per referenced value with its line
    count, so the anti join against the dimension moves distinct keys, not
    lines.
    """
    fact = tables["fact_order_items"]
    parts = []
    for col, dim, key, sentinel in FACT_REFERENCES:
        is_sentinel = (F.col(col) == F.lit(sentinel)) if sentinel is not None else F.lit(False)
        counts = fact.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        flagged = counts.select(col, "n", F.col(col).isNull().alias("is_null"),
                                F.coalesce(is_sentinel, F.lit(False)).alias("is_sentinel"))
        checkable = flagged.where(~F.col("is_null") & ~F.col("is_sentinel"))
        orphans = checkable.join(tables[dim].select(F.col(key).alias(col)), col, "left_anti")
        summary = flagged.agg(
            F.coalesce(F.sum(F.when(F.col("is_null"), F.col("n"))), F.lit(0)).alias("null_rows"),
            F.coalesce(F.sum(F.when(F.col("is_sentinel"), F.col("n"))), F.lit(0)).alias("sentinel_rows"),
        )
        orphan_rows = orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_rows"))
        parts.append(_side_by_side(col, "fact_column", [summary, orphan_rows],
                                   ["null_rows", "sentinel_rows", "orphan_rows"]))
    return _union(parts)


def check_warehouse_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Values wider than declared and nulls in declared not-null columns, per star column."""
    parts = []
    for name in STAR_ORDER:
        spec = STAR_TABLES[name]
        cols = [c for c, _ in spec.columns if c in TEXT_WIDTHS or c in spec.not_null]
        if not cols:
            continue
        exprs, rows = [], []
        for i, c in enumerate(cols):
            too_long = (F.count_if(F.length(c) > TEXT_WIDTHS[c]) if c in TEXT_WIDTHS else F.lit(0))
            nulls = F.count_if(F.col(c).isNull()) if c in spec.not_null else F.lit(0)
            exprs += [too_long.alias(f"w{i}"), nulls.alias(f"n{i}")]
            rows.append({"column_name": c, "too_long": ("col", f"w{i}"), "nulls": ("col", f"n{i}")})
        agg = tables[name].agg(*exprs)
        parts.append(_unpivot(agg, {"table_name": name}, rows).select(
            "table_name", "column_name", F.col("too_long").cast("bigint"), F.col("nulls").cast("bigint")))
    return _union(parts)


def star_schema_rows(tables: dict[str, DataFrame]) -> list[tuple[str, str, int, str, bool]]:
    """(table, column, 1-based position, SQL type, nullable) of each star table's schema."""
    out = []
    for name in STAR_ORDER:
        for pos, f in enumerate(tables[name].schema.fields, start=1):
            out.append((name, f.name, pos, f.dataType.simpleString(), True if f.nullable else False))
    return out


# Jobs over one raw input folder.

def validation_report_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation_report(CleanTables.of(spark, source_dir))


def check_primary_keys_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_primary_keys(star_frames(spark, source_dir))


def check_foreign_keys_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact is written first, so that it is built once for all of its references."""
    return check_foreign_keys(star_frames(spark, source_dir) | {"fact_order_items": fact_order_items_table(spark, source_dir)})


def check_warehouse_columns_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_warehouse_columns(star_frames(spark, source_dir))


def conform_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """The column names, positions, types and nullability of the written star tables."""
    star = StarTables.of(spark, source_dir)
    rows = star_schema_rows({t: star.table(t) for t in STAR_ORDER})
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, nullable boolean")
