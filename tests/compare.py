"""Compare a Spark result with rows from DuckDB, as multisets.

Doubles are compared with a small relative tolerance (sums in another order
differ in their last bits); columns rounded to 2 decimals may differ by 0.01
where a value sits exactly on a half.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLE_NAMES = (
    "raw_orders", "raw_customers", "raw_geolocation", "raw_order_items", "raw_order_payments",
    "raw_order_reviews", "raw_products", "raw_sellers", "raw_category_translation",
)

ROUNDED_COLUMNS = {"percent_of_total", "rolling_avg_3d", "rolling_avg_7d", "rolling_avg_14d", "category_mean"}


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.4f}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, col: str) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if col in ROUNDED_COLUMNS:
            return abs(a - b) <= 0.0100001
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def mismatches(spark_cols: list[str], spark_rows: list, duck_cols: list[str], duck_rows: list) -> list[str]:
    """Differences between the two results; empty when they agree."""
    problems = []
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        problems.append(f"columns differ: {spark_cols} vs {duck_cols}")
        return problems
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row counts differ: spark {len(spark_rows)} vs duckdb {len(duck_rows)}")
        return problems
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    for a, b in zip(left, right):
        for col, x, y in zip(spark_cols, a, b):
            if not _close(x, y, col):
                problems.append(f"{col}: {x!r} vs {y!r} in {a} / {b}")
                break
        if len(problems) > 5:
            break
    return problems
