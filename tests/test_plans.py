"""Plan shape: no Python in the plans, filters and column pruning reach the scans."""

from __future__ import annotations

import contextlib
import io
import re

from cartwheel.plans.analytics import category_delivery_time, customer_sales
from cartwheel.plans.cleaning import CleanTables
from cartwheel.plans.reports import quarterly_sales_report, report_category_sales, report_state_orders


def _window_analytics(spark, source):
    clean = CleanTables.of(spark, source)
    items, orders = clean.get("order_items"), clean.get("orders")
    return [customer_sales(items, orders, clean.get("customers")), category_delivery_time(items, orders, clean.get("products"))]


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def _scans(plan: str, table: str) -> list[str]:
    """The ReadSchema of every Parquet scan of ``table`` in a formatted plan."""
    schemas = []
    for section in plan.split("\n\n"):
        if "Scan parquet" in section and f"/{table}" in section:
            schemas += [line.split("ReadSchema:")[1] for line in section.splitlines() if "ReadSchema:" in line]
    return schemas


def test_no_python_evaluation_in_heavy_jobs(spark, sf001):
    for df in (*_window_analytics(spark, sf001), report_category_sales(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_scans_read_only_needed_columns(spark, sf001):
    schemas = _scans(_plan(report_state_orders(spark, sf001)), "fact_order_items")
    assert schemas
    for schema in schemas:
        assert "price" not in schema and "customer_id" in schema


def test_windows_always_have_a_partition_key(spark, sf001):
    for df in _window_analytics(spark, sf001):
        plan = _plan(df, "simple")
        windows = [line for line in plan.splitlines() if line.lstrip(" :+-()0-9").startswith("Window [")]
        assert windows
        assert not [w for w in windows if re.search(r"\], \[\], \[", w)]


def test_a_report_checks_only_the_tables_it_is_built_from(spark, sf001):
    CleanTables.forget()
    quarterly_sales_report(spark, sf001)
    assert set(CleanTables.of(spark, sf001)._results) == {"orders", "order_payments", "order_items"}
