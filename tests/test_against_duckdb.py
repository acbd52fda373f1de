"""Every deterministic query against its DuckDB statement, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from cartwheel.plans import  duckdb_sql as sql, reports, warehouse


@pytest.fixture(scope="module")
def broken_sellers_dir(spark, tmp_path_factory):
    """Made-up raw tables where the sellers table breaks its zip rule."""
    from rawdata import base_tables, frames

    tables = base_tables()
    tables["raw_sellers"][0] = ("s1", 999, "são paulo", "SP")
    folder = str(tmp_path_factory.mktemp("broken-sellers"))
    for name, df in frames(spark, tables).items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_rejected_load_gives_empty_reports(spark, broken_sellers_dir):
    assert reports.report_category_sales(spark, broken_sellers_dir).count() == 0
