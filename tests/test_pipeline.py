"""Whole jobs: statuses, isolation of failures, reruns, CSV round trip, layout, merge."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwheel.__main__ import main
from cartwheel.plans.pipeline import (
    MergeConflict, VersionedTable, export_clean_csv, run_clean, run_end_to_end, write_fact_partitioned,
)
from cartwheel.plans.warehouse import StarTables
from cartwheel.sources.warehouse import Warehouse


def _status(df):
    return {r.stage_name: (r.status, r.row_count) for r in df.collect()}


def test_odd_tables_reject_only_the_lookup(spark, odd, scratch_dir):
    got = _status(run_end_to_end(spark, odd, scratch_dir))
    assert got["category_translation"] == ("failed", 0)
    assert all(s == "ok" for k, (s, _) in got.items() if k != "category_translation")
    products = Warehouse.parquet(spark, f"{scratch_dir}/dw").read("dim_products")
    assert {r[0] for r in products.select("product_category_name_english").distinct().collect()} == {"Unknown"}


def test_rerun_gives_the_same_outputs(spark, sf001, scratch_dir):
    first = run_clean(spark, sf001, scratch_dir)
    second = run_clean(spark, sf001, scratch_dir)
    assert first.statuses == second.statuses
    for stage, status, count in second.statuses:
        if status == "ok":
            assert second.tables[stage].count() == count


def test_csv_export_row_counts_equal_stage_counts(spark, sf001, scratch_dir):
    run = run_clean(spark, sf001, f"{scratch_dir}/parquet")
    folders = dict(export_clean_csv(run, f"{scratch_dir}/csv"))
    expected = {("window_" if s in ("customer_sales", "category_delivery_time") else "clean_") + s: n
                for s, status, n in run.statuses if status == "ok"}
    assert folders == expected


def test_partitioned_fact_holds_every_row(spark, sf001, scratch_dir):
    fact = StarTables.of(spark, sf001).table("fact_order_items")
    parts = write_fact_partitioned(fact, f"{scratch_dir}/fact")
    assert parts.agg(F.sum("row_count")).first()[0] == fact.count()
    assert parts.where("purchase_month < 1 or purchase_month > 12").count() == 0


def test_merge_replaces_matches_and_refuses_repeated_keys(spark, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/t")
    table.commit(spark.createDataFrame([("a", 1, 1.0), ("b", 1, 2.0)], "k string, n bigint, v double"))
    batch = spark.createDataFrame([("b", 1, 5.0), ("c", 1, 3.0)], "k string, n bigint, v double")
    table.merge(batch, ["k", "n"])
    table.merge(batch, ["k", "n"])
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 1, 1.0), ("b", 1, 5.0), ("c", 1, 3.0)]
    bad = spark.createDataFrame([("a", 1, 9.0), ("a", 1, 8.0)], "k string, n bigint, v double")
    with pytest.raises(MergeConflict):
        table.merge(bad, ["k", "n"])
    assert table.read().count() == 3


def test_command_line_exit_status(spark, sf001, odd, scratch_dir):
    assert main(["--input", sf001, "--output", f"{scratch_dir}/ok"]) == 0
    assert main(["--input", odd, "--output", f"{scratch_dir}/odd"]) == 1


def test_end_to_end_writes_the_reports(spark, sf001, scratch_dir):
    run_end_to_end(spark, sf001, scratch_dir)
    got = spark.read.parquet(f"{scratch_dir}/reports/report_state_orders")
    assert got.columns == ["customer_state", "order_count", "customer_count"] and got.count() > 0


def test_busy_months_are_written_by_several_tasks(spark, sf001, scratch_dir):
    import glob

    fact = StarTables.of(spark, sf001).table("fact_order_items")
    parts = write_fact_partitioned(fact, f"{scratch_dir}/fact_small_files", rows_per_file=50)
    assert parts.agg(F.sum("row_count")).first()[0] == fact.count()
    month = glob.glob(f"{scratch_dir}/fact_small_files/purchase_year=2023/purchase_month=3/*.parquet")
    assert len(month) >= 2


def test_an_empty_fact_is_written_without_partitions(spark, scratch_dir):
    from cartwheel.plans.cleaning import empty_frame
    from cartwheel.schemas import STAR_TABLES

    fact = empty_frame(spark, STAR_TABLES["fact_order_items"].columns)
    assert write_fact_partitioned(fact, f"{scratch_dir}/empty_fact").count() == 0
