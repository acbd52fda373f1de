"""Nothing is cut: small and large amounts, fractions of seconds, null keys, stamps with trailing text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwheel.functions.time import parse_timestamp
from cartwheel.plans.analytics import customer_lifetime_spend
from cartwheel.plans.checks import _bad_value
from cartwheel.plans.cleaning import CleanTables
from cartwheel.plans.pipeline import VersionedTable
from cartwheel.sources.raw import read_raw


def test_sums_keep_tiny_and_huge_amounts(spark):
    items = spark.createDataFrame([("o1", 4e-11, 0.0)] * 3 + [("o2", 1e18, 1.0), ("o2", 1e18, 1.0)],
                                  "order_id string, price double, freight_value double")
    orders = spark.createDataFrame([("o1", "c1", None), ("o2", "c2", None)],
                                   "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz")
    customers = spark.createDataFrame([("c1", "a"), ("c2", "b")], "customer_id string, customer_unique_id string")
    spend = {row["customer_unique_id"]: row["total_spend"] for row in customer_lifetime_spend(items, orders, customers).collect()}
    assert spend == {"a": pytest.approx(1.2e-10), "b": 2e18}


def test_a_fraction_is_no_whole_number(spark, scratch_dir):
    """A zip prefix of 12.7, made up here, is reported and not read as 12."""
    rows = spark.createDataFrame([("s1", 1200.0, "x", "SP"), ("s2", 12.7, "x", "SP"), ("s3", None, "x", "SP")],
                                 "seller_id string, seller_zip_code_prefix double, seller_city string, seller_state string")
    rows.where("seller_id <> 's2'").write.parquet(f"{scratch_dir}/whole/raw_sellers.parquet")
    rows.write.parquet(f"{scratch_dir}/mixed/raw_sellers.parquet")
    assert {row[1] for row in read_raw(spark, f"{scratch_dir}/whole", "raw_sellers").collect()} == {1200, None}
    assert rows.where(_bad_value("seller_zip_code_prefix", "bigint", "double")).count() == 1
    assert not CleanTables.of(spark, f"{scratch_dir}/mixed").has("sellers")


def test_results_follow_changed_files(spark, scratch_dir):
    rows = spark.createDataFrame([(f"s{k}", 1200, "x", "SP") for k in range(9)],
                                 "seller_id string, seller_zip_code_prefix bigint, seller_city string, seller_state string")
    for count in (9, 4):
        rows.limit(count).write.mode("overwrite").parquet(f"{scratch_dir}/raw_sellers.parquet")
        assert CleanTables.of(spark, scratch_dir).get("sellers").count() == count


def test_stamp_with_trailing_newline_is_rejected(spark):
    rows = spark.createDataFrame([("2023-01-02 10:00:00\n",), ("2023-01-02 10:00:00",)], "s string")
    assert rows.where(parse_timestamp(F.col("s")).isNotNull()).count() == 1


def test_merging_a_null_key_twice_changes_nothing(spark, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/lines")
    assert table.version() is None
    table.commit(spark.createDataFrame([("o1", 1, 5.0), ("o1", None, 6.0)], "order_id string, line int, price double"))
    batch = spark.createDataFrame([("o1", None, 7.0)], "order_id string, line int, price double")
    for expected in (2, 3):
        assert table.merge(batch, ["order_id", "line"]) == expected
        assert {tuple(row) for row in table.read().collect()} == {("o1", 1, 5.0), ("o1", None, 7.0)}
