"""Window analytics: the published edge cases and the bucket-split operators against plain windows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from cartwheel.plans.analytics import category_delivery_time, customer_sales
from rawdata import base_tables, clean_tables


def _customer_case(spark, prices, stamps):
    t = base_tables()
    t["raw_orders"] = [(f"o{i}", "c1", "delivered", "2018-01-01 00:00:00", None, None, None, "2018-02-01 00:00:00")
                       for i in range(len(prices))]
    t["raw_order_items"] = [(f"o{i}", 1, "pr1", "s1", stamps[i], p, 0.0) for i, p in enumerate(prices)]
    t["raw_order_payments"] = [("o0", 1, "boleto", 1, 1.0)]
    c = clean_tables(spark, t)
    return customer_sales(c.get("order_items"), c.get("orders"), c.get("customers"))


def test_customer_window_running_share_and_rank(spark):
    stamps = ["2018-01-02 00:00:00", "2018-01-02 00:00:00", "2018-01-03 00:00:00", "2018-01-04 00:00:00"]
    got = _customer_case(spark, [10.0, 30.0, 30.0, 10.0], stamps).orderBy("cumulative_sales").collect()
    assert [r.cumulative_sales for r in got] == [10.0, 40.0, 70.0, 80.0]
    assert [r.percent_of_total for r in got] == [12.5, 50.0, 87.5, 100.0]
    assert [r.price_rank for r in got] == [2, 1, 1, 2]
    assert {r.total_customer_sales for r in got} == {80.0}


def test_zero_spend_gives_null_share(spark):
    got = _customer_case(spark, [0.0], ["2018-01-02 00:00:00"]).collect()
    assert got[0].percent_of_total is None and got[0].price_rank == 1


def test_rolling_means_over_rows_ordered_by_duration(spark):
    t = base_tables()
    hours = [8 * 24, 1 * 24, 4 * 24, 2 * 24]
    t["raw_orders"] = [(f"o{i}", "c1", "delivered", "2018-01-01 00:00:00", None, None,
                        f"2018-01-{1 + h // 24:02d} 00:00:00", "2018-02-01 00:00:00") for i, h in enumerate(hours)]
    t["raw_order_items"] = [(f"o{i}", 1, "pr1", "s1", "2018-01-02 00:00:00", 1.0, 0.0) for i in range(4)]
    t["raw_order_payments"] = [("o0", 1, "boleto", 1, 1.0)]
    c = clean_tables(spark, t)
    got = category_delivery_time(c.get("order_items"), c.get("orders"), c.get("products")) \
        .orderBy("delivery_time_days").collect()
    assert [r.delivery_time_days for r in got] == [1.0, 2.0, 4.0, 8.0]
    assert [r.rolling_avg_3d for r in got] == [1.0, 1.5, 2.33, 4.67]
    assert got[-1].rolling_avg_7d == 3.75 and got[-1].rolling_avg_14d == 3.75
    assert {r.category_mean for r in got} == {3.75}


@pytest.fixture(scope="module")
def skewed(spark):
    """One group holding most rows, many small groups, ties and repeated values."""
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 else f"g{i % 40}"
        rows.append((g, rng.randint(0, 50), i % 7, float(rng.randint(0, 20))))
    return spark.createDataFrame(rows, "g string, t int, k int, v double")


def test_customer_sales_survives_repartitioning(spark, sf001):
    from cartwheel.plans.cleaning import CleanTables

    c = CleanTables.of(spark, sf001)
    base = customer_sales(c.get("order_items"), c.get("orders"), c.get("customers"))
    again = customer_sales(c.get("order_items").repartition(3, "price"), c.get("orders").repartition(5),
                           c.get("customers").repartition(2))
    cols = ["customer_unique_id", "order_id", "price", "percent_of_total", "price_rank"]
    assert base.select(*cols).exceptAll(again.select(*cols)).count() == 0


def test_every_person_with_spend_ends_at_100(spark, sf001):
    from cartwheel.plans.cleaning import CleanTables

    c = CleanTables.of(spark, sf001)
    out = customer_sales(c.get("order_items"), c.get("orders"), c.get("customers"))
    last = out.groupBy("customer_unique_id").agg(F.max("percent_of_total").alias("p"),
                                                 F.max("total_customer_sales").alias("t"))
    assert last.where((F.col("t") > 0) & (F.col("p") != 100.0)).count() == 0
