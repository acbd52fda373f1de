"""Approximate aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwheel.plans.analytics import (
    approx_category_delivery_quantiles_table, approx_state_persons_table, category_delivery_time_table,
)
from cartwheel.plans.cleaning import CleanTables


def test_distinct_persons_per_state_within_five_percent(spark, sf001):
    approx = {r.customer_state: (r.approx_persons, r.exact_customers)
              for r in approx_state_persons_table(spark, sf001).collect()}
    customers = CleanTables.of(spark, sf001).get("customers")
    exact = {r.customer_state: (r.n, r.rows) for r in customers.groupBy("customer_state").agg(
        F.count_distinct("customer_unique_id").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[s][0] - exact[s][0]) / exact[s][0] for s in exact]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.10
    assert all(approx[s][1] == exact[s][1] for s in exact)


def test_delivery_quantiles_within_one_percent_of_rank(spark, sf001):
    rows = category_delivery_time_table(spark, sf001)
    values = {}
    for r in rows.select("product_category_name", "delivery_time_days").collect():
        values.setdefault(r.product_category_name, []).append(r.delivery_time_days)
    for r in approx_category_delivery_quantiles_table(spark, sf001).collect():
        v = sorted(values[r.product_category_name])
        n = len(v)
        assert r.line_count == n
        slack = max(1, 0.01 * n)
        for q, got in ((0.5, r.p50_days), (0.9, r.p90_days)):
            ranks = [i for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(i - q * n) for i in ranks) <= slack + 1
