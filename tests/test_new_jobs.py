"""Baskets, persons, cities, quarantine and order changes against brute force, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from cartwheel.operators.quality import ContractViolation
from cartwheel.plans import baskets, cities, persons, quarantine
from cartwheel.schemas import CONTRACTS, ddl
from cartwheel.streaming import changes
from rawdata import base_tables, clean_tables

DAY = dt.datetime(2023, 1, 1)


@pytest.mark.parametrize("block", [1000, 3])
def test_product_pairs_equal_brute_force(spark, block):
    """Also when large orders are cut into blocks, and with repeated lines."""
    rng = random.Random(1)
    lines = [(f"o{k}", f"p{rng.randrange(25)}") for k in range(60) for _ in range(rng.choice([1, 2, 5, 30]))]
    orders = defaultdict(set)
    for order, product in lines:
        orders[order].add(product)
    holders = Counter(product for own in orders.values() for product in own)
    pairs = Counter(pair for own in orders.values() for pair in combinations(sorted(own), 2))
    found = baskets.products_bought_together(spark.createDataFrame(lines, "order_id string, product_id string"), block).collect()
    assert {(r["product_a"], r["product_b"]): (r["order_count"], r["orders_a"], r["orders_b"]) for r in found} == {
        (a, b): (n, holders[a], holders[b]) for (a, b), n in pairs.items()} and len(found) == len(pairs)
    for r in found:
        assert r["lift"] == pytest.approx(r["order_count"] * len(orders) / r["orders_a"] / r["orders_b"])


def test_location_history_equals_brute_force(spark):
    """Locations that return, null zip prefixes, several orders a day and at the same time."""
    rng = random.Random(2)
    orders, customers, events = [], [], defaultdict(list)
    for k in range(400):
        person, at = f"p{rng.choice([0, 0, 0, rng.randrange(30)])}", DAY + dt.timedelta(hours=6 * rng.randrange(300))
        place = (rng.choice([None, 1000, 2000]), rng.choice(["SP", "RJ"]))
        orders.append((f"o{k:03}", f"c{k}", at))
        customers.append((f"c{k}", person, *place))
        events[person].append((at, f"o{k:03}", place))
    expected = set()
    for person, own in events.items():
        runs: list[list] = []
        for at, _, place in sorted(own, key=lambda event: event[:2]):
            if runs and runs[-1][0] == place:
                runs[-1][2] += 1
            else:
                runs.append([place, at, 1])
        for n, (place, start, count) in enumerate(runs, 1):
            expected.add((person, n, *place, start, runs[n][1] if n < len(runs) else None, count))
    found = persons.person_location_history(
        spark.createDataFrame(orders, "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz"),
        spark.createDataFrame(customers, "customer_id string, customer_unique_id string, customer_zip_code_prefix bigint, customer_state string"))
    rows = [tuple(row) for row in found.collect()]
    assert set(rows) == expected and len(rows) == len(expected)


def best_of_random_starts(points: np.ndarray, k: int = 5, starts: int = 20) -> float:
    rng, best = np.random.default_rng(5), np.inf
    for _ in range(starts):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(60):
            own = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.stack([points[own == c].mean(axis=0) if (own == c).any() else centres[c] for c in range(k)])
        best = min(best, ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum())
    return best


@pytest.mark.parametrize("seeds", [2000, 3])
def test_segments_are_as_tight_as_the_best_of_twenty_runs(spark, monkeypatch, seeds):
    """Also when the sample for the first centres is too small to hold five points."""
    monkeypatch.setattr(persons, "SEED_PERSONS", seeds)
    rng = np.random.default_rng(3)
    rows = [(f"p{k}", int(rng.integers(1, 4) ** 2), float(np.exp(rng.normal(4 + k % 3, 0.4))), DAY + dt.timedelta(days=int(rng.integers(500))))
            for k in range(900)]
    rows += [(f"twin{k}", *rows[0][1:]) for k in range(5)]
    spend = spark.createDataFrame(rows, "customer_unique_id string, order_count bigint, total_spend double, last_purchase timestamp_ntz")
    found = persons.segment_buyers(spend).toPandas()
    points = np.log1p(found[["recency_days", "order_count", "total_spend"]].to_numpy(float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segment = found["segment"].to_numpy()
    assert len(found) == len(rows) and sorted(set(segment)) == [0, 1, 2, 3, 4]
    centres = np.stack([points[segment == k].mean(axis=0) for k in range(5)])
    distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segment).mean() >= 0.99
    assert distances[np.arange(len(points)), segment].sum() <= 1.25 * best_of_random_starts(points)
    assert found[found.customer_unique_id.str.startswith("twin")]["segment"].nunique() == 1


def test_segments_of_few_persons(spark):
    schema = "customer_unique_id string, order_count bigint, total_spend double, last_purchase timestamp_ntz"
    few = [("a", 1, 5.0, DAY), ("b", 1, 5.0, DAY), ("c", 9, 50.0, DAY)]
    found = {row["customer_unique_id"]: row["segment"] for row in persons.segment_buyers(spark.createDataFrame(few, schema)).collect()}
    assert found["a"] == found["b"] != found["c"]
    assert persons.segment_buyers(spark.createDataFrame([], schema)).count() == 0


def test_city_spellings_are_unified(spark):
    rows = [("SP", "São Paulo")] * 3 + [("SP", "Sao Paulo")] * 3 + [("SP", " SAO   PAULO ")] + [("RJ", "Sao Paulo"), ("SP", "Sao Paulo / Sp")]
    found = {(row["state"], row["city"]): (row["unified_city"], row["row_count"])
             for row in cities.unify_city_names(spark.createDataFrame(rows, "state string, city string")).collect()}
    assert found == {("SP", "São Paulo"): ("Sao Paulo", 3), ("SP", "Sao Paulo"): ("Sao Paulo", 3), ("SP", " SAO   PAULO "): ("Sao Paulo", 1),
                     ("RJ", "Sao Paulo"): ("Sao Paulo", 1), ("SP", "Sao Paulo / Sp"): ("Sao Paulo / Sp", 1)}


def test_bad_rows_are_set_aside(spark, scratch_dir):
    """Every cleaned row lands in exactly one of the two tables; bad orders take no good line with them."""
    tables = base_tables()
    tables["raw_orders"] += [tables["raw_orders"][1], ("o3", None, "shipped", *tables["raw_orders"][1][3:])]
    tables["raw_order_items"] += [("o1", 0, "pr1", "s1", "31/12/2018", 10.0, -1.0), ("o2", 2, "pr1", "s1", None, 1.0, 1.0)]
    tables["raw_order_payments"].append(("o2", 1, "cash", 2, 30.0))
    found = quarantine.quarantine_bad_rows(clean_tables(spark, tables), scratch_dir).collect()
    assert sorted((row["table_name"], row["first_value"], row["broken_rules"]) for row in found) == [
        ("order_items", "o1", ["freight_value:min", "order_item_id:min", "shipping_limit_date:parse"]),
        ("order_items", "o2", ["shipping_limit_date:not_null"]), ("order_payments", "o2", ["payment_type:allowed_values"]),
        ("orders", "o2", ["order_id:unique"]), ("orders", "o2", ["order_id:unique"]), ("orders", "o3", ["customer_id:not_null"])]
    lines = spark.read.parquet(f"{scratch_dir}/clean/order_items")
    assert [c for c, _ in CONTRACTS["order_items"].columns] == lines.columns
    assert {(r["order_id"], r["order_item_id"]): r["delivery_time_days"] for r in lines.collect()} == {("o1", 1): 1.5, ("o1", 2): 1.5, ("o2", 1): None}
    assert spark.read.parquet(f"{scratch_dir}/quarantine/order_items").where("shipping_limit_date_text = '31/12/2018'").count() == 1


def change(number: int, order: str, status: str = "created", delivered: str | None = None, deleted: bool = False) -> tuple:
    return (number, deleted, order, f"c-{order}", status, "2023-01-01 10:00:00", None, None, delivered, "2023-02-01 00:00:00")


def test_order_changes_give_one_fact_in_any_order(spark, scratch_dir):
    """The newest change counts whatever arrives when; a job that restarts goes on where it stopped."""
    log = [change(1, "a"), change(2, "a", "delivered", "2023-01-05 12:00:00"), change(1, "b"), change(2, "b"), change(3, "b", deleted=True), change(1, "c")]
    items = [("a", 1, "p", "s", DAY, 10.0, 1.0, 11.0, 9.0)] * 2 + [(o, 1, "p", "s", DAY, 10.0, 1.0, 11.0, 9.0) for o in "bcd"]
    kept = [(c, t) for c, t in CONTRACTS["order_items"].columns if c not in ("delivery_time_days", "payment_installments")]
    lines = spark.createDataFrame(items, ddl(tuple(kept)))
    payments = spark.createDataFrame([("a", 1, "voucher", 2, 5.0), ("a", 2, "voucher", 3, 5.0)], ddl(CONTRACTS["order_payments"].columns))
    rng, facts = random.Random(4), []
    for attempt in range(3):
        arriving, folder = log * 2, f"{scratch_dir}/{attempt}"
        rng.shuffle(arriving)
        for part in (arriving[:4], arriving[4:7], arriving[7:]):
            spark.createDataFrame(part, changes.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/log")
            job = changes.OrderChanges(spark, lines, payments, f"{folder}/out")  # a new process each time
            if attempt == 1:
                job.take(f"{folder}/log", 1)  # stops before it merges
            else:
                job.run(f"{folder}/log", 1)
        facts.append(sorted(map(tuple, changes.OrderChanges(spark, lines, payments, f"{folder}/out").run(f"{folder}/log").collect()), key=str))
    assert facts[0] == facts[1] == facts[2] and [row[0] for row in facts[0]] == ["a", "a", "c", "d"]
    assert facts[0][0][5:7] == (20230101, 20230105) and facts[0][0][-2:] == (4, 5)


def test_a_bad_change_leaves_the_fact(spark, scratch_dir):
    kept = [(c, t) for c, t in CONTRACTS["order_items"].columns if c not in ("delivery_time_days", "payment_installments")]
    job = changes.OrderChanges(spark, spark.createDataFrame([("a", 1, "p", "s", DAY, 10.0, 1.0, 11.0, 9.0)], ddl(tuple(kept))),
                               spark.createDataFrame([], ddl(CONTRACTS["order_payments"].columns)), f"{scratch_dir}/out")
    spark.createDataFrame([change(1, "a")], changes.LOG_SCHEMA).write.parquet(f"{scratch_dir}/log")
    before = job.run(f"{scratch_dir}/log").collect()
    bad = (2, False, "a", None, *change(2, "a")[4:])
    spark.createDataFrame([bad], changes.LOG_SCHEMA).write.mode("append").parquet(f"{scratch_dir}/log")
    with pytest.raises(ContractViolation):
        job.run(f"{scratch_dir}/log")
    assert job.fact.read().collect() == before
