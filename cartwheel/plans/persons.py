"""What is known of buying persons over time: where they were, and which segment they belong to."""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.time import elapsed_days
from cartwheel.operators.windows import running_totals
from cartwheel.plans.analytics import customer_lifetime_spend_table
from cartwheel.plans.cleaning import CleanTables
from cartwheel.plans.pipeline import VersionedTable
from cartwheel.session import job_dir
from cartwheel.sources.stages import staged

PERSON = "customer_unique_id"
SEGMENTS = 5
AXES = ("recency", "frequency", "spend")
#: Persons whose points the first centres are sought among.
SEED_PERSONS = 2000
SEED_STARTS = 20
MAX_ROUNDS = 200
#: Centres that move less than this, in standard deviations, have settled.
SETTLED = 1e-4


def person_location_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per unbroken run of a person's orders with one location, numbered from 1.

    A location is a zip prefix and a state; nulls equal each other.  Orders follow each other
    by purchase time, then order.  A row holds from its first order's purchase to that of
    the person's next row; the last one is open.

    An account with very many orders is never ordered in one task: orders are compared
    within each day, days pass on their last location, and starts are numbered by day.
    """
    place = F.struct("customer_zip_code_prefix", "customer_state")
    events = staged(
        orders.select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("at"))
        .join(customers.select("customer_id", PERSON, place.alias("place")), "customer_id")
        .select(PERSON, "order_id", "at", "place", F.coalesce(F.to_date("at"), F.lit("0001-01-01").cast("date")).alias("day")), "locations")
    days = events.groupBy(PERSON, "day").agg(F.max_by("place", F.struct("at", "order_id")).alias("last"))
    before = days.select(PERSON, "day", F.lag("last").over(Window.partitionBy(PERSON).orderBy("day")).alias("before"))
    previous = F.coalesce(F.lag("place").over(Window.partitionBy(PERSON, "day").orderBy("at", "order_id")), F.col("before"))
    marked = staged(events.join(before, [PERSON, "day"])
                    .withColumn("starts", (~F.col("place").eqNullSafe(previous)).cast("long")).drop("before"), "moves")
    numbered = running_totals(marked, [PERSON], [F.col("at"), F.col("order_id")], F.col("day"), {"version": F.col("starts")})
    runs = staged(numbered.groupBy(PERSON, F.col("version").cast("int").alias("version")).agg(
        F.first("place").alias("place"), F.min("at").alias("valid_from"), F.count(F.lit(1)).alias("order_count")), "location-runs")
    following = runs.select(PERSON, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return runs.join(following, [PERSON, "version"], "left").select(
        PERSON, "version", "place.customer_zip_code_prefix", "place.customer_state", "valid_from", "valid_to", "order_count")


def person_location_history_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the history dimension of ``source_dir``'s clean orders and customers, and read it back.

    No rows when either is rejected.
    """
    clean = CleanTables.of(spark, source_dir)
    clean.warm("orders", "customers")
    table = VersionedTable(spark, f"{job_dir(spark, 'warehouse', source_dir)}/dim_person_location")
    table.commit(person_location_history(clean.frame_or_empty("orders"), clean.frame_or_empty("customers")))
    return table.read()


def _seeds(points: np.ndarray, starts: int = SEED_STARTS) -> np.ndarray:
    """Good centres for a small sample: the best of several runs from spread-out points."""
    rng, best = np.random.default_rng(0), (np.inf, points[:1])

    def distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    for _ in range(starts):
        centres = points[rng.integers(len(points), size=1)]
        while len(centres) < SEGMENTS and (left := distances(centres).min(axis=1)).sum() > 0:
            centres = np.concatenate([centres, points[rng.choice(len(points), 1, p=left / left.sum())]])
        for _ in range(50):
            own = distances(centres).argmin(axis=1)
            centres = np.stack([points[own == k].mean(axis=0) if (own == k).any() else centres[k] for k in range(len(centres))])
        best = min(best, (distances(centres).min(axis=1).sum(), centres), key=lambda run: run[0])
    return best[1]


def _nearest(centres: np.ndarray) -> Column:
    """Squared distance to the nearest centre, and its number."""
    return F.array_min(F.array(*[
        F.struct(reduce(add, [(F.col(axis) - F.lit(float(at))) ** 2 for axis, at in zip(AXES, centre)]).alias("distance"),
                 F.lit(k).alias("segment")) for k, centre in enumerate(centres)]))


def segment_buyers(spend: DataFrame) -> DataFrame:
    """Five segments of persons by how recently, how often and for how much they bought.

    ``spend`` has one row per person: ``order_count``, ``total_spend`` and ``last_purchase``.
    The three measures are taken as logarithms and standardised, so that none outweighs the
    others.  Centres start from a bounded sample; then every round assigns all persons to the
    nearest centre and moves the centres to their means, one aggregate that returns a row per
    segment, until they stay in place.  A segment that loses all its persons starts again
    from the person farthest from a centre.
    """
    last = spend.agg(F.max("last_purchase").cast("string")).first()[0]
    persons = spend.select(
        PERSON, elapsed_days("last_purchase", F.lit(last).cast("timestamp_ntz")).alias("recency_days"),
        F.col("order_count").cast("bigint").alias("order_count"), "total_spend")
    logs = {axis: F.log1p(F.coalesce(F.col(column).cast("double"), F.lit(0.0)))
            for axis, column in zip(AXES, ("recency_days", "order_count", "total_spend"))}
    persons = staged(persons.withColumns(logs), "persons")
    scale = persons.agg(*[f(axis).alias(f"{name}_{axis}") for axis in AXES for name, f in (("mean", F.avg), ("spread", F.stddev_pop))]).first()
    points = persons.withColumns({
        axis: (F.col(axis) - scale[f"mean_{axis}"]) / scale[f"spread_{axis}"] if scale[f"spread_{axis}"] else F.lit(0.0)
        for axis in AXES})
    sample = points.orderBy(F.xxhash64(PERSON)).limit(SEED_PERSONS).select(*AXES).collect()
    if not sample:
        return persons.select(PERSON, "recency_days", "order_count", "total_spend", F.lit(0).alias("segment"))
    centres = _seeds(np.array(sample, float))
    while len(centres) < SEGMENTS:  # fewer different points in the sample: the others are found below
        centres = np.concatenate([centres, np.full((1, len(AXES)), np.inf)])
    for _ in range(MAX_ROUNDS):
        assigned = points.select(*AXES, _nearest(centres).alias("nearest"))
        found = assigned.groupBy("nearest.segment").agg(
            *[F.avg(axis).alias(axis) for axis in AXES], F.max(F.struct("nearest.distance", *AXES)).alias("farthest")).collect()
        moved = centres.copy()
        for row in found:
            moved[row["segment"]] = [row[axis] for axis in AXES]
        outliers = sorted((tuple(row["farthest"]) for row in found if row["farthest"]["distance"] > 0), reverse=True)
        lost = sorted(set(range(SEGMENTS)) - {row["segment"] for row in found})
        for segment, (_, *point) in zip(lost, outliers):
            moved[segment] = point
        if not (lost and outliers) and np.nanmax(np.abs(np.where(np.isinf(centres), 0, moved - centres))) < SETTLED:
            break
        centres = moved
    return points.select(PERSON, "recency_days", "order_count", "total_spend", _nearest(centres)["segment"].alias("segment"))


def segment_buyers_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segments of ``source_dir``'s buying persons."""
    return segment_buyers(customer_lifetime_spend_table(spark, source_dir))
