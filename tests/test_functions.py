"""Column functions: title case, slugs, rounding, stamps, calendar keys, distances."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwheel.functions import (
    calendar_parts, date_key, elapsed_days, elapsed_whole_days, parse_timestamp, slugify,
    title_case,
)


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


@pytest.mark.parametrize("raw, expected", [
    ("santa bárbara d'oeste", "Santa Bárbara D'Oeste"),
    ("mogi-guaçu", "Mogi-Guaçu"),
    ("4o centenario", "4O Centenario"),
    ("SÃO PAULO", "São Paulo"),
    ("rio ", "Rio "),
    ("campo / sp", "Campo / Sp"),
    ("3ª vila", "3ª Vila"),
    ("", ""),
    (None, None),
])
def test_title_case_capitalises_each_run_of_letters(spark, raw, expected):
    assert _one(spark, [(raw,)], "s string", title_case("s")) == [expected]


def test_slugify_lowers_and_replaces_spaces_only(spark):
    got = _one(spark, [("Casa Boa",), (" Cama Mesa ",), ("HOME_garden",)], "s string", slugify("s"))
    assert got == ["casa_boa", "_cama_mesa_", "home_garden"]


@pytest.mark.parametrize("text, expected", [
    ("2023-01-31 10:11:12", dt.datetime(2023, 1, 31, 10, 11, 12)),
    ("2024-02-29 23:59:59.5", dt.datetime(2024, 2, 29, 23, 59, 59, 500000)),
    ("2023-02-30 10:11:12", None),
    ("2023-13-01 08:00:00", None),
    ("0000-00-00 00:00:00", None),
    ("31/12/2022 14:00", None),
    ("NULL", None),
    ("n/d", None),
    ("", None),
    ("2018", None),
    (" 2023-01-01 10:11:12", None),
    ("2023-01-01 24:00:00", None),
])
def test_parse_timestamp_accepts_only_real_stamps(spark, text, expected):
    assert _one(spark, [(text,)], "s string", parse_timestamp("s")) == [expected]


def test_elapsed_days_are_signed_and_fractional(spark):
    rows = [(dt.datetime(2023, 1, 1, 0, 0), dt.datetime(2023, 1, 2, 12, 0)),
            (dt.datetime(2023, 1, 2, 12, 0), dt.datetime(2023, 1, 1, 0, 0)),
            (dt.datetime(2023, 1, 1, 0, 0), dt.datetime(2023, 1, 1, 0, 0)),
            (dt.datetime(2023, 1, 1, 0, 0), None)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = df.select(elapsed_days("a", "b"), elapsed_whole_days("a", "b")).collect()
    assert [tuple(r) for r in got] == [(1.5, 1), (-1.5, -1), (0.0, 0), (None, 0)]


def test_calendar_parts_count_monday_as_zero(spark):
    df = spark.createDataFrame([(dt.date(2018, 1, 6),), (dt.date(2018, 1, 8),)], "d date")
    got = df.select(*[c.alias(k) for k, c in calendar_parts("d").items()]).collect()
    assert [r.asDict() for r in got] == [
        {"date_id": 20180106, "year": 2018, "month": 1, "day": 6, "quarter": 1, "day_of_week": 5, "is_weekend": 1},
        {"date_id": 20180108, "year": 2018, "month": 1, "day": 8, "quarter": 1, "day_of_week": 0, "is_weekend": 0},
    ]


def test_date_key_of_a_stamp(spark):
    got = _one(spark, [(dt.datetime(2024, 6, 30, 23, 59),)], "t timestamp_ntz", date_key("t"))
    assert got == [20240630]


def test_title_case_matches_python_title_on_random_texts(spark):
    import random

    rng = random.Random(11)
    alphabet = "abcdeéãçõíABCÉÃÇ  -'/.0123ªº"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))) for _ in range(400)]
    got = _one(spark, [(t,) for t in texts], "s string", title_case("s"))
    assert got == [t.title() for t in texts]


def test_title_case_matches_python_title_on_every_raw_city(spark, sf001):
    from pyspark.sql import functions as F

    from cartwheel.sources.raw import read_raw

    cities = (read_raw(spark, sf001, "raw_customers").select(F.col("customer_city").alias("c"))
              .unionByName(read_raw(spark, sf001, "raw_sellers").select(F.col("seller_city").alias("c")))
              .unionByName(read_raw(spark, sf001, "raw_geolocation").select(F.col("geolocation_city").alias("c")))
              .distinct().where("c is not null"))
    pairs = cities.select("c", title_case("c").alias("t")).collect()
    assert pairs and all(r.t == r.c.title() for r in pairs)
