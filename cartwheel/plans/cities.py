"""One name for all spellings of a city."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cartwheel.plans.cleaning import CleanTables

#: Clean tables that name cities, with the prefix of their columns.
CITY_TABLES = {"customers": "customer", "sellers": "seller", "geolocation": "geolocation"}


def folded(city: str) -> str:
    """The city without accents, capitals and white space at its ends; inner white space is one space.

    >>> folded("  São   PAULO ")
    'sao paulo'
    """
    letters = [c for c in unicodedata.normalize("NFD", city) if not unicodedata.category(c).startswith("M")]
    return " ".join("".join(letters).lower().split())


@F.pandas_udf(StringType())
def _folded(cities: pd.Series) -> pd.Series:
    return cities.map(folded, na_action="ignore")


def unify_city_names(places: DataFrame) -> DataFrame:
    """Per spelling of a city (``state, city``): its rows, and the city's most frequent spelling.

    Spellings of one state are the same city if they differ only in accents, case and white
    space; of equally frequent ones the smallest text is taken.  Rows are counted first, so
    only distinct spellings are folded, which Spark's own functions cannot do.
    """
    spellings = places.groupBy("state", "city").agg(F.count(F.lit(1)).alias("row_count")).withColumn("folded", _folded("city"))
    chosen = spellings.groupBy(F.col("state").alias("its_state"), F.col("folded").alias("name")).agg(
        F.min_by("city", F.struct(-F.col("row_count"), F.col("city"))).alias("unified_city"))
    same = F.col("state").eqNullSafe(F.col("its_state")) & F.col("folded").eqNullSafe(F.col("name"))
    return spellings.join(chosen, same).select("state", "city", "unified_city", "row_count")


def unify_city_names_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """City spellings of all clean customers, sellers and geolocation points; a rejected table adds none."""
    clean = CleanTables.of(spark, source_dir)
    clean.warm(*CITY_TABLES)
    return unify_city_names(reduce(DataFrame.union, [
        clean.frame_or_empty(table).select(F.col(f"{prefix}_state").alias("state"), F.col(f"{prefix}_city").alias("city"))
        for table, prefix in CITY_TABLES.items()]))
