"""Small raw tables built by the tests, and a reader that serves them.

All IDs, names and values are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans.cleaning import CleanTables
from cartwheel.schemas import RAW_TABLES
from cartwheel.sources.raw import ORDER_FILE, ORDER_ROW, read_type


def raw_schema(name: str) -> str:
    return ", ".join(f"`{c}` {read_type(t)}" for c, t in RAW_TABLES[name])


def base_tables() -> dict[str, list[tuple]]:
    """A tiny consistent set of the nine raw tables that passes every contract."""
    return {
        "raw_orders": [
            ("o1", "c1", "delivered", "2018-01-06 00:00:00", "2018-01-06 01:00:00", "2018-01-07 00:00:00",
             "2018-01-07 12:00:00", "2018-01-20 00:00:00"),
            ("o2", "c2", "shipped", "2018-01-06 10:00:00", "NULL", None, None, "2018-01-30 00:00:00"),
        ],
        "raw_customers": [
            ("c1", "p1", 1037, "são paulo", "SP"),
            ("c2", "p1", None, "mogi-guaçu", "SP"),
        ],
        "raw_geolocation": [
            (1037, -23.5, -46.6, "sao paulo", "SP"),
            (1037, -23.7, -46.8, "sao paulo", "SP"),
        ],
        "raw_order_items": [
            ("o1", 1, "pr1", "s1", "2018-01-08 00:00:00", 10.0, 2.0),
            ("o1", 2, "pr2", "s1", "2018-01-08 00:00:00", 30.0, 0.0),
            ("o2", 1, "pr1", "s2", "2018-01-09 00:00:00", 20.0, 1.5),
        ],
        "raw_order_payments": [
            ("o1", 1, "credit_card", 2, 30.0),
            ("o1", 2, "voucher", 3, 14.0),
        ],
        "raw_order_reviews": [
            ("r1", "o1", 4, None, "bom\r\nproduto", "2018-01-08 00:00:00", "2018-01-09 10:00:00"),
        ],
        "raw_products": [
            ("pr1", "cama_mesa", 10.0, 100.0, 1, 500, 10, 10, 10),
            ("pr2", None, None, None, None, 800, 20, 20, 20),
        ],
        "raw_sellers": [
            ("s1", 1037, "são paulo", "SP"),
            ("s2", 1037, "santos / sp", "SP"),
        ],
        "raw_category_translation": [
            ("cama_mesa", "bed_table"),
            ("unknown_thing", "other"),
        ],
    }


def frames(spark: SparkSession, tables: dict[str, list[tuple]]) -> dict[str, DataFrame]:
    return {name: spark.createDataFrame(rows, raw_schema(name)) for name, rows in tables.items()}


def clean_tables(spark: SparkSession, tables: dict[str, list[tuple]]) -> CleanTables:
    """Clean tables over in-memory raw rows; list order stands for file order."""
    dfs = frames(spark, tables)

    def reader(name: str, with_order: bool = False) -> DataFrame:
        df = dfs[name]
        if with_order:
            df = (df.withColumn(ORDER_ROW, F.monotonically_increasing_id())
                  .withColumn(ORDER_FILE, F.lit("file:/made-up/part-0")))
        return df

    return CleanTables(spark, "memory:tests", reader)
