"""Warehouse storage: Parquet folders, catalog tables or a JDBC database.

A :class:`Warehouse` replaces and reads whole star tables.  The same five
tables can live in a folder of Parquet datasets, in the session catalog, or in
a relational database reached over JDBC; callers pick the storage, the jobs do
not change.  :class:`ErrorLog` is the append-only record of failed loads.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from cartwheel.schemas import STAR_TABLES
from cartwheel.sources.marks import add_mark, marks

ERROR_LOG_SCHEMA = "error_id string, table_name string, error_message string, error_time timestamp"

#: Text keys, which databases can compare only in columns of limited width.
TEXT_KEYS = {table.key[0] for table in STAR_TABLES.values() if dict(table.columns)[table.key[0]] == "string"}


def conform_star(df: DataFrame, name: str) -> DataFrame:
    """Give a star table its declared column names, order and types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in STAR_TABLES[name].columns])


@dataclass
class Warehouse:
    spark: SparkSession
    kind: str  # parquet, catalog or jdbc
    location: str  # folder, database name, or JDBC URL
    options: dict[str, str] = field(default_factory=dict)
    schema: str | None = None

    @classmethod
    def parquet(cls, spark: SparkSession, folder: str) -> "Warehouse":
        return cls(spark, "parquet", folder.rstrip("/"))

    @classmethod
    def catalog(cls, spark: SparkSession, database: str) -> "Warehouse":
        return cls(spark, "catalog", database)

    @classmethod
    def jdbc(cls, spark: SparkSession, url: str, schema: str | None = None,
             options: dict[str, str] | None = None) -> "Warehouse":
        return cls(spark, "jdbc", url, dict(options or {}), schema)

    def _qualified(self, name: str) -> str:
        if self.kind == "catalog":
            return f"{self.location}.{name}"
        return f"{self.schema}.{name}" if self.schema else name

    def path(self, name: str) -> str:
        """Where a Parquet warehouse holds table ``name`` since its last load."""
        loads = marks(self.spark, f"{self.location}/_loads")
        if not loads:
            raise FileNotFoundError(f"{self.location} has not been loaded")
        newest = max(loads, key=lambda mark: int(mark.split("-")[0]))
        return f"{self.location}/load-{newest}/{name}"

    def new_load(self, shared: str) -> str:
        """A fresh folder to stage the tables of a load in, for ``publish``."""
        run = uuid.uuid4().hex
        if self.kind != "parquet":
            return f"{shared}/cartwheel/_staging/{run}"
        loads = marks(self.spark, f"{self.location}/_loads")
        return f"{self.location}/load-{1 + max((int(mark.split('-')[0]) for mark in loads), default=0)}-{run}"

    def publish(self, folder: str, names: tuple[str, ...]) -> None:
        """Replace the tables ``names`` with those staged in ``folder``.

        A Parquet warehouse switches to the folder in one step, so readers see all of
        its tables or all of the old ones; earlier loads stay where they are.  The tables
        of a database are filled beside the old ones, then all change in one transaction.
        Catalog tables are replaced one after the other.
        """
        if self.kind == "parquet":
            add_mark(self.spark, f"{self.location}/_loads", folder.rsplit("/load-", 1)[1])
        elif self.kind == "jdbc":
            self._switch(folder, names)
        else:
            for name in names:
                self.write(name, self.spark.read.parquet(f"{folder}/{name}"))

    def _switch(self, folder: str, names: tuple[str, ...]) -> None:
        mark = uuid.uuid4().hex[:12]
        loaded = {name: f"{name}_{mark}" for name in names}  # new tables of this load, removed at its end
        frames = {name: self.spark.read.parquet(f"{folder}/{name}") for name in names}
        try:
            for name, frame in frames.items():
                self.write(loaded[name], frame)
                self._writer(frame.limit(0), name).mode("ignore").save()  # the first load creates the tables
            with self._connection() as connection:
                quote = connection.getMetaData().getIdentifierQuoteString().strip()
                connection.setAutoCommit(False)
                try:
                    for name, frame in frames.items():
                        columns = ", ".join(f"{quote}{column}{quote}" for column in frame.columns)
                        self._run(connection, f"DELETE FROM {self._qualified(name)}")
                        self._run(connection, f"INSERT INTO {self._qualified(name)} ({columns}) "
                                              f"SELECT {columns} FROM {self._qualified(loaded[name])}")
                    connection.commit()
                except Exception:
                    connection.rollback()
                    raise
        finally:
            with self._connection() as connection:
                tables = connection.getMetaData().getTables(None, None, f"%{mark}%", None)
                other = connection.getMetaData().getTables(None, None, f"%{mark.upper()}%", None)
                there = {rows.getString("TABLE_NAME").lower() for rows in (tables, other) for _ in iter(rows.next, False)}
                for name in set(loaded.values()) & there:
                    self._run(connection, f"DROP TABLE {self._qualified(name)}")

    @staticmethod
    def _run(connection, statement: str) -> None:
        prepared = connection.createStatement()
        prepared.executeUpdate(statement)
        prepared.close()

    @contextmanager
    def _connection(self):
        """A connection of the driver program itself, for statements that Spark does not run."""
        java = self.spark.sparkContext._jvm.java
        settings = java.util.Properties()
        for key, value in self.options.items():
            settings.setProperty(key, value)
        if "driver" in self.options:
            loader = java.lang.Thread.currentThread().getContextClassLoader()
            connection = loader.loadClass(self.options["driver"]).newInstance().connect(self.location, settings)
        else:
            connection = java.sql.DriverManager.getConnection(self.location, settings)
        try:
            yield connection
        finally:
            connection.close()

    def _writer(self, df: DataFrame, name: str) -> DataFrameWriter:
        keys = [f"`{c}` VARCHAR(255)" for c, kind in df.dtypes if c in TEXT_KEYS and kind == "string"]
        writer = df.write.option("createTableColumnTypes", ", ".join(keys)) if keys else df.write
        return (writer.format("jdbc").options(**self.options).option("url", self.location)
                .option("dbtable", self._qualified(name)).option("batchsize", self.options.get("batchsize", "10000")))

    def _slices(self, name: str) -> list[str]:
        """Conditions that together cover table ``name`` once, by the first digit of its text key."""
        table = STAR_TABLES.get(name)
        if table is None or dict(table.columns)[table.key[0]] != "string":
            return ["1 = 1"]  # calendar dates: a few thousand rows
        with self._connection() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString().strip()
        key, digits = f"{quote}{table.key[0]}{quote}", "123456789abcdef"
        return [f"{key} < '1' OR {key} IS NULL", *(f"{key} >= '{a}' AND {key} < '{b}'" for a, b in pairwise(digits)), f"{key} >= 'f'"]

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Replace the catalog or JDBC table ``name`` with ``df``."""
        if self.kind == "parquet":
            raise ValueError("the tables of a Parquet warehouse are replaced together: see new_load and publish")
        if self.kind == "catalog":
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.location}")
            writer = df.write.mode("overwrite").format("parquet")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.saveAsTable(self._qualified(name))
        else:
            self._writer(df, name).mode("overwrite").save()

    def read(self, name: str) -> DataFrame:
        """Read table ``name`` in its declared columns; a table of a database over several connections."""
        if self.kind == "parquet":
            df = self.spark.read.parquet(self.path(name))
        elif self.kind == "catalog":
            df = self.spark.table(self._qualified(name))
        else:
            df = self.spark.read.jdbc(self.location, self._qualified(name), predicates=self._slices(name), properties=self.options)
            df = df.toDF(*[c.lower() for c in df.columns])
        return conform_star(df, name) if name in STAR_TABLES else df


class ErrorLog:
    """Append-only log of failed loads, created on first append."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def append(self, table_name: str, message: str) -> DataFrame:
        """Append one row (random UUID, table, message, current time); return it."""
        row = self.spark.range(1).select(
            F.expr("uuid()").alias("error_id"),
            F.lit(table_name).cast("string").alias("table_name"),
            F.lit(message or "unknown error").cast("string").alias("error_message"),
            F.current_timestamp().alias("error_time"),
        ).checkpoint(eager=True)
        row.coalesce(1).write.mode("append").parquet(self.path)
        return row

    def read(self) -> DataFrame:
        return self.spark.read.schema(ERROR_LOG_SCHEMA).parquet(self.path)
