"""The sales fact kept current from a log of order changes.

Orders are created, delivered and deleted after their lines were loaded.  Every change of an
order has a number, and the highest one counts whatever arrives when, so late, repeated and
older changes alter nothing and a deleted order stays deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.quality import check_table, conform
from cartwheel.plans.cleaning import empty_frame, enrich_order_items, prepare_orders
from cartwheel.plans.pipeline import VersionedTable
from cartwheel.plans.warehouse import fact_order_items
from cartwheel.schemas import CONTRACTS, RAW_TABLES
from cartwheel.session import path_exists
from cartwheel.sources.raw import read_type
from cartwheel.sources.stages import staged

ORDER_COLUMNS = tuple(c for c, _ in RAW_TABLES["raw_orders"])
#: A change: its number, whether it deletes the order, and the order as it is from then on.
LOG_SCHEMA = "change_number bigint, deleted boolean, " + ", ".join(f"{c} {read_type(t)}" for c, t in RAW_TABLES["raw_orders"])


def newest_changes(changes: DataFrame) -> DataFrame:
    """The change with the highest number of every order.

    A maximum is combined before it is shuffled, so an order with very many changes costs one
    row per partition.  Of two changes with one number the larger row counts, wherever it is.
    """
    change = F.struct("change_number", "deleted", *ORDER_COLUMNS)
    return changes.where("order_id is not null").groupBy("order_id").agg(F.max(change).alias("newest")).select("newest.*")


class OrderChanges:
    """A sales fact under ``out_dir`` that follows a change log.

    ``lines`` are checked order lines without the columns that cleaning adds from orders and
    payments; ``payments`` are clean payments.  Each micro-batch of the log leaves the newest
    change of its orders in a folder of its own, which a repeated micro-batch writes again.
    Then the fact rows of all orders in folders not merged before are built anew, in one new
    version of the fact.  What is merged is noted after that version is committed, so a run
    that stopped anywhere is made up for by the next one.
    """

    def __init__(self, spark: SparkSession, lines: DataFrame, payments: DataFrame, out_dir: str):
        self.spark, self.lines, self.payments = spark, lines, payments
        self.changes_path = f"{out_dir}/changes"
        self.merged_path = f"{out_dir}/merged_changes"
        self.checkpoint = f"{out_dir}/_checkpoint"
        self.fact = VersionedTable(spark, f"{out_dir}/fact_order_items")

    def take(self, log_dir: str, files_per_batch: int | None = None) -> None:
        """Read every file of the log that was not read before."""
        reader = self.spark.readStream.schema(LOG_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)

        def keep(batch: DataFrame, epoch: int) -> None:
            newest_changes(batch).write.mode("overwrite").parquet(f"{self.changes_path}/batch_id={epoch}")

        query = (reader.parquet(log_dir).writeStream.option("checkpointLocation", self.checkpoint)
                 .foreachBatch(keep).trigger(availableNow=True).queryName("order_changes").start())
        query.awaitTermination()

    def changes(self) -> DataFrame:
        """All changes kept so far, with their ``batch_id``."""
        schema = f"{LOG_SCHEMA}, batch_id bigint"
        if not path_exists(self.spark, self.changes_path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.changes_path)

    def _rows(self, lines: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
        return fact_order_items(enrich_order_items(lines, orders, payments), orders)

    def merge(self) -> None:
        """Bring the fact up to date with the changes taken so far.

        The first version holds all lines, those of orders without a change included.  Orders
        that break their contract raise :class:`ContractViolation` and leave the fact as it was.
        """
        changes = self.changes()
        new = changes.select("batch_id").distinct()
        if path_exists(self.spark, self.merged_path):
            new = new.join(self.spark.read.schema("batch_id bigint").parquet(self.merged_path), "batch_id", "left_anti")
        new = staged(new, "change-batches")
        first = self.fact.version() is None
        if new.isEmpty() and not first:
            return
        touched = changes.join(new, "batch_id", "left_semi").select("order_id").distinct()
        current = staged(newest_changes(changes.join(touched, "order_id", "left_semi")), "changed-orders")
        kept = prepare_orders(current.where("not deleted").select(*ORDER_COLUMNS))
        check_table(kept, CONTRACTS["orders"])
        orders = conform(kept, CONTRACTS["orders"])
        lines, payments = (table.join(orders.select("order_id"), "order_id", "left_semi") for table in (self.lines, self.payments))
        rows = self._rows(lines, orders, payments)
        before = self._rows(self.lines, empty_frame(self.spark, CONTRACTS["orders"].columns), self.payments) if first else self.fact.read()
        self.fact.commit(before.join(current.select("order_id"), "order_id", "left_anti").select(*rows.columns).union(rows))
        new.write.mode("append").parquet(self.merged_path)

    def run(self, log_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Take what is new in the log, merge it, and return the fact."""
        self.take(log_dir, files_per_batch)
        self.merge()
        return self.fact.read()
