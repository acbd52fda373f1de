"""The whole jobs: clean everything, load the warehouse, run end to end.

``run_clean`` cleans and checks the nine tables, enriches the order lines and
builds both window analytics, writing every accepted table (Parquet, replacing
the earlier run) and returning one status row per stage.  A rejected table
skips only the stages that need it.  Each written table is read back from the
shared output folder and handed to the stages after it, so they start from the
written data (lineage cut, nothing recomputed from the raw files) and a lost
executor never sends a job back to the raw inputs.

``run_end_to_end`` runs the cleaning and then the warehouse load on the clean
outputs in one session.  The other jobs export the clean tables as CSV, write
the fact partitioned by purchase month and merge new fact lines by key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans.analytics import category_delivery_time, customer_sales
from cartwheel.plans.cleaning import CleanTables, StageResult
from cartwheel.plans.reports import category_sales, seller_delivery, state_orders
from cartwheel.plans.warehouse import StarTables, load_star, raise_first
from cartwheel.schemas import INDEPENDENT_TABLES
from cartwheel.session import job_dir, run_parallel
from cartwheel.sources.csv import read_csv_folder, write_csv_folder
from cartwheel.sources.marks import add_mark, marks
from cartwheel.sources.warehouse import ErrorLog, Warehouse

CLEAN_STAGES = (*INDEPENDENT_TABLES, "order_items")
ANALYTICS_STAGES = ("customer_sales", "category_delivery_time")
ANALYTICS_INPUTS = ("orders", "order_items", "customers", "products")
REPORT_ROWS_SCHEMA = ("report string, category string, seller_id string, customer_state string, order_count bigint, "
                      "total_sales double, average_order_value double, avg_delivery bigint, customer_count bigint")
STAGE_STATUS_SCHEMA = "stage_name string, status string, row_count bigint"


@dataclass
class CleanRun:
    """Outcome of the cleaning job: per-stage status and the written tables."""

    statuses: list[tuple[str, str, int]]
    tables: dict[str, DataFrame]
    clean: CleanTables

    def status_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.statuses, STAGE_STATUS_SCHEMA)


def clean_folder(out_dir: str, stage: str) -> str:
    return f"{out_dir}/clean_{stage}" if stage in CLEAN_STAGES else f"{out_dir}/window_{stage}"


def _publish(spark: SparkSession, frame: DataFrame, path: str) -> DataFrame:
    frame.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


class PublishedTables(CleanTables):
    """Clean tables that, once accepted, are written and then served from the written copy."""

    def __init__(self, spark: SparkSession, source_dir: str, out_dir: str, reader=None):
        super().__init__(spark, source_dir, reader)
        self.out_dir = out_dir

    def _build(self, table: str) -> StageResult:
        res = super()._build(table)
        if res.status != "ok":
            return res
        try:
            return StageResult(table, "ok", _publish(self.spark, res.frame, clean_folder(self.out_dir, table)))
        except Exception as exc:  # a write that fails rejects the stage, not the run
            return StageResult(table, "failed", reason=f"{type(exc).__name__}: {exc}")


def run_clean(spark: SparkSession, source_dir: str, out_dir: str, reader=None) -> CleanRun:
    """Clean, check and write the nine tables and the two analytics tables.

    ``reader`` gives raw tables by name; the default reads the Parquet tables in ``source_dir``.
    """
    clean = PublishedTables(spark, source_dir, out_dir, reader)
    clean.warm()
    statuses: list[tuple[str, str, int]] = []
    tables: dict[str, DataFrame] = {}
    results = {stage: clean.result(stage) for stage in CLEAN_STAGES}
    counts = run_parallel({s: r.frame.count for s, r in results.items() if r.status == "ok"})
    for stage, res in results.items():
        if res.status == "ok" and not isinstance(counts[stage], Exception):
            statuses.append((stage, "ok", counts[stage]))
            tables[stage] = res.frame
        else:
            statuses.append((stage, "failed" if res.status == "ok" else res.status, 0))
    builders = {"customer_sales": lambda: customer_sales(tables["order_items"], tables["orders"],
                                                         tables["customers"]),
                "category_delivery_time": lambda: category_delivery_time(tables["order_items"], tables["orders"],
                                                                         tables["products"])}
    blocked = [t for t in ANALYTICS_INPUTS if t not in tables]
    done = {} if blocked else run_parallel(
        {s: (lambda s=s: _publish(spark, builders[s](), clean_folder(out_dir, s))) for s in ANALYTICS_STAGES})
    written = {s: df for s, df in done.items() if not isinstance(df, Exception)}
    written_counts = run_parallel({s: df.count for s, df in written.items()})
    for stage in ANALYTICS_STAGES:
        if blocked:
            statuses.append((stage, "skipped", 0))
        elif stage not in written or isinstance(written_counts.get(stage), Exception):  # the stage fails alone
            statuses.append((stage, "failed", 0))
        else:
            tables[stage] = written[stage]
            statuses.append((stage, "ok", written_counts[stage]))
    return CleanRun(statuses, tables, clean)


def write_reports(warehouse: Warehouse, out_dir: str) -> dict[str, DataFrame]:
    """Run the three reports on the written warehouse, write each as a table, and read them back."""
    fact = warehouse.read("fact_order_items")
    results = {
        "report_category_sales": category_sales(fact, warehouse.read("dim_products")),
        "report_seller_delivery": seller_delivery(fact, warehouse.read("dim_sellers"), warehouse.read("dim_date")),
        "report_state_orders": state_orders(fact, warehouse.read("dim_customers")),
    }
    raise_first(run_parallel({n: (lambda n=n, df=df: df.write.mode("overwrite").parquet(f"{out_dir}/{n}"))
                              for n, df in results.items()}))
    return {n: warehouse.spark.read.schema(df.schema).parquet(f"{out_dir}/{n}") for n, df in results.items()}


@dataclass
class WholeRun:
    """Outcome of a whole job: status per stage, and the reports by name when the load succeeded."""

    statuses: DataFrame
    reports: dict[str, DataFrame]

    def report_rows(self) -> DataFrame:
        """All rows of the reports together; ``report`` names each row's, and columns it lacks are null."""
        spark = self.statuses.sparkSession
        rows = spark.createDataFrame([], REPORT_ROWS_SCHEMA)
        for name, frame in self.reports.items():
            named = frame.withColumn("report", F.lit(name.removeprefix("report_")))
            rows = rows.unionByName(named, allowMissingColumns=True)
        return rows


def run_whole_job(spark: SparkSession, source_dir: str, out_dir: str, reader=None, warehouse: Warehouse | None = None) -> WholeRun:
    """Raw tables to clean tables, analytics, the loaded warehouse and its three reports.

    The caller chooses where raw tables come from (``reader``, see :func:`run_clean`) and
    which warehouse they go to: files (the default, under ``<out_dir>/dw``), catalog tables
    or a database.  When the load succeeds the reports run on the written warehouse and are
    written under ``<out_dir>/reports``; else the warehouse stays as it was, and the error
    log gains a row.
    """
    run = run_clean(spark, source_dir, out_dir, reader)
    warehouse = warehouse or Warehouse.parquet(spark, f"{out_dir}/dw")
    load = load_star(run.clean, warehouse, ErrorLog(spark, f"{out_dir}/etl_error_log"))
    loaded = all(status == "ok" for _, status, _ in load.statuses)
    return WholeRun(spark.createDataFrame(run.statuses + load.statuses, STAGE_STATUS_SCHEMA),
                    write_reports(warehouse, f"{out_dir}/reports") if loaded else {})


def run_end_to_end(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """The whole job on Parquet tables and a Parquet warehouse; one status row per stage."""
    return run_whole_job(spark, source_dir, out_dir).statuses


def export_clean_csv(run: CleanRun, out_dir: str) -> list[tuple[str, int]]:
    """Write each accepted stage as a headed CSV folder; return (folder, rows read back)."""
    spark = run.clean.spark
    out = []
    for stage, status, _ in run.statuses:
        if status != "ok":
            continue
        folder = clean_folder(out_dir, stage).rsplit("/", 1)[1]
        frame = run.tables[stage]
        write_csv_folder(frame, f"{out_dir}/{folder}")
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema.fields)
        back = read_csv_folder(spark, f"{out_dir}/{folder}", schema)
        out.append((folder, back.count()))
    return out


def fact_partitions(fact: DataFrame) -> DataFrame:
    """The fact with ``purchase_year`` and ``purchase_month`` from its purchase key."""
    key = F.col("purchase_date_id")
    return fact.withColumns({
        "purchase_year": (key / 10000).cast("int"),
        "purchase_month": ((key / 100).cast("int") % 100).cast("int"),
    })


def write_fact_partitioned(fact: DataFrame, path: str, rows_per_file: int = 4_000_000) -> DataFrame:
    """Write the fact partitioned by purchase year and month; return rows per partition.

    Each month is spread over ``ceil(rows / rows_per_file)`` writer tasks (by
    a hash of the line key), so files stay near ``rows_per_file`` rows and a
    busy month is written by many tasks at once.  The spread per month comes
    from one small aggregate - a row per calendar month present, joined back
    by broadcast since the calendar bounds it.  Rows are sorted by product,
    seller and customer inside each file, which keeps Parquet min/max
    statistics tight for those filters.  The writer count is fixed explicitly
    (the sum of the spreads), so adaptive execution does not merge the slots
    back together.  Lines without a purchase key go to the null partition.
    """
    parted = fact_partitions(fact)
    months = ["purchase_year", "purchase_month"]
    spread = (parted.groupBy(*months).agg(F.count(F.lit(1)).alias("__rows"))
              .select(F.col("purchase_year").alias("__year"), F.col("purchase_month").alias("__month"),
                      F.greatest(F.lit(1), F.ceil(F.col("__rows") / rows_per_file)).alias("__files")))
    same_month = (F.col("purchase_year").eqNullSafe(F.col("__year"))
                  & F.col("purchase_month").eqNullSafe(F.col("__month")))
    keyed = parted.join(F.broadcast(spread), same_month).drop("__year", "__month")
    slot = F.pmod(F.xxhash64("order_id", "order_item_id"), F.col("__files"))
    writers = int(spread.agg(F.sum("__files")).first()[0] or 1)
    laid_out = (keyed.repartition(writers, *months, slot).drop("__files")
                .sortWithinPartitions("product_id", "seller_id", "customer_id"))
    laid_out.write.mode("overwrite").partitionBy(*months).parquet(path)
    back = fact.sparkSession.read.schema(parted.schema).parquet(path)  # an empty fact leaves no file to infer it from
    return back.groupBy(F.col("purchase_year").cast("int").alias("purchase_year"),
                        F.col("purchase_month").cast("int").alias("purchase_month")).agg(
        F.count(F.lit(1)).alias("row_count"))


class MergeConflict(ValueError):
    """A batch repeats a key, so the merge is refused."""


def merge_by_key(existing: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``existing`` without a batch row of the same key, plus every batch row.

    Refuses (raises :class:`MergeConflict`) when a key repeats inside the batch.
    The anti join and the union are one shuffle on the key.  Null key values match
    each other, so merging the same batch again gives the same rows.
    """
    dup = batch.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise MergeConflict(f"batch repeats a key of {keys}")
    new = batch.select(*[F.col(key).alias(f"__new_{key}") for key in keys])
    same = reduce(and_, [F.col(key).eqNullSafe(F.col(f"__new_{key}")) for key in keys])
    kept = existing.join(new, same, "left_anti")
    return kept.unionByName(batch.select(*existing.columns))


class VersionedTable:
    """A Parquet table replaced by writing a new version and then marking it as committed.

    Readers always see a complete version: a merge writes ``v<n+1>`` next to
    the current one and only then adds the file ``_versions/<n+1>``.  No mark is
    ever removed, so a failed or refused merge leaves the table as it was.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version(self) -> int | None:
        """The newest committed version; None if the table was never written."""
        return max(map(int, marks(self.spark, f"{self.root}/_versions")), default=None)

    def read(self) -> DataFrame:
        v = self.version()
        if v is None:
            raise FileNotFoundError(f"{self.root} has no committed version")
        return self.spark.read.parquet(f"{self.root}/v{v}")

    def commit(self, df: DataFrame) -> int:
        nxt = (self.version() or 0) + 1
        df.write.mode("overwrite").parquet(f"{self.root}/v{nxt}")
        add_mark(self.spark, f"{self.root}/_versions", str(nxt))
        return nxt

    def merge(self, batch: DataFrame, keys: list[str]) -> int:
        """Merge ``batch`` by ``keys`` into the current version; all or nothing."""
        return self.commit(merge_by_key(self.read(), batch, keys))


# Jobs over one raw input folder, writing under the session's shared folder.

def _out(spark: SparkSession, job: str, source_dir: str) -> str:
    return job_dir(spark, job, source_dir)


def clean_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, check and write every table and both analytics; one status row per stage."""
    return run_clean(spark, source_dir, _out(spark, "clean", source_dir)).status_frame(spark)


def run_end_to_end_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaning, analytics and the warehouse load in one run; one status row per stage."""
    return run_end_to_end(spark, source_dir, _out(spark, "end_to_end", source_dir))


def export_clean_csv_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every accepted clean and analytics table as a headed CSV folder; rows per folder."""
    out = _out(spark, "csv_export", source_dir)
    run = run_clean(spark, source_dir, f"{out}/parquet")
    return spark.createDataFrame(export_clean_csv(run, f"{out}/csv"), "folder_name string, row_count bigint")


def write_fact_partitioned_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact written by purchase year and month; rows per partition."""
    fact = StarTables.of(spark, source_dir).table("fact_order_items")
    return write_fact_partitioned(fact, f"{_out(spark, 'fact_by_month', source_dir)}/fact_order_items")
