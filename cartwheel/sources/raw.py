"""Read the raw exports as typed tables, binding columns by name.

Raw tables are stored as one Parquet dataset per table, ``<base>/<name>.parquet``.
Columns are bound by name and cast to their declared types; stamp columns stay
text because parsing them is part of cleaning.  When a job needs the export's
own row order (keep-first deduplication), the reader exposes it as two columns
taken from the scan itself, before any shuffle: the file path and the row's
index inside that file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.schemas import PRODUCT_HEADER_FIXES, RAW_TABLES

ORDER_FILE = "__order_file"
ORDER_ROW = "__order_row"
ORDER_COLUMNS = (ORDER_FILE, ORDER_ROW)


class SchemaMismatch(ValueError):
    """A raw table's columns differ from its declared columns."""


def raw_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_type(declared: str) -> str:
    """The type a raw column is read as: stamps stay text."""
    return "string" if declared == "timestamp" else declared


def _whole(column: str) -> Column:
    """A whole-number column stored as doubles; a fraction in it fails the read, NaN is null."""
    value = F.col(column)
    return F.when(F.isnan(value), None).when(value == F.floor(value), value.cast("bigint")).when(
        value.isNotNull(), F.raise_error(F.concat(F.lit(f"{column} is not a whole number: "), value.cast("string"))).cast("bigint"))


def bind_declared(df: DataFrame, name: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the declared columns of raw table ``name`` by name, cast to their read types.

    Either spelling of the two product length headers is accepted; the raw
    (misspelled) name is kept here and fixed by the product cleaning.  A missing
    or extra column raises :class:`SchemaMismatch`.
    """
    declared = RAW_TABLES[name]
    present = [c for c in df.columns if c not in keep]
    if name == "raw_products":
        fixed_back = {v: k for k, v in PRODUCT_HEADER_FIXES.items()}
        df = df.withColumnsRenamed({c: fixed_back[c] for c in present if c in fixed_back})
        present = [fixed_back.get(c, c) for c in present]
    want = [c for c, _ in declared]
    missing = [c for c in want if c not in present]
    extra = [c for c in present if c not in want]
    if missing or extra:
        raise SchemaMismatch(f"{name}: missing columns {missing}, unexpected columns {extra}")
    kinds = dict(df.dtypes)
    cols = [(_whole(c) if t == "bigint" and kinds[c] in ("double", "float") else F.col(c).cast(read_type(t))).alias(c)
            for c, t in declared]
    return df.select(*cols, *keep)


def read_raw(spark: SparkSession, base_dir: str, name: str, with_order: bool = False) -> DataFrame:
    """Read raw table ``name`` from ``base_dir`` as typed columns.

    With ``with_order`` the result also carries :data:`ORDER_COLUMNS`, which sort
    rows in the export's own order.
    """
    df = spark.read.parquet(raw_path(base_dir, name))
    keep: tuple[str, ...] = ()
    if with_order:
        df = df.withColumns({
            ORDER_FILE: F.col("_metadata.file_path"),
            ORDER_ROW: F.col("_metadata.row_index"),
        })
        keep = ORDER_COLUMNS
    return bind_declared(df, name, keep)
