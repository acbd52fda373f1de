"""Command line: ``python -m cartwheel --input RAW_DIR --output OUT_DIR``.

Runs the whole job - clean and check the nine raw tables, build the analytics,
load the warehouse, run the three reports - and names the reports' folders.
Exits with status 1 when any stage failed or was skipped.
"""

from __future__ import annotations

import argparse
import sys

from cartwheel.plans.pipeline import run_whole_job
from cartwheel.session import build_session
from cartwheel.sources.csv import csv_reader
from cartwheel.sources.warehouse import Warehouse


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cartwheel", description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder holding the raw tables")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet",
                        help="raw_<table>.parquet tables, or headed CSV exports raw_<table>.csv or raw_<table>/")
    parser.add_argument("--output", required=True, help="shared folder for clean tables, reports and the warehouse")
    target = parser.add_mutually_exclusive_group()
    target.add_argument("--catalog", help="load the warehouse into this catalog database instead of files")
    target.add_argument("--jdbc-url", help="load the warehouse into the database at this JDBC address")
    parser.add_argument("--jdbc-option", action="append", default=[], metavar="NAME=VALUE", help="such as driver or user")
    parser.add_argument("--jdbc-schema", help="schema of the tables in the database")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    out = args.output.rstrip("/")
    spark = build_session("cartwheel", args.master)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{out}/_checkpoints")
    warehouse = None
    if args.catalog:
        warehouse = Warehouse.catalog(spark, args.catalog)
    elif args.jdbc_url:
        options = dict(option.split("=", 1) for option in args.jdbc_option)
        warehouse = Warehouse.jdbc(spark, args.jdbc_url, args.jdbc_schema, options)
    run = run_whole_job(spark, args.input, out, csv_reader(spark, args.input) if args.format == "csv" else None, warehouse)
    run.statuses.show(50, truncate=False)
    for name in run.reports:
        print(f"{name}: {out}/reports/{name}")
    return 1 if run.statuses.where("status <> 'ok'").count() else 0


if __name__ == "__main__":
    sys.exit(main())
