"""Cleaning that sets bad rows aside instead of rejecting their table.

Each row of a cleaned table is judged by its contract's rules.  Rows that break none form the
clean table; the others are written whole, with the rules they break, for someone to look at.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.quality import RAW_TEXT_PREFIX, conform, drop_raw_text, raw_text_column, rule_condition
from cartwheel.plans.cleaning import CleanTables, enrich_order_items
from cartwheel.plans.warehouse import raise_first
from cartwheel.schemas import CONTRACTS, INDEPENDENT_TABLES, Contract, Rule
from cartwheel.session import run_parallel
from cartwheel.sources.stages import staged

BROKEN = "broken_rules"


def _breaks(rule: Rule, columns: list[str]) -> Column:
    if rule.kind == "unique":
        return F.col("__repeated").isNotNull()
    if rule.kind == "not_null" and raw_text_column(rule.column) in columns:
        return F.col(raw_text_column(rule.column)).isNull()  # an unreadable text is there: it breaks the parse rule alone
    return rule_condition(rule)


def judge_rows(cleaned: DataFrame, contract: Contract) -> DataFrame:
    """``cleaned`` with ``broken_rules``: ``column:rule`` of each rule that the row breaks, in order.

    Every row that shares a repeated value of a unique column breaks ``unique``.  Only the
    repeated values are joined back, so the rows themselves are not moved to be counted.
    """
    columns = cleaned.columns
    for rule in contract.rules:
        if rule.kind == "unique":
            repeated = (cleaned.where(F.col(rule.column).isNotNull()).groupBy(F.col(rule.column).alias("__repeated"))
                        .agg(F.count(F.lit(1)).alias("__rows")).where("__rows > 1").select("__repeated"))
            cleaned = cleaned.join(repeated, cleaned[rule.column] == repeated["__repeated"], "left")
    broken = F.array(*[F.when(_breaks(rule, columns), F.lit(f"{rule.column}:{rule.kind}")) for rule in contract.rules])
    return cleaned.withColumn(BROKEN, F.array_sort(F.array_compact(broken))).select(*columns, BROKEN)


def quarantine_bad_rows(clean: CleanTables, out_dir: str) -> DataFrame:
    """Clean all nine tables, and write good rows under ``clean`` and bad ones under ``quarantine`` in ``out_dir``.

    Tables are judged separately, so a good row that refers to a bad one stays.  Order lines
    take their added columns from the good orders and payments.  The texts of unreadable
    stamps stand beside the other columns of a bad row, in columns that end in ``_text``.
    Returns ``table_name, first_value, broken_rules`` of every bad row.
    """
    spark = clean.spark
    tables = (*INDEPENDENT_TABLES, "order_items")
    judged = run_parallel({t: (lambda t=t: staged(judge_rows(staged(clean.staged(t), t), CONTRACTS[t]), f"judged-{t}")) for t in tables})
    raise_first(judged)
    good = {t: drop_raw_text(rows.where(F.size(BROKEN) == 0).drop(BROKEN)) for t, rows in judged.items()}
    good["order_items"] = enrich_order_items(good["order_items"], good["orders"], good["order_payments"])

    def write(table: str) -> DataFrame:
        conform(good[table], CONTRACTS[table]).write.mode("overwrite").parquet(f"{out_dir}/clean/{table}")
        bad = judged[table].where(F.size(BROKEN) > 0)
        texts = {c: f"{c.removeprefix(RAW_TEXT_PREFIX)}_text" for c in bad.columns if c.startswith(RAW_TEXT_PREFIX)}
        bad = bad.withColumnsRenamed(texts)
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/{table}")
        first = F.col(CONTRACTS[table].columns[0][0]).cast("string")
        return spark.read.schema(bad.schema).parquet(f"{out_dir}/quarantine/{table}").select(
            F.lit(table).alias("table_name"), first.alias("first_value"), BROKEN)

    written = run_parallel({t: (lambda t=t: write(t)) for t in tables})
    raise_first(written)
    return reduce(DataFrame.union, written.values())
