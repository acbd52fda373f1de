"""Data-quality rules evaluated as Spark aggregates.

All value rules of a table are counted in a single aggregation pass (partial
aggregation on every executor, one tiny merge), and each uniqueness rule is one
``groupBy`` on the key column.  Only the violation counts - one row per rule -
ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.schemas import Contract, Rule

# Cleaning steps keep the raw text of strictly parsed stamp columns under this
# prefix so that a parse rule can count texts that did not parse.
RAW_TEXT_PREFIX = "__raw_"

class ContractViolation(ValueError):
    """A table broke at least one rule of its contract and is rejected whole."""

    def __init__(self, table: str, broken: list[tuple[str, str, int]]):
        self.table = table
        self.broken = broken
        detail = ", ".join(f"{col} {rule}: {n}" for col, rule, n in broken)
        super().__init__(f"{table} rejected: {detail}")


def raw_text_column(column: str) -> str:
    return RAW_TEXT_PREFIX + column


def rule_condition(rule: Rule) -> Column:
    """A boolean column that is true on rows breaking a non-unique rule."""
    c = F.col(rule.column)
    if rule.kind == "not_null":
        return c.isNull()
    if rule.kind == "min":
        return c.isNotNull() & (c < F.lit(rule.value))
    if rule.kind == "max":
        return c.isNotNull() & (c > F.lit(rule.value))
    if rule.kind == "allowed_values":
        return c.isNotNull() & ~c.isin(*rule.value)
    if rule.kind == "parse":
        return F.col(raw_text_column(rule.column)).isNotNull() & c.isNull()
    raise ValueError(f"unknown rule kind {rule.kind}")


def rule_violations(df: DataFrame, contract: Contract, table_name: str | None = None) -> DataFrame:
    """Count rows breaking each rule of ``contract``; one row per rule.

    Nulls never break ``min``, ``max`` or ``allowed_values``.  For ``unique``
    the count is the rows whose non-null value occurs more than once.  NaN is
    treated as a value, so sources must turn NaN into null when they read.

    Every rule is counted in one pass.  With a unique key the rows are first
    grouped by that key - each group carrying its row count and its partial
    rule counts, combined on the executors before the shuffle - and a second,
    tiny aggregate adds the groups up.  Without one, a single global aggregate
    suffices.
    """
    name = table_name or contract.table
    rules = list(contract.rules)
    value_rules = [(i, r) for i, r in enumerate(rules) if r.kind != "unique"]
    unique_rules = [(i, r) for i, r in enumerate(rules) if r.kind == "unique"]
    if len(unique_rules) > 1:
        raise ValueError(f"{name}: at most one unique rule per contract")
    flags = [F.count_if(rule_condition(r)).alias(f"v{i}") for i, r in value_rules]
    if unique_rules:
        i, key = unique_rules[0]
        per_key = df.groupBy(key.column).agg(F.count(F.lit(1)).alias("__n"), *flags)
        repeated = F.when(F.col(key.column).isNotNull() & (F.col("__n") > 1), F.col("__n"))
        counts = per_key.agg(*[F.sum(f"v{j}").alias(f"v{j}") for j, _ in value_rules],
                             F.sum(repeated).alias(f"v{i}"))
    else:
        counts = df.agg(*flags)
    rows = F.array(*[
        F.struct(F.lit(r.column).alias("column_name"), F.lit(r.kind).alias("rule"),
                 F.coalesce(F.col(f"v{i}"), F.lit(0)).cast("bigint").alias("violations"))
        for i, r in enumerate(rules)
    ])
    return counts.select(F.lit(name).alias("table_name"), F.inline(rows))


def broken_rules(df: DataFrame, contract: Contract) -> list[tuple[str, str, int]]:
    """Run the rule counts and return the rules with violations (driver-side, tiny)."""
    rows = rule_violations(df, contract).where(F.col("violations") > 0).collect()
    return [(r["column_name"], r["rule"], int(r["violations"])) for r in rows]


def check_table(df: DataFrame, contract: Contract) -> None:
    """Raise :class:`ContractViolation` when any rule of ``contract`` is broken."""
    broken = broken_rules(df, contract)
    if broken:
        raise ContractViolation(contract.table, broken)


def drop_raw_text(df: DataFrame) -> DataFrame:
    """Drop the raw stamp texts kept for parse rules."""
    return df.drop(*[c for c in df.columns if c.startswith(RAW_TEXT_PREFIX)])


def validate_table(df: DataFrame, contract: Contract) -> DataFrame:
    """Return the table in its contract's columns, or raise :class:`ContractViolation`."""
    check_table(df, contract)
    return conform(df, contract)


def conform(df: DataFrame, contract: Contract) -> DataFrame:
    """Project to the contract's columns, in order, with their declared types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in contract.columns])
