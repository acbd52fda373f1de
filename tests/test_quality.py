"""Contract rules: each kind passes on good rows and counts bad ones."""

from __future__ import annotations

import pytest

from cartwheel.operators.quality import ContractViolation, rule_violations, validate_table
from cartwheel.schemas import Contract, Rule

CONTRACT = Contract(
    "things",
    (("id", "string"), ("n", "bigint"), ("kind", "string")),
    (Rule("id", "not_null"), Rule("id", "unique"), Rule("n", "min", 1), Rule("n", "max", 5),
     Rule("kind", "allowed_values", ("a", "b"))),
    key=("id",),
)


def _counts(df):
    return {(r["column_name"], r["rule"]): r["violations"] for r in rule_violations(df, CONTRACT).collect()}


def test_good_rows_break_no_rule(spark):
    df = spark.createDataFrame([("x", 1, "a"), ("y", 5, "b"), ("z", None, None)], "id string, n bigint, kind string")
    assert set(_counts(df).values()) == {0}
    assert validate_table(df, CONTRACT).count() == 3


def test_each_rule_counts_its_rows(spark):
    rows = [("x", 0, "a"), ("x", 6, "c"), ("x", 3, "a"), (None, 2, "b"), (None, 2, "b"), ("w", 1, "A")]
    counts = _counts(spark.createDataFrame(rows, "id string, n bigint, kind string"))
    assert counts == {
        ("id", "not_null"): 2,
        ("id", "unique"): 3,  # the three rows holding "x"; nulls are not repeats
        ("n", "min"): 1,
        ("n", "max"): 1,
        ("kind", "allowed_values"): 2,  # "c" and "A": the comparison is case-sensitive
    }


def test_one_violation_rejects_the_whole_table(spark):
    df = spark.createDataFrame([("x", 1, "a"), ("y", 9, "a")], "id string, n bigint, kind string")
    with pytest.raises(ContractViolation) as err:
        validate_table(df, CONTRACT)
    assert err.value.broken == [("n", "max", 1)]


def test_bounds_are_inclusive_and_skip_nulls(spark):
    zip_rule = Contract("z", (("zip", "bigint"),), (Rule("zip", "min", 1000),))
    df = spark.createDataFrame([(999,), (1000,), (None,)], "zip bigint")
    got = {r["rule"]: r["violations"] for r in rule_violations(df, zip_rule).collect()}
    assert got == {"min": 1}
