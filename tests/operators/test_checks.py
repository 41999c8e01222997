import pytest
from pyspark.sql import functions as F

from tablework.operators.checks import (
    CheckFailed,
    SchemaMismatch,
    expect_count,
    expect_schema,
    count_rule_outcomes,
)
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "expected, message",
    [
        ("id int, price double", "column 2: expected price double, found price string"),
        ("price string, id int", "column 1: expected price string, found id int"),
        (
            "id int",
            "expected 1 columns, found 2; column 2: expected nothing, found price string",
        ),
    ],
)
def test_schema_mismatch_error_identifies_column(frame, expected, message):
    df = frame("id int, price string")
    assert expect_schema(df, "id int, price string") is df
    with pytest.raises(SchemaMismatch, match=message):
        expect_schema(df, expected)


def test_count_mismatch_raises():
    expect_count("orders", 3, 3)
    with pytest.raises(CheckFailed, match="orders: expected 1,000, found 3"):
        expect_count("orders", 3, 1000)


def test_counts_pass_fail_and_null_outcomes_per_rule(frame):
    df = frame("n int", [[1], [1], [-1], [None]])
    rules = {"positive": F.col("n") > 0, "given": F.isnotnull("n")}
    assert_same_rows(
        count_rule_outcomes(df, rules), [("positive", 2, 1, 1), ("given", 3, 1, 0)]
    )
    assert_same_rows(
        count_rule_outcomes(df.limit(0), rules),
        [("positive", 0, 0, 0), ("given", 0, 0, 0)],
    )
