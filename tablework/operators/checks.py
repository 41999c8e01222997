"""Data quality checks: fail-fast schema and count validation, and row counts per rule outcome."""

from collections.abc import Mapping
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablework.functions.names import as_schema


class SchemaMismatch(ValueError):
    """Raised when a DataFrame does not have the schema that a job or table expects."""


class CheckFailed(RuntimeError):
    """Raised when a job's output is inconsistent with its input."""


def _describe_field(field: StructField | None) -> str:
    return f"{field.name} {field.dataType.simpleString()}" if field else "nothing"


def expect_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Validate column names, types and order, and return `df`. Raises `SchemaMismatch` listing every mismatch.

    Reads no data, so it also works on streaming DataFrames.
    """
    expected_schema = as_schema(schema)
    mismatches = [
        f"column {position}: expected {_describe_field(expected_field)}, found {_describe_field(actual_field)}"
        for position, (expected_field, actual_field) in enumerate(
            zip_longest(expected_schema, df.schema), start=1
        )
        if _describe_field(expected_field) != _describe_field(actual_field)
    ]
    if len(expected_schema) != len(df.schema):
        mismatches.insert(
            0, f"expected {len(expected_schema)} columns, found {len(df.schema)}"
        )
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))
    return df


def expect_count(description: str, actual: int, expected: int) -> None:
    """Raise `CheckFailed` if the actual count differs from the expected count."""
    if actual != expected:
        raise CheckFailed(f"{description}: expected {expected:,}, found {actual:,}")


def count_rule_outcomes(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return the `n_true`, `n_false` and `n_unknown` (null) row counts for each `check_name`, computed in one pass."""
    outcomes_df = df.select(
        [rule.alias(f"rule_{i}") for i, rule in enumerate(rules.values())]
    )
    counts = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.count_if(outcome).alias("n_true"),
            F.count_if(~outcome).alias("n_false"),
            F.count_if(outcome.isNull()).alias("n_unknown"),
        )
        for name, outcome in zip(rules, map(F.col, outcomes_df.columns))
    ]
    return outcomes_df.agg(F.array(counts).alias("counts")).select(F.inline("counts"))
