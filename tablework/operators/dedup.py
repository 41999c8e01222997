"""Deduplicate rows, keeping one per group.

The retained row is selected by an aggregate, so partial aggregation reduces each group to one row per task
before the shuffle, and the result is deterministic regardless of input order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.names import column, columns


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key, with nulls sorting lowest.

    The remaining columns break ties. Null keys are grouped like any other value.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(columns(keys)).agg(
        F.max(F.struct(columns([*order_by, *other_cols]))).alias("_latest")
    )
    return latest_df.select(*columns(keys), "_latest.*").select(columns(df.columns))


def deduplicate_normalized(
    df: DataFrame, normalized_cols: Mapping[str, Column]
) -> DataFrame:
    """Deduplicate on normalized column values, keeping one unmodified original row per group.

    Columns not in `normalized_cols` are compared as is. Comparisons are null-safe.
    """
    normalized_keys = [
        expr.alias(f"_normal_{i}") for i, expr in enumerate(normalized_cols.values())
    ]
    exact_keys = [column(name) for name in df.columns if name not in normalized_cols]
    deduped_df = df.groupBy(*normalized_keys, *exact_keys).agg(
        F.max(F.struct(columns(normalized_cols))).alias("_original")
    )
    return deduped_df.select(*exact_keys, "_original.*").select(columns(df.columns))
