"""Reshape DataFrames: select columns by name or type, flatten structs and pivot."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, NumericType

from tablework.functions.names import column, columns


def strip_column_affixes(
    df: DataFrame, *, prefix: str = "", suffix: str = ""
) -> list[Column]:
    """Return the columns whose names match `prefix` and `suffix`, aliased with both removed."""
    return [
        column(name).alias(name[len(prefix) : len(name) - len(suffix)])
        for name in df.columns
        if name.startswith(prefix)
        and name.endswith(suffix)
        and len(name) > len(prefix) + len(suffix)
    ]


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns. All are null where the struct is null.

    With a plain projection, Spark inlines the expression into every downstream filter on one of its fields.
    A generator is evaluated exactly once per row.
    """
    return df.select("*", F.inline_outer(F.array(struct_expr)))


def pivot_counts(
    df: DataFrame, group_by: Sequence[str], pivot_col: str, labels: Mapping[object, str]
) -> DataFrame:
    """Pivot each group's row counts on `pivot_col`. `labels` maps pivot values to output column names.

    Missing counts are 0 rather than null, and groups with none of the pivot values are retained.
    """
    return df.groupBy(columns(group_by)).agg(
        *build_pivot_aggregates(pivot_col, labels, {"{}": (F.count, F.lit(1))})
    )


def build_pivot_aggregates(
    pivot_col: str,
    labels: Mapping[object, str],
    measures: Mapping[str, tuple[Callable[[Column], Column], Column]],
) -> list[Column]:
    """Build one conditional aggregate per measure and `pivot_col` value listed in `labels`.

    `measures` maps a column name template, with {} for the label, to a null-ignoring aggregate function and its input.
    Unlike `pivot`, this needs one shuffle and no scan for distinct values, and can be combined with other aggregates.
    """
    return [
        agg_func(F.when(column(pivot_col).eqNullSafe(value), expr)).alias(
            name_template.format(label)
        )
        for name_template, (agg_func, expr) in measures.items()
        for value, label in labels.items()
    ]


def sum_numeric_columns(df: DataFrame, group_by: Sequence[str] = ()) -> list[Column]:
    """Build `total_<name>` for each numeric column not in `group_by`, summing bigints as decimals to avoid overflow."""
    numeric_fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in group_by
    ]
    widened_types = {
        f.name: "decimal(28,0)" if isinstance(f.dataType, LongType) else f.dataType
        for f in numeric_fields
    }
    return [
        F.sum(column(name).cast(data_type)).alias(f"total_{name}")
        for name, data_type in widened_types.items()
    ]
