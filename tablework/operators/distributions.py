"""Quantiles, box plots and histograms. Null, NaN and infinite values are ignored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablework.functions.names import column, columns
from tablework.functions.numbers import floor_div, is_finite, round_down
from tablework.operators.ordering import with_running_total

FIVE_NUMBER_SUMMARY = ("minimum", "q1", "median", "q3", "maximum")


def compute_quantile_grid(
    df: DataFrame, group_by: Sequence[str], value_col: str, n_steps: int
) -> DataFrame:
    """Compute exact quantiles 0/n_steps to n_steps/n_steps. Return the group keys, `n_values`, `step` and `quantile`.

    Quantile p is at position p * (n - 1) of the sorted values, linearly interpolated between adjacent values.
    Spark's `percentile` holds all of a group's values in one task. This instead counts each distinct value,
    assigns positions with a distributed running total, and keeps only the values adjacent to a quantile.
    """
    counts_df = (
        df.filter(is_finite(column(value_col)))
        .groupBy(*columns(group_by), column(value_col).cast("double").alias("_value"))
        .agg(F.count("*").alias("_copies"))
    )
    cumulative_df = with_running_total(
        counts_df, [F.col("_value")], F.col("_copies"), group_by
    )

    # A value contributes to every step whose position is less than 1 away from a position the value occupies.
    start = F.col("preceding")
    end = F.col("preceding") + F.col("_copies")
    last_index = F.col("group_total") - 1
    first_step = F.when(start == 0, 0).otherwise(
        floor_div((start - 1) * n_steps, last_index) + 1
    )
    last_step = F.when(end > last_index, n_steps).otherwise(
        floor_div(end * n_steps - 1, last_index)
    )
    step_range = F.when(first_step <= last_step, F.sequence(first_step, last_step))

    lower, upper = F.min("_value"), F.max("_value")
    upper_weight = F.col("step") * (F.col("n_values") - 1) % n_steps / n_steps
    return (
        cumulative_df.withColumn("step", F.explode(step_range))
        .withColumnRenamed("group_total", "n_values")
        .groupBy(*columns(group_by), "n_values", "step")
        .agg((lower + (upper - lower) * upper_weight).alias("quantile"))
        .withColumn("step", F.col("step").cast("int"))
    )


def compute_box_plot(
    df: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Compute `n_values` and the exact `FIVE_NUMBER_SUMMARY` for each group."""
    summary_cols = [
        F.max(F.when(F.col("step") == step, F.col("quantile"))).alias(name)
        for step, name in enumerate(FIVE_NUMBER_SUMMARY)
    ]
    return (
        compute_quantile_grid(df, group_by, value_col, 4)
        .groupBy(*columns(group_by), "n_values")
        .agg(*summary_cols)
    )


def estimate_box_plot(
    df: DataFrame, group_by: Sequence[str], value_col: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate `compute_box_plot` in a single pass with bounded memory.

    The minimum and maximum are exact. Each quartile is an input value with a rank error of at most n / accuracy.
    """
    value = column(value_col)
    summary_df = (
        df.filter(is_finite(value))
        .groupBy(columns(group_by))
        .agg(
            F.count("*").alias("n_values"),
            F.min(value).alias("minimum"),
            F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy).alias("_quartiles"),
            F.max(value).alias("maximum"),
        )
    )
    quartiles = [
        F.col("_quartiles")[i].alias(name)
        for i, name in enumerate(FIVE_NUMBER_SUMMARY[1:-1])
    ]
    return summary_df.select(
        *columns(group_by), "n_values", "minimum", *quartiles, "maximum"
    )


def compute_histogram(
    df: DataFrame, group_by: Sequence[str], value_col: str, bin_width: int | float
) -> DataFrame:
    """Count `n_values` per group and `bin_start`, a multiple of `bin_width`. Empty bins are omitted."""
    value = column(value_col)
    if isinstance(df.schema[value_col].dataType, IntegralType):
        is_valid = value.isNotNull()
        value = value.cast("long")
    else:
        is_valid = is_finite(value)
    bins = df.filter(is_valid).groupBy(
        *columns(group_by), round_down(value, bin_width).alias("bin_start")
    )
    return bins.agg(F.count("*").alias("n_values"))
