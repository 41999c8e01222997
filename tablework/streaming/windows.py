"""Event-time windows over UTC wall-clock times. All but `compute_trailing_sums` support both streaming and batch."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.names import column, columns
from tablework.functions.times import from_instant, to_instant


def aggregate_by_window(
    df: DataFrame,
    time_column: str,
    window_duration: str,
    group_by: Sequence[str],
    *aggregations: Column,
    slide: str | None = None,
    watermark: str | None = None,
) -> DataFrame:
    """Aggregate by group and event-time window, from `window_start` (inclusive) to `window_end` (exclusive).

    Windows are tumbling by default, or sliding if `slide` is set. Rows with a null event time are dropped.
    Without a `watermark`, late rows are always accepted and a stream keeps state for every window. With one,
    a window closes once the latest event time passes its end by that delay: its state is evicted,
    its final row is emitted in append mode, and late rows for it are dropped.
    """
    if watermark:
        df = df.withColumn("_instant", to_instant(column(time_column))).withWatermark(
            "_instant", watermark
        )
    window = F.window(
        "_instant" if watermark else column(time_column), window_duration, slide
    )
    aggregated_df = df.groupBy(window, *columns(group_by)).agg(*aggregations)
    bounds = {f"window_{bound}": F.col("window")[bound] for bound in ("start", "end")}
    return aggregated_df.select(
        *[
            (from_instant(bound) if watermark else bound).alias(name)
            for name, bound in bounds.items()
        ],
        *columns(aggregated_df.columns[1:]),
    )


def compute_trailing_sums(
    totals_df: DataFrame,
    time_column: str,
    value_column: str,
    unit: str,
    lag_ranges: Mapping[str, range],
) -> DataFrame:
    """Compute trailing sums for each period in `totals_df`, treating missing periods as 0.

    `totals_df` has one row per `unit`, such as 'HOUR'. `lag_ranges` maps each output column to the lags to sum:
    `range(24)` is the 24 hours ending with the row's own hour and `range(24, 48)` the 24 hours before that. Each
    total is exploded to the periods it contributes to, so no task has to hold the whole series.
    """
    max_lag = max(lag_range.stop for lag_range in lag_ranges.values()) - 1
    exploded_df = totals_df.select(
        column(time_column),
        column(value_column),
        F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("_back"),
    )
    lag = F.col("_back")
    sums = [
        F.sum(
            F.when(
                lag.between(lag_range.start, lag_range.stop - 1), column(value_column)
            ).otherwise(0)
        ).alias(name)
        for name, lag_range in lag_ranges.items()
    ]
    grouped_by_period = exploded_df.groupBy(
        F.timestamp_add(unit, lag, column(time_column)).alias(time_column)
    )
    return (
        grouped_by_period.agg(*sums, F.min(lag).alias("_back"))
        .filter(lag == 0)
        .drop("_back")
    )
