"""Profile column statistics and the distribution of rows across partitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructField,
)

from tablework.functions.names import column
from tablework.functions.numbers import finite
from tablework.sources.local import create_local_dataframe


def _cell(position: int, field: StructField) -> Column:
    """Wrap a value in a struct, using a field that preserves precision: 64-bit integers would collide as doubles."""
    value = column(field.name)
    long_value = double_value = string_value = F.lit(None)
    if isinstance(field.dataType, IntegralType):
        long_value = value
    elif isinstance(field.dataType, (FloatType, DoubleType)):
        double_value = value
    elif isinstance(field.dataType, NumericType):
        double_value = string_value = value
    else:
        string_value = value
    return F.struct(
        F.lit(position).alias("position"),
        long_value.cast("long").alias("whole"),
        double_value.cast("double").alias("real"),
        string_value.cast("string").alias("text"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with row, null and exact distinct counts, and the min, max and mean of finite numbers.

    The input is scanned once. Each task pre-aggregates value counts before the shuffle, and all statistics derive
    from those counts. One `count_distinct` per column would instead replicate each full row once per column.
    """
    cells = F.array(
        [_cell(position, field) for position, field in enumerate(df.schema)]
    )
    counts_df = (
        df.select(F.inline(cells)).groupBy("position", "whole", "real", "text").count()
    )

    frequency = F.col("count")
    numeric_value = F.coalesce(F.col("whole").cast("double"), "real")
    is_null = numeric_value.isNull() & F.col("text").isNull()
    finite_value = finite(numeric_value)
    stats_df = counts_df.groupBy("position").agg(
        F.sum(frequency).alias("n_rows"),
        F.sum(F.when(is_null, frequency)).alias("n_nulls"),
        F.count_if(~is_null).alias("n_distinct"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        (
            F.sum(finite_value * frequency)
            / F.sum(F.when(finite_value.isNotNull(), frequency))
        ).alias("mean_value"),
    )
    names_df = create_local_dataframe(
        df.sparkSession, enumerate(df.columns), "position int, column_name string"
    )
    profile_df = names_df.join(F.broadcast(stats_df), "position", "left").drop(
        "position"
    )
    return profile_df.fillna(0, ["n_rows", "n_nulls", "n_distinct"])


def count_rows_per_partition(df: DataFrame) -> DataFrame:
    """Return `n_rows` for each non-empty `partition_id`, to help diagnose partition skew."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(
        F.count("*").alias("n_rows")
    )
