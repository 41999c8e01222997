"""Ranking, running totals and top-k queries that avoid moving a large group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.functions.names import column, columns
from tablework.operators.joins import lookup_join
from tablework.plans.sizing import get_shuffle_partitions
from tablework.workspace import checkpointed, materialize


def top_rows(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the first `k` rows by `order_by`, numbered from 1 in `place`. Each task keeps only its local top `k`."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*")
    )


def top_rows_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows of each group by `order_by`, numbered from 1 in `place`.

    Spark limits each group to `k` rows per task before the shuffle, as long as `k` is within
    `spark.sql.optimizer.windowGroupLimitThreshold` (1000 by default).
    """
    row_number = F.row_number().over(
        Window.partitionBy(*columns(group_by)).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def with_running_total(
    df: DataFrame,
    order_by: Sequence[Column],
    weight: Column,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add `preceding`, the sum of `weight` over the group's earlier rows by `order_by`, and `group_total`.

    Rows are range-partitioned into roughly equal partitions that are summed independently. Only groups that
    span a partition boundary need an offset, so there are at most two offset rows per partition, regardless of
    the number of rows and groups. `order_by` must be unique within a group, so aggregate ties first.
    """
    group_key = F.struct(F.lit(0).alias("_all"), *columns(group_by))
    range_partitioned_df = df.repartitionByRange(*columns(group_by), *order_by)
    tagged_df = checkpointed(
        range_partitioned_df.withColumns(
            {"_slice": F.spark_partition_id(), "_weight": weight}
        )
    )
    tagged_df = tagged_df.withColumn("_group", group_key)

    group_window = Window.partitionBy("_group")
    offsets_df = (
        tagged_df.groupBy("_group", "_slice")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            "_group",
            "_slice",
            (
                F.sum("_weight").over(group_window.orderBy("_slice")) - F.col("_weight")
            ).alias("_carry"),
            F.sum("_weight").over(group_window).alias("_total"),
            F.count("*").over(group_window).alias("_slices"),
        )
        .filter(F.col("_slices") > 1)
    )
    partition_window = Window.partitionBy("_group", "_slice")
    running_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Assign one range per task. The window's default hash partitioning would give some tasks several and others none.
    repartitioned_df = tagged_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_slice"
    )
    return repartitioned_df.join(
        F.broadcast(offsets_df), ["_group", "_slice"], "left"
    ).select(
        *columns(df.columns),
        (
            F.coalesce("_carry", F.lit(0))
            + F.sum("_weight").over(running_window)
            - F.col("_weight")
        ).alias("preceding"),
        F.coalesce("_total", F.sum("_weight").over(partition_window)).alias(
            "group_total"
        ),
    )


def with_rank(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Rank rows by `value_col` in descending order. Ties share a rank and leave a gap; nulls get a null rank.

    Only the distinct values are sorted, and their ranks are joined back to the rows.
    """
    counts_df = (
        df.filter(column(value_col).isNotNull())
        .groupBy(column(value_col))
        .agg(F.count("*").alias("_rows"))
    )
    ranks_df = with_running_total(counts_df, [column(value_col).desc()], F.col("_rows"))
    ranks_df = ranks_df.select(
        column(value_col), (F.col("preceding") + 1).alias(rank_col)
    )
    return lookup_join(df, materialize(ranks_df, "ranks"), [value_col], "left").select(
        columns([*df.columns, rank_col])
    )
