"""Repartition DataFrames for partitioned writes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions.names import column
from tablework.plans.sizing import estimate_size_bytes

_WRITERS_PER_PARTITION = 32
_BYTES_PER_WRITER = 64 << 20


def repartition_for_write(
    df: DataFrame, *partition_cols: str | None, size_bytes: int | None = None
) -> DataFrame:
    """Repartition so that each output partition gets a few files instead of one from every task.

    A skewed partition does not bottleneck the write: it has several writer tasks, and adaptive execution
    splits them further as they grow. With no partition columns, nothing is shuffled. Pass `size_bytes` to
    override the optimizer's size estimate with a more accurate one.
    """
    keys = [column(name) for name in partition_cols if name]
    if not keys:
        return df
    salted_df = df.withColumn(
        "_writer", F.spark_partition_id() % _WRITERS_PER_PARTITION
    )
    n_tasks = min(
        _WRITERS_PER_PARTITION, df.sparkSession.sparkContext.defaultParallelism
    )
    if (size_bytes or estimate_size_bytes(df)) > n_tasks * _BYTES_PER_WRITER:
        return salted_df.hint("rebalance", *keys, "_writer").drop("_writer")
    # Adaptive execution would coalesce a smaller input into a few tasks that write the partitions sequentially.
    return salted_df.repartitionById(
        n_tasks, F.pmod(F.hash(*keys), n_tasks) + F.col("_writer")
    ).drop("_writer")
