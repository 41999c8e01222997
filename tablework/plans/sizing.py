"""Size estimates for choosing join strategies and partition counts."""

import math

from pyspark.sql import DataFrame, SparkSession


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate from file and cache statistics. Unknown sizes are treated as very large."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(
    spark: SparkSession,
    n_rows: int,
    min_rows: int = 50_000,
    max_rows: int = 2_000_000,
    concurrent_jobs: int = 1,
) -> int:
    """Choose a partition count for an iterative job, whose partitions adaptive execution cannot resize.

    All cores are used once there are `min_rows` per core, and no partition needs to exceed `max_rows`. Concurrent
    jobs divide the cores among them, down to two partitions each.
    """
    total_cores = spark.sparkContext.defaultParallelism
    usable_cores = min(
        total_cores,
        max(2, math.ceil(total_cores / concurrent_jobs)),
        n_rows // min_rows,
    )
    return max(1, usable_cores, math.ceil(n_rows / max_rows))
