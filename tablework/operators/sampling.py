"""Deterministic samples, splits and folds.

`sample` and `randomSplit` depend on partitioning and row order. These functions hash the row instead, so
results are stable across task retries, file layouts and cluster sizes.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.hashing import deterministic_uniform
from tablework.functions.names import columns
from tablework.plans.sizing import get_shuffle_partitions

_COPIES_PER_RUN = 10_000


def is_sampled(keys: Sequence[str], fraction: float, seed: int) -> Column:
    """Return a predicate that is true with probability `fraction`. Rows with equal `keys` get the same result."""
    return deterministic_uniform(columns(keys), seed) < fraction


def split_by_hash(
    keys: Sequence[str], weights: Mapping[str | int, float], seed: int
) -> Column:
    """Assign each row a split label from `weights`, with probability proportional to the label's weight.

    Rows with equal `keys` get the same label, so duplicates cannot leak between splits.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError(f"every part needs a positive weight, got {dict(weights)}")
    scaled_hash = deterministic_uniform(columns(keys), seed) * sum(weights.values())
    *thresholds, (last_label, _) = zip(weights, accumulate(weights.values()))
    return F.coalesce(
        *[
            F.when(scaled_hash < upper_bound, label)
            for label, upper_bound in thresholds
        ],
        F.lit(last_label),
    )


def with_random_split(
    df: DataFrame, split_col: str, weights: Mapping[str | int, float], seed: int
) -> DataFrame:
    """Add `split_col` using `split_by_hash`, but assign each duplicate of a row independently.

    Split proportions hold even when a row is heavily duplicated. Duplicates are counted and then numbered
    in chunks of bounded size, which are distributed across the cluster.
    """
    counts_df = df.groupBy(columns(df.columns)).agg(F.count("*").alias("_copies"))
    chunks_df = counts_df.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), "_copies", F.lit(_COPIES_PER_RUN)))
    )
    overflow_chunks_df = chunks_df.filter(F.col("_first") > 1).repartition(
        get_shuffle_partitions(df.sparkSession), "_first"
    )
    chunk_end = F.least(F.col("_first") + (_COPIES_PER_RUN - 1), "_copies")
    first_chunks_df = chunks_df.filter(F.col("_first") == 1)
    numbered_df = first_chunks_df.union(overflow_chunks_df).withColumn(
        "_copy", F.explode(F.sequence("_first", chunk_end))
    )
    return numbered_df.select(
        *columns(df.columns),
        split_by_hash([*df.columns, "_copy"], weights, seed).alias(split_col),
    )
