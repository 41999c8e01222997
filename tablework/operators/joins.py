"""Join large fact tables to lookup tables of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.names import column, columns
from tablework.plans.sizing import fits_broadcast, get_shuffle_partitions
from tablework.workspace import materialize

_LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_MAX_SALTED_KEYS = 1000
_SKEW_SAMPLE_FRACTION = 0.01


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    probed: DataFrame | None = None,
) -> DataFrame:
    """Join `fact_df`, whose join keys may be heavily skewed, to a lookup table with few rows per key.

    A lookup within the session's broadcast threshold is broadcast to avoid shuffling the fact table. A larger
    one uses a shuffle join, with hot keys salted to spread them across tasks. In both cases the result has
    the fact columns followed by the lookup's non-key columns.

    Hot keys are detected by sampling `fact_df`, or `probed` if given: a cheaper DataFrame with the same keys, such
    as the fact table before an earlier join. Streams cannot be sampled, so join a large lookup per micro-batch.
    """
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(f"a lookup join is one of {_LOOKUP_JOIN_TYPES}, not {how!r}")
    salt_cols = []
    if fits_broadcast(lookup_df):
        lookup_df = F.broadcast(lookup_df)
    elif not fact_df.isStreaming and not fits_broadcast(fact_df):
        if how in ("left_semi", "left_anti"):
            lookup_df = lookup_df.select(columns(keys)).distinct()
        fact_df, lookup_df = _salt_skewed_keys(
            fact_df, lookup_df, keys, fact_df if probed is None else probed
        )
        salt_cols = ["_salt"]
    key_aliases = {key: f"_key_{i}" for i, key in enumerate([*keys, *salt_cols])}
    conditions = [
        column(a).eqNullSafe(F.col(b)) if nulls_match else column(a) == F.col(b)
        for a, b in key_aliases.items()
    ]
    return fact_df.join(
        lookup_df.withColumnsRenamed(key_aliases), conditions, how
    ).drop(*key_aliases.values(), *salt_cols)


def _salt_skewed_keys(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], probed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a `_salt` to hot keys based on their input partition, and replicate their lookup rows for every salt.

    Sampling only affects partitioning; a hot key that it misses is joined unsalted. Salting by partition also
    spreads out exact duplicates and null keys.
    """
    n_salts = 4 * get_shuffle_partitions(fact_df.sparkSession)
    key_schema = (
        fact_df.select(columns(keys)).union(lookup_df.select(columns(keys))).schema
    )
    key_hash = F.xxhash64(
        *[column(field.name).cast(field.dataType) for field in key_schema]
    )
    counts_df = (
        probed.select(key_hash.alias("key"))
        .sample(_SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    # A key outside the top `n_salts` accounts for less than a quarter of an average task's rows.
    hot_keys = (
        counts_df.filter(F.col("count") > 1)
        .orderBy(F.desc("count"))
        .take(min(n_salts, _MAX_SALTED_KEYS))
    )
    is_hot_key = key_hash.isin([row["key"] for row in hot_keys])

    fact_salt = F.when(is_hot_key, F.spark_partition_id() % n_salts).otherwise(0)
    lookup_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot_key, n_salts - 1).otherwise(0))
    )
    return fact_df.withColumn("_salt", fact_salt), lookup_df.withColumn(
        "_salt", lookup_salt
    )


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Materialize an aggregated lookup table so that the optimizer knows its size.

    The optimizer estimates an aggregate to be about as large as its input, which would prevent a broadcast and
    shuffle the whole fact table. Materialization is skipped if the estimate is already small enough to broadcast.
    """
    return lookup_df if fits_broadcast(lookup_df) else materialize(lookup_df, "lookup")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column, nulls_match: bool = False
) -> DataFrame:
    """Add group-level aggregates to each row. Rows with a null key are dropped unless `nulls_match` is set.

    Aggregates first and joins the result back, because a window would move an entire group into one task.
    """
    return lookup_join(
        df,
        materialize_lookup(df.groupBy(columns(keys)).agg(*agg_exprs)),
        keys,
        nulls_match=nulls_match,
    )
