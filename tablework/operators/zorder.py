"""Z-order sort keys that cluster rows with similar values across multiple columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.names import column, columns
from tablework.functions.numbers import interleave_bits
from tablework.operators.ordering import with_running_total
from tablework.plans.parallel import run_concurrently
from tablework.workspace import checkpointed

Z_VALUE = "z_value"

_BITS = 8
_BUCKETS = 1 << _BITS


def bucket_column_name(name: str) -> str:
    """Return the name of the bucket column that `ZOrder.with_keys` adds for column `name`."""
    return f"{name}_bucket"


@dataclass(frozen=True)
class ZOrder:
    """Boundaries that divide each column into 256 buckets with roughly equal row counts.

    Buckets are based on rank rather than magnitude, so strings, timestamps and skewed numbers carry equal weight.
    """

    cuts: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, df: DataFrame, col_names: Sequence[str]) -> "ZOrder":
        """Compute exact bucket boundaries from full value counts, so that they depend only on the data."""
        return cls(
            dict(
                zip(
                    col_names,
                    run_concurrently(
                        df.sparkSession,
                        lambda name: _compute_bucket_boundaries(df, name),
                        col_names,
                    ),
                )
            )
        )

    def with_keys(self, df: DataFrame) -> DataFrame:
        """Add a bucket ID for each Z-order column and `Z_VALUE`, which interleaves the bits of those IDs."""
        bucket_cols = [bucket_column_name(name) for name in self.cuts]
        bucketed_df = df.withColumns(
            {bucket_col: F.lit(0) for bucket_col in bucket_cols}
        )
        bucketed_df = bucketed_df.withColumns(
            {
                f"_cuts_{name}": boundaries_df.scalar()
                for name, boundaries_df in self.cuts.items()
            }
        )
        # Binary search for the number of boundaries below the value, resolving one bit per projection.
        for bit in reversed(range(_BITS)):
            bucketed_df = bucketed_df.withColumns(
                {
                    bucket_column_name(name): _binary_search_step(name, 1 << bit)
                    for name in self.cuts
                }
            )
        z_value = interleave_bits(
            [column(bucket_col) for bucket_col in bucket_cols], _BITS
        ).alias(Z_VALUE)
        return bucketed_df.select(*columns([*df.columns, *bucket_cols]), z_value)


def _compute_bucket_boundaries(df: DataFrame, name: str) -> DataFrame:
    """Return a single row with an array of 255 inclusive upper bounds, one for each bucket except the last."""
    counts_df = df.groupBy(column(name).alias("value")).count()
    cumulative_df = with_running_total(counts_df, [F.col("value")], F.col("count"))
    start_bucket, end_bucket = (
        F.expr(f"({rank}) * {_BUCKETS} DIV group_total")
        for rank in ("preceding", "preceding + count")
    )
    boundaries_df = cumulative_df.filter(start_bucket < end_bucket).select(
        F.explode(F.sequence(start_bucket + 1, end_bucket)).alias("bucket"), "value"
    )
    sorted_boundaries = F.sort_array(F.collect_list(F.struct("bucket", "value")))[
        "value"
    ]
    return checkpointed(
        boundaries_df.filter(F.col("bucket") < _BUCKETS).agg(
            sorted_boundaries.alias("cuts")
        )
    )


def _binary_search_step(name: str, step: int) -> Column:
    value = column(name)
    bucket = column(bucket_column_name(name))
    boundary = F.get(column(f"_cuts_{name}"), bucket + (step - 1))
    return bucket + F.when(
        F.coalesce(boundary < value, value.isNotNull()), step
    ).otherwise(0)
