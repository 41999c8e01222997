"""Interleave sources at target weights using proportionate-fair scheduling (Baruah et al., 1996).

Each source's documents are put in a seeded random order and split into equal-sized blocks. Block `j` of a source
with weight `w` is released at slot `floor(j / w)` and is due before slot `ceil((j + 1) / w)`. Each slot is assigned
to the released block with the earliest deadline. This meets all deadlines, so after any `t` slots a source's block
count differs from `w * t` by less than one.

Sources and blocks stay in DataFrames regardless of their number, and the schedule needs only a few narrow rows per
block. Everything runs in Spark SQL, with no Python on the executors.
"""

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tablework.functions.names import as_schema, column
from tablework.llm.deadlines import earliest_deadline_first
from tablework.operators.joins import lookup_join
from tablework.operators.ordering import with_running_total
from tablework.plans.sizing import get_shuffle_partitions
from tablework.workspace import materialize

_BUCKETS_PER_TASK = 16
_BLOCKS_PER_ARRAY = 1024
# Number of significant decimal digits that a double is guaranteed to preserve.
_DIGITS = 15


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and scheduling granularity for a data mixture.

    `weights` gives each source's relative target weight. Sources that are omitted or set to 0 get no slots, and
    sources with no documents are ignored. Without `weights`, a source's weight is its size raised to `exponent`.

    The mixture ends once exhausted sources account for more than `shortfall` of the total weight: 0 stops at the
    first exhausted source, and 1 includes every document.
    """

    weights: Mapping[str | None, float] | None = None
    exponent: float = 0.5
    block_size: int = 8192
    shortfall: float = 0.25
    seed: int = 0

    def __post_init__(self):
        if not all(0 <= weight < math.inf for weight in (self.weights or {}).values()):
            raise ValueError(
                f"weights must be finite and not negative, got {dict(self.weights)}"
            )
        if self.block_size < 1:
            raise ValueError("blocks must not be empty")


def with_schedule(
    docs: DataFrame, config: MixtureConfig = MixtureConfig(), size: Column | None = None
) -> DataFrame:
    """Add scheduling columns to each document. Sorting by `slot` and then `offset` gives the mixture order.

    `size` is the document size, in characters by default; null values and values below 1 count as 1. `offset` is
    the cumulative size of the source's earlier documents. `block` is the block in which the document starts, with
    its `release`, `deadline` and `slot`. A long document also consumes the slots of any further blocks it spans.
    `weight` is the source's share of the slots. `on_target` is true until a source is exhausted; after that, the
    source's slots stay empty so the others keep their ratios. `selected` is true until the mixture ends.

    Every row is returned exactly once. A null source is treated as a separate source, and duplicate rows get
    consecutive positions. Rows from a source with no weight get nulls and are not selected.
    """
    keyed_df = docs.select(
        *_alias_by_position(docs),
        _source_key(),
        F.greatest(
            (F.length("text") if size is None else size).cast("long"), F.lit(1)
        ).alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "doc_id", "text"), 1).alias(
            "draw"
        ),
    )
    streams_df = _compute_stream_stats(keyed_df, config)
    total_share = _total_share(streams_df)
    schedule_df = materialize(_build_schedule(streams_df, total_share), "timetable")
    first_exhausted_slot, end_slot = _find_exhaustion_slots(
        schedule_df, math.floor(Fraction(str(min(config.shortfall, 1))) * total_share)
    )

    blocks_df = _with_offsets(keyed_df, streams_df).withColumn(
        "block", F.expr(f"offset DIV {config.block_size}")
    )
    scheduled_docs_df = lookup_join(
        blocks_df,
        schedule_df.select("stream", "block", "slot"),
        ["stream", "block"],
        "left",
    )
    schedule_cols = {
        "weight": F.col("share").cast("double") / float(total_share),
        "offset": F.col("offset"),
        "block": F.col("block"),
        **_scheduling_window(total_share),
        "slot": F.col("slot"),
        "on_target": (F.col("slot") < F.lit(first_exhausted_slot)).eqNullSafe(True),
        "selected": (
            F.col("slot").isNotNull()
            if end_slot is None
            else (F.col("slot") < end_slot).eqNullSafe(True)
        ),
    }
    passthrough_cols = [
        F.col(f"_{i}").alias(name)
        for i, name in enumerate(docs.columns)
        if name.lower() not in schedule_cols
    ]
    return scheduled_docs_df.select(
        *passthrough_cols, *(value.alias(name) for name, value in schedule_cols.items())
    )


def mix_documents(
    docs: DataFrame, config: MixtureConfig = MixtureConfig(), size: Column | None = None
) -> DataFrame:
    """Return the selected documents in mixture order, with their original columns."""
    size_col = F.length("text") if size is None else size
    input_df = docs.select(
        *_alias_by_position(docs), "doc_id", "text", "source", size_col.alias("size")
    )
    ordered_df = (
        with_schedule(input_df, config, F.col("size"))
        .filter("selected")
        .orderBy("slot", "offset")
    )
    return ordered_df.select(ordered_df.columns[: len(docs.columns)]).toDF(
        *docs.columns
    )


def _alias_by_position(docs: DataFrame) -> list[Column]:
    """Alias columns by position to avoid name collisions with the scheduling columns."""
    return [column(name).alias(f"_{i}") for i, name in enumerate(docs.columns)]


def _source_key() -> Column:
    """Encode `source` as a non-null join key."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("stream")


def _literal_dataframe(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Build a DataFrame from a few config rows embedded as a literal in the query plan."""
    struct_type = as_schema(schema)
    records_json = F.lit(
        json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(records_json, ArrayType(struct_type)))
    )


def _compute_stream_stats(df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return `stream`, `size`, `n_blocks`, `n_buckets` and `share` (null if it has no weight) for each source.

    Shares are the target weights scaled by a power of ten so that the largest has 15 digits. Using integers keeps
    sums and divisions exact regardless of task completion order.
    """
    spark, sizes_df = df.sparkSession, df.groupBy("stream").agg(
        F.sum("size").alias("size")
    )
    if config.weights is None:
        sizes_df = sizes_df.withColumn("target", F.pow("size", config.exponent))
    else:
        weights = [
            (source, float(weight))
            for source, weight in config.weights.items()
            if weight
        ]
        weights_df = _literal_dataframe(
            spark, weights, "source string, target double"
        ).select(_source_key(), "target")
        sizes_df = sizes_df.join(F.broadcast(weights_df), "stream", "left")
    sizes_df = materialize(sizes_df, "sources")
    total_size, max_target = (
        value or 1 for value in sizes_df.agg(F.sum("size"), F.max("target")).first()
    )
    share = (
        F.col("target") * 10.0 ** (_DIGITS - 1 - math.floor(math.log10(max_target)))
    ).cast("decimal(38, 0)")
    return sizes_df.select(
        "stream",
        "size",
        F.expr(f"(size - 1) DIV {config.block_size} + 1").alias("n_blocks"),
        F.ceil(
            _BUCKETS_PER_TASK
            * get_shuffle_partitions(spark)
            * (F.col("size") / total_size)
        ).alias("n_buckets"),
        F.when(share.isNotNull(), F.greatest(share, F.lit(1))).alias("share"),
    )


def _total_share(streams_df: DataFrame) -> int:
    max_ratio_col = F.max((F.col("n_blocks") + 1) / F.col("share").cast("double"))
    total_share, max_blocks_per_share = streams_df.agg(
        F.sum("share"), max_ratio_col
    ).first()
    if total_share and int(total_share) * max_blocks_per_share > 2**62:
        raise ValueError(
            "the weights are so far apart that the slots cannot be numbered in 64 bits"
        )
    return int(total_share or 1)


def _scheduling_window(total_share: int) -> dict[str, Column]:
    """Return `release` and `deadline` expressions for a `block`, given its stream's `share` of `total_share`."""
    return {
        "release": F.expr(f"block * {total_share}BD DIV share"),
        "deadline": F.expr(f"((block + 1) * {total_share}BD + share - 1) DIV share"),
    }


def _build_schedule(streams_df: DataFrame, total_share: int) -> DataFrame:
    """Assign a `slot` to each `block` of each `stream`, breaking ties in favour of the larger stream.

    A sentinel block after a stream's last block marks the slot at which it is exhausted, with its share in `lacking`.
    """
    # Explode in two steps to keep the arrays small and distribute a large stream's blocks across tasks.
    chunk_starts = F.explode(
        F.sequence(F.lit(0), "n_blocks", F.lit(_BLOCKS_PER_ARRAY))
    ).alias("first")
    block_ids = F.explode(
        F.sequence("first", F.least(F.col("first") + _BLOCKS_PER_ARRAY - 1, "n_blocks"))
    )
    chunks_df = streams_df.filter("share IS NOT NULL").select("*", chunk_starts)
    chunks_df = chunks_df.repartition(
        get_shuffle_partitions(streams_df.sparkSession), "stream", "first"
    )
    exhausted_share = F.when(F.col("block") == F.col("n_blocks"), F.col("share"))
    blocks_df = chunks_df.withColumn("block", block_ids).withColumns(
        {**_scheduling_window(total_share), "lacking": exhausted_share}
    )
    blocks_df = blocks_df.select(
        "stream", "size", "block", "release", "deadline", "lacking"
    )
    schedule_df = earliest_deadline_first(blocks_df, [F.desc("size"), F.col("stream")])
    return schedule_df.select("stream", "block", "slot", "lacking")


def _with_offsets(df: DataFrame, streams_df: DataFrame) -> DataFrame:
    """Add the stream's `share` and the cumulative `offset` within the stream, which is null when `share` is null.

    To avoid skew, the random sort key `draw` is split into range buckets that are summed independently. Larger
    streams get more buckets, so a source with most of the rows is spread across most of the tasks. There are at
    most 16 buckets per shuffle partition, plus one per stream.
    """
    bucketed_df = lookup_join(
        df, streams_df.select("stream", "share", "n_buckets"), ["stream"], "left"
    )
    bucketed_df = bucketed_df.withColumn(
        "bucket", F.floor(F.col("draw") / 2.0**63 * F.col("n_buckets"))
    )

    bucket_sizes_df = (
        bucketed_df.filter("share IS NOT NULL")
        .groupBy("stream", "bucket")
        .agg(F.sum("size").alias("size"))
    )
    bucket_offset = F.sum("size").over(
        Window.partitionBy("stream").orderBy("bucket")
    ) - F.col("size")
    bucket_offsets_df = materialize(
        bucket_sizes_df.select("stream", "bucket", bucket_offset.alias("start")),
        "buckets",
    )
    bucket_window = (
        Window.partitionBy("stream", "bucket")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined_df = lookup_join(
        bucketed_df, bucket_offsets_df, ["stream", "bucket"], "left"
    )
    return joined_df.withColumn(
        "offset", F.col("start") + F.sum("size").over(bucket_window) - F.col("size")
    )


def _find_exhaustion_slots(
    schedule_df: DataFrame, max_shortfall: int
) -> tuple[int | None, int | None]:
    """Return the first slot where any stream is exhausted and the first where the exhausted share exceeds the limit."""
    exhausted_df = schedule_df.filter("lacking IS NOT NULL").select("slot", "lacking")
    cumulative_df = with_running_total(exhausted_df, [F.col("slot")], F.col("lacking"))
    exceeds_limit = F.col("preceding") + F.col("lacking") > F.lit(
        Decimal(max_shortfall)
    )
    return cumulative_df.agg(
        F.min("slot"), F.min(F.when(exceeds_limit, F.col("slot")))
    ).first()
