"""Link similar members within groups without materialising all pairs or sending a large group to a single task.

Each group is hash-partitioned into bounded blocks, and each task returns only a spanning forest of its members.
For a large group, a few pivots are replicated to every block. Members connected to the same pivot are already in
one component, so a group of near-duplicates needs a single pass. Only the unmatched members are then compared with
all other members, one block pair at a time.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.llm import arrays
from tablework.llm.components import min_component_labels
from tablework.operators.joins import lookup_join
from tablework.workspace import materialize

# Takes two sequences of payloads and returns a matrix marking which pairs are similar.
SimilarityFunction = Callable[[Sequence[bytes], Sequence[bytes]], np.ndarray]

_NUM_PIVOTS = 12


@dataclass(frozen=True)
class BlockLimits:
    """Approximate block size limits: `n_rows` members or `n_bytes` of payload, whichever is reached first."""

    n_rows: int = 512
    n_bytes: int = 8 << 20

    def load(self, payload_bytes: Column) -> Column:
        """Return the number of bytes a member counts towards the block limit."""
        return F.greatest(
            payload_bytes.cast("long"), F.lit(self.n_bytes // self.n_rows)
        )

    def needed(self, load: Column) -> Column:
        return F.ceil(load / self.n_bytes)


def find_spanning_edges(
    members: DataFrame, similar: SimilarityFunction, limits: BlockLimits
) -> DataFrame:
    """Return edges (`a`, `b`) that give the same connected components as all similar pairs within the groups.

    `members` must contain `group`, `node` and `payload`, plus the group's `n_members` and total `load`.
    """
    member_hash = F.xxhash64("group", "node")
    n_blocks = limits.needed(F.col("load"))
    is_pivot = (n_blocks > 1) & (
        F.pmod(F.xxhash64(member_hash), "n_members") < _NUM_PIVOTS
    )
    block_ids = F.when(is_pivot, F.sequence(F.lit(0), n_blocks - 1)).otherwise(
        F.array(F.pmod(member_hash, n_blocks))
    )
    flags = (n_blocks > 1).alias("is_split"), is_pivot.alias("is_scout")
    assigned_df = members.select(
        "group", "node", "payload", *flags, F.explode(block_ids).alias("block")
    )
    schema = "group long, node long, root long, scout long, payload binary"
    forests_df = _map_group_batches(
        assigned_df, ["group", "block"], partial(_link_blocks, similar), schema
    )
    forests_df = materialize(forests_df, "forests")
    edges_df = forests_df.filter("node != root").selectExpr("node AS a", "root AS b")

    split_df = forests_df.filter(F.col("payload").isNotNull())
    plans_df = materialize(_plan_unmatched_blocks(split_df, limits), "stragglers")
    if plans_df.isEmpty():
        return edges_df
    block_pairs_df = _assign_block_pairs(lookup_join(split_df, plans_df, ["group"]))
    extra_edges_df = _map_group_batches(
        block_pairs_df,
        ["group", "low", "high"],
        partial(_link_block_pairs, similar),
        "a long, b long",
    )
    return edges_df.union(extra_edges_df)


def _map_group_batches(
    rows: DataFrame, keys: list[str], link_fn: Callable, schema: str
) -> DataFrame:
    """Apply `link_fn` to batches of complete groups and their offsets, since most groups have only a few rows."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_group(batches, keys):
            yield link_fn(batch, arrays.group_offsets(batch, keys))

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, "node")
        .mapInArrow(process_partition, schema)
    )


def _link_blocks(
    similar: SimilarityFunction, rows: pa.RecordBatch, offsets: np.ndarray
) -> pa.RecordBatch:
    """Find each member's `root` within its block and smallest connected pivot (`scout`).

    Payloads are retained only for groups split across multiple blocks.
    """
    node, payload, is_split, is_pivot = (
        np.asarray(rows[n]) for n in ("node", "payload", "is_split", "is_scout")
    )
    roots = np.empty(len(rows), np.int64)
    for start, stop in zip(offsets, offsets[1:]):
        block = payload[start:stop]
        roots[start:stop] = start + min_component_labels(
            stop - start, *similar(block, block).nonzero()
        )
    pivot_indices = np.full(len(rows), len(rows))
    np.minimum.at(pivot_indices, roots[is_pivot], np.flatnonzero(is_pivot))
    pivot = pa.array(
        node.take(pivot_indices[roots], mode="clip"),
        mask=pivot_indices[roots] == len(rows),
    )
    split_payloads = pa.array(payload, pa.binary(), mask=~is_split)
    forests = {
        "group": rows["group"],
        "node": node,
        "root": node[roots],
        "scout": pivot,
        "payload": split_payloads,
    }
    return pa.record_batch(forests).filter(is_split | (node != node[roots]))


def _plan_unmatched_blocks(split: DataFrame, limits: BlockLimits) -> DataFrame:
    """Return the `main` pivot and required block counts for each group with unmatched members.

    The main pivot has the largest connected load. Its members need `n_settled` blocks and the rest need `n_open`.
    """
    pivot_loads_df = split.groupBy("group", "scout").agg(
        F.sum(limits.load(F.length("payload"))).alias("load")
    )
    main_pivot = F.max(F.when(F.col("scout").isNotNull(), F.struct("load", "scout")))
    groups_df = pivot_loads_df.groupBy("group").agg(
        main_pivot.alias("main"), F.sum("load").alias("total")
    )
    matched_load = F.coalesce("main.load", F.lit(0))
    block_counts = limits.needed(F.col("total") - matched_load).alias(
        "n_open"
    ), limits.needed(matched_load).alias("n_settled")
    return groups_df.select(
        "group", F.col("main.scout").alias("main"), *block_counts
    ).filter("n_open > 0")


def _assign_block_pairs(members_df: DataFrame) -> DataFrame:
    """Replicate members to each of their block pairs (`low`, `high`) that includes an unmatched block."""
    node_hash = F.xxhash64("node")
    is_matched = F.col("scout") == F.col("main")
    block_id = F.when(
        is_matched, F.col("n_open") + F.pmod(node_hash, "n_settled")
    ).otherwise(F.pmod(node_hash, "n_open"))
    n_pairs = F.col("n_open") + F.when(is_matched, 0).otherwise(F.col("n_settled"))
    replicated_df = members_df.withColumn("block", block_id).withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_pairs - 1))
    )
    block_pair = F.least("block", "other").alias("low"), F.greatest(
        "block", "other"
    ).alias("high")
    return replicated_df.select(
        "group", *block_pair, "block", "node", "root", "payload"
    )


def _link_block_pairs(
    similar: SimilarityFunction, rows: pa.RecordBatch, offsets: np.ndarray
) -> pa.RecordBatch:
    low, high, block, root, payload = (
        np.asarray(rows[n]) for n in ("low", "high", "block", "root", "payload")
    )
    unique_roots, root_indices = np.unique(root, return_inverse=True)
    labels = np.arange(len(unique_roots))
    for start, stop in zip(offsets, offsets[1:]):
        left, right = (
            start + np.flatnonzero(block[start:stop] == side[start])
            for side in (low, high)
        )
        if len(left) and len(right) and np.ptp(labels[root_indices[start:stop]]):
            i, j = similar(payload[left], payload[right]).nonzero()
            labels = min_component_labels(
                len(unique_roots),
                labels[root_indices[left[i]]],
                labels[root_indices[right[j]]],
            )[labels]
    return pa.record_batch({"a": unique_roots, "b": unique_roots[labels]}).filter(
        unique_roots != unique_roots[labels]
    )
