"""Near-duplicate document detection using SetSketch LSH, verified against the full shingle sets.

1. Deduplicate documents with identical shingle sets into one node, so exact duplicates add no further cost.
2. Bucket nodes that match on a band of registers, and compute a likelihood-based similarity estimate per bucket.
3. Connect nodes whose estimate may reach the threshold into candidate components. No text is shuffled so far.
4. Fetch each candidate component's full sets once and compare them exactly. Only verified edges affect the result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tablework.llm import arrays
from tablework.llm.components import connected_components
from tablework.llm.frames import (
    ROW_KEY,
    broadcast_if_small,
    broadcast_or_salted_join,
    row_key,
    limit_arrow_batch_bytes,
    repartition_if_small,
    utf8,
    with_arrow_columns,
)
from tablework.llm.linking import BlockLimits, find_spanning_edges
from tablework.llm.set_sketch import SetSketch
from tablework.llm.words import compute_shingle_sets
from tablework.workspace import materialize

_CELLS_PER_BATCH = 1 << 21
# The threshold is compared using integer arithmetic, to six decimal places.
_PRECISION = 1_000_000


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    `miss_chance` is the approximate false negative rate of banding or estimation for a pair exactly at the
    threshold; it drops quickly for more similar pairs. `blocks` limits task memory and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_chance: float = 1e-7
    sketch: SetSketch = SetSketch()
    blocks: BlockLimits = BlockLimits()

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "need a threshold above 0 and up to 1, and shingles of at least one word"
            )

    @property
    def _layout(self) -> np.dtype:
        return np.dtype(
            [("registers", "<u2", self.sketch.n_registers), ("size", "<i8")]
        )

    def sketches(self, texts: pa.Array) -> dict:
        shingle_sets = compute_shingle_sets(texts, self.shingle_words)
        packed = np.empty(len(shingle_sets), self._layout)
        packed["registers"], packed["size"] = self.sketch.registers(shingle_sets), list(
            map(len, shingle_sets)
        )
        sketches = arrays.to_binary_array(
            packed.tobytes(), np.arange(len(shingle_sets) + 1) * packed.itemsize
        )
        return {
            "n_shingles": packed["size"],
            "digest": list(map(xxh3_128_digest, shingle_sets)),
            "sketch": sketches,
        }

    def full_sets(self, texts: pa.Array) -> dict:
        return {
            "payload": [
                shingles.tobytes()
                for shingles in compute_shingle_sets(texts, self.shingle_words)
            ]
        }

    def may_be_linked(
        self, left_sketches: Sequence[bytes], right_sketches: Sequence[bytes]
    ) -> np.ndarray:
        """Return a mask of pairs whose estimated similarity is at least the threshold minus the error margin."""
        left, right = (
            np.frombuffer(b"".join(side), self._layout)
            for side in (left_sketches, right_sketches)
        )
        tail_exponent = -math.log(self.miss_chance) / self.sketch.n_registers
        cutoff = (
            self.threshold
            - math.sqrt(2 * tail_exponent * self.threshold * (1 - self.threshold))
            - tail_exponent / 3
        )
        is_candidate = np.zeros((len(left), len(right)), bool)
        batch_size = max(1, _CELLS_PER_BATCH // right["registers"].size)
        for start in range(0, len(left), batch_size):
            batch = left[start : start + batch_size, None]
            n_greater = (batch["registers"] > right["registers"]).sum(
                axis=2, dtype=np.uint16
            )
            n_less = (batch["registers"] < right["registers"]).sum(
                axis=2, dtype=np.uint16
            )
            meets_cutoff = self.sketch.jaccard_reaches(
                cutoff, n_greater, n_less, batch["size"], right["size"]
            )
            is_candidate[start : start + batch_size] = meets_cutoff
        return is_candidate

    def are_linked(self, left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
        """Return a mask of pairs whose exact similarity meets the threshold, using an incidence matrix product."""
        sizes = np.array([len(payload) // 8 for payload in (*left, *right)])
        shingles = np.frombuffer(b"".join([*left, *right]), np.uint64)
        order = np.argsort(shingles)
        set_ids = arrays.segment_ids(arrays.lengths_to_offsets(sizes))[order]
        runs = arrays.run_offsets(shingles[order])
        n_left = arrays.segment_sums(set_ids < len(left), runs)
        n_total = np.diff(runs)
        is_shared = (n_left > 0) & (n_left < n_total)
        set_ids = set_ids[np.repeat(is_shared, n_total)]
        runs = arrays.lengths_to_offsets(n_total[is_shared])

        intersection_sizes = np.zeros((len(left), len(right)), np.int64)
        batch_size = max(1, _CELLS_PER_BATCH // len(sizes))
        for start in range(0, len(runs) - 1, batch_size):
            batch_offsets = runs[start : start + batch_size + 1]
            incidence = np.zeros((len(sizes), len(batch_offsets) - 1), np.float32)
            incidence[
                set_ids[batch_offsets[0] : batch_offsets[-1]],
                arrays.segment_ids(batch_offsets),
            ] = 1
            intersection_sizes += (
                incidence[: len(left)] @ incidence[len(left) :].T
            ).astype(np.int64)
        union_sizes = sizes[: len(left), None] + sizes[len(left) :] - intersection_sizes
        return (
            intersection_sizes * _PRECISION
            >= round(self.threshold * _PRECISION) * union_sizes
        )


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept` per input row.

    A row is kept if its id equals its component id. Null texts and texts without words are never linked.
    Linking uses only the text: duplicate rows get the same result, and sharing an id does not link two rows.
    The component id is null only if all ids in the component are null.
    """
    return _with_duplicate_groups(docs, settings).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` marks as kept, with all their columns. If several rows
    share a group's smallest id (e.g. duplicate rows), only one is retained."""
    group_key = F.coalesce("component", "text_key").alias("group")
    flagged = materialize(
        _with_duplicate_groups(docs, settings).select(*ROW_KEY, "kept", group_key),
        "judged",
    )
    aggregates = F.min("text_key").alias("first"), F.count("*").alias("n_rows")
    ties = materialize(
        flagged.filter("kept")
        .groupBy("id_key", "group")
        .agg(*aggregates)
        .filter("n_rows > 1"),
        "tied",
    )
    flagged = broadcast_or_salted_join(flagged, ties, ["id_key", "group"], "left")
    excluded_keys = materialize(
        flagged.filter("NOT kept OR first IS NOT NULL").select(*ROW_KEY), "exceptions"
    )

    keyed = docs.select(*row_key(), F.struct("*").alias("doc"))
    deduplicated = keyed.join(broadcast_if_small(excluded_keys), ROW_KEY, "left_anti")
    if not ties.isEmpty():
        tiebreak_keys = broadcast_if_small(
            ties.selectExpr("id_key", "first AS text_key")
        )
        deduplicated = deduplicated.union(
            keyed.join(tiebreak_keys, ROW_KEY, "left_semi").dropDuplicates(ROW_KEY)
        )
    return deduplicated.select("doc.*")


def _with_duplicate_groups(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    texts = repartition_if_small(docs).select(
        "doc_id", *row_key(), utf8().alias("text")
    )
    schema = "n_shingles long, digest binary, sketch binary"
    with limit_arrow_batch_bytes(docs.sparkSession):
        rows = materialize(
            with_arrow_columns(texts, settings.sketches, schema, F.col("text")).drop(
                "text"
            ),
            "sketches",
        )

    min_row = F.min(
        F.struct(
            F.isnull("doc_id").alias("unnamed"),
            "doc_id",
            *ROW_KEY,
            "n_shingles",
            "sketch",
        )
    )
    distinct = (
        rows.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(min_row.alias("first"), F.count("*").alias("n_rows"))
    )
    nodes = distinct.select(
        "digest", "n_rows", "first.*", F.monotonically_increasing_id().alias("node")
    )
    nodes = materialize(nodes, "nodes")

    with limit_arrow_batch_bytes(docs.sparkSession):
        candidate_components = connected_components(
            _find_candidate_edges(nodes, settings)
        )
        components = connected_components(
            _find_verified_edges(texts, nodes, candidate_components, settings)
        )
    duplicates = nodes.join(broadcast_if_small(components), "node", "left").filter(
        "n_rows > 1 OR component IS NOT NULL"
    )
    labels = (
        duplicates.filter(F.col("component").isNotNull())
        .groupBy("component")
        .agg(F.min("doc_id").alias("name"))
    )
    labelled = broadcast_or_salted_join(
        duplicates, materialize(labels, "names"), ["component"], "left"
    )
    labelled = labelled.selectExpr(
        "digest",
        "coalesce(component, node) AS component",
        "coalesce(name, doc_id) AS name",
    )

    result = broadcast_or_salted_join(
        rows.drop("sketch"), materialize(labelled, "named"), ["digest"], "left"
    )
    result = result.withColumn("component_id", F.coalesce("name", "doc_id"))
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _find_candidate_edges(nodes: DataFrame, settings: SimilaritySettings) -> DataFrame:
    band_width = settings.sketch.band_width(settings.threshold, settings.miss_chance)
    starts = F.lit(
        [
            2 * band_width * band + 1
            for band in range(settings.sketch.n_registers // band_width)
        ]
    )
    band_hash = F.xxhash64(
        "start", F.substring("sketch", F.col("start"), 2 * band_width)
    )
    bands = nodes.select("node", "sketch", F.explode(starts).alias("start")).select(
        "node", band_hash.alias("group")
    )

    # Similar texts match on many bands, so deduplicate buckets that have the same members.
    fingerprint = F.count("*").alias("n_members"), F.bit_xor(F.xxhash64("node")).alias(
        "members"
    )
    buckets = bands.groupBy("group").agg(*fingerprint).filter("n_members > 1")
    buckets = (
        buckets.groupBy("members", "n_members")
        .agg(F.min("group").alias("group"))
        .drop("members")
    )
    members = materialize(
        broadcast_or_salted_join(bands, materialize(buckets, "buckets"), ["group"]),
        "members",
    )
    members = nodes.selectExpr("node", "sketch AS payload").join(
        broadcast_if_small(members), "node"
    )
    members = members.withColumn(
        "load", F.col("n_members") * settings.blocks.load(F.length("payload"))
    )
    return find_spanning_edges(members, settings.may_be_linked, settings.blocks)


def _find_verified_edges(
    texts: DataFrame,
    nodes: DataFrame,
    components: DataFrame,
    settings: SimilaritySettings,
) -> DataFrame:
    candidates = nodes.select("node", "n_shingles", *ROW_KEY).join(
        broadcast_if_small(components), "node"
    )
    candidates = candidates.withColumnRenamed("component", "group")
    load = F.sum(settings.blocks.load(8 * F.col("n_shingles")))
    sizes = materialize(
        candidates.groupBy("group").agg(
            F.count("*").alias("n_members"), load.alias("load")
        ),
        "sizes",
    )
    members = materialize(
        broadcast_or_salted_join(candidates, sizes, ["group"]), "members"
    )

    candidate_texts = texts.join(broadcast_if_small(members), ROW_KEY).dropDuplicates(
        ["node"]
    )
    shingle_sets = with_arrow_columns(
        candidate_texts, settings.full_sets, "payload binary", F.col("text")
    )
    return find_spanning_edges(shingle_sets, settings.are_linked, settings.blocks)
