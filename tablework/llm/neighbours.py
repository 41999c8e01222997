"""Approximate maximum inner product search using a k-means tree with calibrated recall.

The tree is fitted on a sample, and every row is assigned to a leaf. Queries traverse the tree in best-bin-first
order. The number of leaves to probe is increased until a query sample reaches the target recall. Leaves are
packed into blocks of bounded size, and each query is routed only to the blocks that contain its leaves.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions.hashing import deterministic_uniform
from tablework.llm import arrays
from tablework.llm.frames import broadcast_or_salted_join, with_arrow_columns
from tablework.llm.kmeans_tree import KMeansTree
from tablework.operators.ordering import top_rows_per_group
from tablework.plans.sizing import get_shuffle_partitions
from tablework.workspace import materialize

_COLUMNS = ["query_id", "vec_id", "score"]
_MATCHES = "query_id long, vec_id long, score double"
_SCORES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class TreeSettings:
    """Settings for fitting the tree on up to `sample_rows` vectors, down to leaves of `leaf_rows` sampled vectors.

    Each task compares up to roughly `block_rows` rows with `block_queries` queries; neither affects the result.
    """

    sample_rows: int = 32768
    branching: int = 16
    leaf_rows: int = 48
    block_rows: int = 16384
    block_queries: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """`rows` holds each valid `vec_id` with its `embedding` and `leaf`; `sizes` holds row counts per tree node."""

    tree: KMeansTree
    rows: DataFrame
    sizes: np.ndarray
    settings: TreeSettings


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe and the recall measured at that setting."""

    n_leaves: int
    recall: float


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the `vec_id` and `embedding` of rows that are valid as search candidates or queries.

    Drops null ids and vectors that are null, empty, all zero or have a null or non-finite component. Duplicate
    ids keep the lexicographically smallest vector. Vectors of different lengths are treated as zero-padded.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    rows = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def build_index(
    vectors: DataFrame, settings: TreeSettings = TreeSettings()
) -> VectorIndex:
    """Fit the tree on a sample of the rows from `filter_valid_vectors` and assign every valid row to a leaf."""
    rows = materialize(filter_valid_vectors(vectors), "vectors")
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 1
    sample = _to_matrix(
        _sample_rows(rows, settings.sample_rows, settings.seed)["embedding"], width
    )
    sample = sample if len(sample) else np.zeros((1, width))
    tree = KMeansTree.fit(sample, settings.branching, settings.leaf_rows, settings.seed)

    def assign_leaves(embeddings: pa.Array) -> dict:
        return {"leaf": tree.leaves_of(_to_matrix(embeddings, width))}

    indexed = materialize(
        with_arrow_columns(rows, assign_leaves, "leaf int", F.col("embedding")), "index"
    )
    sizes = np.zeros(len(tree.centres), np.int64)
    counts = indexed.groupBy("leaf").count().toArrow()
    sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
    return VectorIndex(tree, indexed, sizes, settings)


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    n_samples: int = 256,
) -> Calibration:
    """Increase the number of leaves probed until a sample of up to `n_samples` queries reaches `recall` against a
    brute-force scan, with a margin of two standard errors."""
    width = index.tree.centres.shape[1]
    sample = _sample_rows(
        filter_valid_vectors(queries), n_samples, index.settings.seed + 1
    )
    ids = sample["vec_id"].to_numpy()
    vectors = _to_matrix(sample["embedding"], width)

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = _Candidates(batch, width, k)
            query, row, score = rows.best(
                ids, vectors, [(np.arange(len(ids)), 0, len(rows.ids))]
            )
            yield pa.record_batch(
                [ids[query], rows.ids[row], score, rows.leaves[row]],
                [*_COLUMNS, "leaf"],
            )

    ground_truth = _rank_matches(
        index.rows.mapInArrow(search_exact, f"{_MATCHES}, leaf int"), k
    ).toArrow()
    query_ids = ground_truth["query_id"].to_numpy()
    leaves = ground_truth["leaf"].to_numpy()
    leaf_ranks = []
    for i in np.flatnonzero(np.isin(ids, query_ids)):
        rank_by_leaf = {
            leaf: rank for rank, leaf in enumerate(index.tree.best_bins(vectors[i]))
        }
        leaf_ranks.append(
            np.array([rank_by_leaf[leaf] for leaf in leaves[query_ids == ids[i]]])
        )

    n_leaves = 1
    while True:
        recalls = np.array([(ranks < n_leaves).mean() for ranks in leaf_ranks] or [1.0])
        if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
            recall, 1
        ):
            return Calibration(n_leaves, float(recalls.mean()))
        n_leaves = math.ceil(1.05 * n_leaves)


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int, calibration: Calibration
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `vec_id` and `score` of the top `k` matches found for each valid query.

    Queries are filtered with `filter_valid_vectors`. Scores are double-precision inner products of the original
    vectors, with ties broken by the smaller id. The row with the query's own id is excluded. A query probes extra
    leaves until it has `k` candidates, so it returns fewer only if the index is exhausted.
    """
    settings = index.settings
    width = index.tree.centres.shape[1]
    layout = _BlockLayout(index.sizes, settings.block_rows)
    valid_queries = filter_valid_vectors(queries).withColumn(
        "embedding", F.col("embedding").cast("array<double>")
    )
    # Use a fixed partition count: AQE sizes partitions by bytes, and queries are small but expensive to process.
    valid_queries = valid_queries.repartition(
        get_shuffle_partitions(queries.sparkSession)
    )
    route = partial(_route_queries, index.tree, layout, calibration.n_leaves, k)
    probes = valid_queries.mapInArrow(
        route, "vec_id long, embedding array<double>, block long, leaves array<long>"
    )
    probes = materialize(probes, "visits")

    # Salt hot blocks: replicate the block once per `lane` value and distribute its queries across the replicas.
    salt_counts = probes.groupBy("block").agg(
        F.ceil(F.count("*") / settings.block_queries).alias("n_lanes")
    )
    salt_counts = materialize(salt_counts, "lanes")
    probes = broadcast_or_salted_join(probes, salt_counts, ["block"]).withColumn(
        "lane", F.pmod(F.xxhash64("vec_id"), "n_lanes")
    )
    rows = index.rows.mapInArrow(
        layout.with_blocks, index.rows.withColumn("block", F.col("vec_id")).schema
    )
    rows = broadcast_or_salted_join(rows, salt_counts, ["block"]).withColumn(
        "lane", F.expr("explode(sequence(0, n_lanes - 1))")
    )
    sides = [
        side.select(*(F.col(name).alias(name) for name in side.columns))
        for side in (rows, probes)
    ]
    cogrouped = (
        sides[0].groupBy("block", "lane").cogroup(sides[1].groupBy("block", "lane"))
    )
    matches = cogrouped.applyInArrow(
        lambda block, query_rows: _search_block(block, query_rows, width, k), _MATCHES
    )
    return _rank_matches(matches, k).select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score"
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_rows_per_group(
        matches, ["query_id"], [F.desc("score"), F.col("vec_id")], k
    )


def _sample_rows(rows: DataFrame, max_rows: int, seed: int) -> pa.Table:
    sample_key = deterministic_uniform(["vec_id"], seed)
    return (
        rows.filter(sample_key * rows.count() < 1.2 * max_rows + 50)
        .orderBy(sample_key)
        .limit(max_rows)
        .toArrow()
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Pad or truncate vectors to rows of `width` doubles. Extra query components would only be multiplied by zero."""
    lists = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    lengths = np.diff(arrays.list_offsets(lists))
    matrix = np.zeros((len(lists), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :width]


class _BlockLayout:
    """Maps leaves to blocks. Small adjacent leaves share a block; a large leaf is hash-partitioned across several."""

    def __init__(self, sizes: np.ndarray, block_rows: int):
        self.sizes = sizes
        self.first_block = arrays.lengths_to_offsets(sizes)[:-1] // block_rows
        self.n_blocks = -(-sizes // block_rows)

    def with_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = batch["leaf"].to_numpy()
            hashes = arrays.mix_bits(batch["vec_id"].to_numpy().view(np.uint64))
            yield batch.append_column(
                "block",
                self.first_block[leaves]
                + hashes.view(np.int64) % self.n_blocks[leaves],
            )


def _route_queries(
    tree: KMeansTree,
    layout: _BlockLayout,
    n_leaves: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per (query, block) pair, listing the leaves to probe in that block."""
    sizes = layout.sizes.tolist()

    def select_leaves(query: np.ndarray) -> list[int]:
        leaves, n_rows = [], 0
        for leaf in tree.best_bins(query):
            leaves.append(leaf)
            n_rows += sizes[leaf]
            if len(leaves) >= n_leaves and n_rows > k:
                break
        return leaves

    for batch in (
        source[start : start + 256]
        for source in batches
        for start in range(0, len(source), 256)
    ):
        leaf_lists = list(
            map(select_leaves, _to_matrix(batch["embedding"], tree.centres.shape[1]))
        )
        query, leaf = arrays.segment_ids(
            arrays.lengths_to_offsets(list(map(len, leaf_lists)))
        ), np.concatenate(leaf_lists)
        fanout = layout.n_blocks[leaf]
        routes = np.stack(
            [
                leaf.repeat(fanout),
                arrays.concat_ranges(layout.first_block[leaf], fanout),
                query.repeat(fanout),
            ]
        )
        leaf, block, query = routes[:, np.lexsort(routes[1:])]
        runs = arrays.run_offsets(query, block)
        probes = batch.take(query[runs[:-1]]).append_column("block", block[runs[:-1]])
        yield probes.append_column("leaves", arrays.to_list_array(leaf, runs))


def _search_block(block: pa.Table, queries: pa.Table, width: int, k: int) -> pa.Table:
    rows = _Candidates(block, width, k)
    ids = queries["vec_id"].to_numpy()
    leaf_lists = queries["leaves"].combine_chunks()
    leaf = leaf_lists.flatten().to_numpy()
    order = np.argsort(leaf, kind="stable")
    query = arrays.segment_ids(arrays.list_offsets(leaf_lists))[order]
    runs = arrays.run_offsets(leaf[order])
    bounds = (
        np.searchsorted(rows.leaves, leaf[order[runs[:-1]]], side)
        for side in ("left", "right")
    )
    query, row, score = rows.best(
        ids,
        _to_matrix(queries["embedding"], width),
        zip(np.split(query, runs[1:-1]), *bounds),
    )
    return pa.table([ids[query], rows.ids[row], score], _COLUMNS)


class _Candidates:
    """Rows sorted by leaf. Keeps the `k + 1` smallest ids per distinct vector, as no others can rank in a top `k`."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, width: int, k: int):
        ids = rows["vec_id"].to_numpy()
        leaves = rows["leaf"].to_numpy()
        vectors = _to_matrix(rows["embedding"], width)
        vector_codes = np.unique(
            vectors.view(f"V{8 * width}").ravel(), return_inverse=True
        )[1]
        order = np.lexsort([ids, vector_codes, leaves])
        runs = arrays.run_offsets(vector_codes[order], leaves[order])
        order = order[arrays.concat_ranges(runs[:-1], np.minimum(np.diff(runs), k + 1))]
        self.ids = ids[order]
        self.leaves = leaves[order]
        self.vectors = vectors[order]
        self.k = k

    def best(
        self, ids: np.ndarray, queries: np.ndarray, probes: Iterable[tuple]
    ) -> tuple[np.ndarray, ...]:
        """Return the query indices, row indices and scores of each query's top `k` matches.

        Each probe is a (query indices, start row, stop row) tuple. Rounding in matrix products varies by position,
        so they are only used to shortlist candidates within a tolerance. The shortlist is rescored one component
        at a time so that identical vectors always get identical scores.
        """
        tolerance = (
            1e-12
            * np.linalg.norm(queries, axis=1)
            * np.linalg.norm(self.vectors, axis=1).max(initial=0)
        )
        top_scores = np.full((len(ids), self.k), -np.inf)
        shortlist = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        for query_idx, start, stop in probes:
            step = _SCORES_PER_BATCH // (len(query_idx) + 1) + 1
            for row_slice in (
                slice(offset, min(offset + step, stop))
                for offset in range(start, stop, step)
            ):
                scores = queries[query_idx] @ self.vectors[row_slice].T
                scores[ids[query_idx, None] == self.ids[row_slice]] = -np.inf
                top_scores[query_idx] = np.partition(
                    np.hstack([top_scores[query_idx], scores]), -self.k
                )[:, -self.k :]
                i, j = np.nonzero(
                    scores
                    > (top_scores[query_idx, 0] - tolerance[query_idx] - 1e-300)[
                        :, None
                    ]
                )
                shortlist.append((query_idx[i], row_slice.start + j, scores[i, j]))
        query, row, approx_scores = map(np.concatenate, zip(*shortlist))
        keep_mask = approx_scores >= (top_scores[:, 0] - tolerance)[query]
        query = query[keep_mask]
        row = row[keep_mask]
        score = np.zeros(keep_mask.sum())
        for query_component, row_component in zip(queries.T, self.vectors.T):
            score += query_component[query] * row_component[row]

        order = np.lexsort([self.ids[row], -score, query])
        runs = arrays.run_offsets(query[order])
        order = order[
            arrays.concat_ranges(runs[:-1], np.minimum(np.diff(runs), self.k))
        ]
        return query[order], row[order], score[order]
