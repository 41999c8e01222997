"""Exact top-k maximum inner product search without a cross join.

Candidates are grouped by direction and norm, and a query scores only the groups whose upper bound exceeds its current
k-th best score (see `score_bounds`). Pruning happens at two levels: across the cluster with fixed-size blocks (bands),
and within a task with small groups. The first block holds the highest-norm candidates and is broadcast to give every
query its initial matches. If all candidates fit in that block, no shuffle is needed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablework.functions.names import columns
from tablework.ml import matching_kernel, score_bounds
from tablework.ml.matching_kernel import Band, as_match_lists, as_matrix
from tablework.ml.score_bounds import Cells, Cones, Frame
from tablework.operators.joins import lookup_join
from tablework.operators.ordering import top_rows_per_group
from tablework.operators.sampling import is_sampled
from tablework.plans.sizing import get_shuffle_partitions
from tablework.workspace import materialize

MATCHES_TYPE = "array<struct<id:bigint,score:double>>"

_BLOCK_BYTES = 32 << 20
_SMALL_QUERY_LIMIT = 256
_QUERIES_PER_SHARD = 10_000

# Pickle the kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(matching_kernel)
cloudpickle.register_pickle_by_value(score_bounds)


def with_top_k_matches(
    queries: DataFrame, candidates: DataFrame, k: int, band_bytes: int = _BLOCK_BYTES
) -> DataFrame:
    """Add a `matches` column with the `id` and `score` of each query's top `k` candidates, highest score first.

    Both inputs need a `features` column of equal-length arrays of finite numbers, and candidates need a unique `id`.
    No task holds much more than `band_bytes` of either input.
    """
    candidates = candidates.select(F.col("id").cast("long"), "features")
    n_candidates, n_features = candidates.agg(
        F.count("*"), F.max(F.size("features"))
    ).first()
    if n_candidates == 0:
        return queries.withColumn("matches", F.array().cast(MATCHES_TYPE))
    block_rows = max(k, band_bytes // (8 * n_features))
    if n_candidates <= block_rows:
        return _match_first_block(queries, Band.of(candidates.toArrow()), k)

    first_block, remaining_df, cones, cell_ids = _partition_candidates(
        candidates, n_candidates, block_rows
    )
    initial_df = _match_first_block(queries, first_block, k).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    initial_df = materialize(initial_df, "provisional-matches")
    cell_matches = _search_cells(
        _route_queries_to_cells(initial_df, k, cones, cell_ids),
        remaining_df,
        k,
        block_rows,
    )
    merged = F.concat(
        "matches", F.coalesce("_challengers", F.array().cast(MATCHES_TYPE))
    )
    return initial_df.join(cell_matches, "_row", "left").select(
        *columns(queries.columns), _top_k_by_score(merged, k)
    )


def with_top_k_matches_by_scan(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Compute `with_top_k_matches` for a small query set in one scan of the candidates. Each task receives all queries
    and keeps only its top `k` per query. Falls back to the general search if there are more than 256 queries.
    """
    query_table = queries.limit(_SMALL_QUERY_LIMIT + 1).toArrow()
    if not 0 < len(query_table) <= _SMALL_QUERY_LIMIT:
        return with_top_k_matches(queries, candidates, k)
    vectors = as_matrix(query_table["features"])

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            scores = vectors @ as_matrix(batch["features"]).T
            n_top = min(k, len(batch))
            query_idx = np.arange(len(vectors)).repeat(n_top)
            top_idx = np.argpartition(scores, -n_top)[:, -n_top:].ravel()
            yield pa.record_batch(
                {
                    "_row": query_idx,
                    "id": batch["id"].take(top_idx),
                    "score": scores[query_idx, top_idx],
                }
            )

    scored_df = candidates.select(F.col("id").cast("long"), "features").mapInArrow(
        score_batches, "_row long, id long, score double"
    )
    indexed = query_table.append_column("_row", pa.array(np.arange(len(query_table))))
    indexed = queries.sparkSession.createDataFrame(
        indexed, _extend_schema(queries, "_row bigint")
    )
    matches = F.coalesce("_challengers", F.array().cast(MATCHES_TYPE))
    return indexed.join(_collect_top_k(scored_df, k), "_row", "left").select(
        *columns(queries.columns), _top_k_by_score(matches, k)
    )


def _partition_candidates(
    candidates: DataFrame, n_candidates: int, block_rows: int
) -> tuple[Band, DataFrame, Cones, np.ndarray]:
    """Return the first block, the remaining candidates with `_cell`, and the exact cones and ids of non-empty cells.

    The sample, at most one block in size, affects only how the candidates are grouped.
    """
    sample = candidates.filter(
        is_sampled(["id"], 1.2 * (block_rows + 50) / n_candidates, seed=0)
    )
    sample = as_matrix(
        sample.orderBy(F.xxhash64("id")).limit(block_rows).toArrow()["features"]
    )
    frame = Frame.around(sample)
    sample_polar = frame.of_candidates(sample)
    tree = Cells.fit(
        *sample_polar, min(len(sample), math.ceil(n_candidates / block_rows))
    )
    axes = tree.axes(sample_polar[0], tree.of(*sample_polar))

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            directions, norms = frame.of_candidates(as_matrix(batch["features"]))
            cell_ids = tree.of(directions, norms)
            cosines = (directions * axes[cell_ids]).sum(axis=1)
            yield pa.record_batch(
                [*batch.columns, cell_ids, cosines, norms], schema.names
            )

    schema = _extend_schema(candidates, "_cell bigint, _cosine double, _length double")
    assigned_df = materialize(candidates.mapInArrow(assign_cells, schema), "bands")
    norm_threshold = np.quantile(sample_polar[1], 1 - block_rows / n_candidates) * (
        1 - 1e-9
    )
    top_by_norm = assigned_df.filter(F.col("_length") >= float(norm_threshold)).orderBy(
        F.desc("_length"), "id"
    )
    top_by_norm = top_by_norm.limit(block_rows).toArrow()
    last_norm = top_by_norm["_length"][-1].as_py()
    last_id = top_by_norm["id"][-1].as_py()
    remaining_df = assigned_df.filter(
        (F.col("_length") < last_norm)
        | ((F.col("_length") == last_norm) & (F.col("id") > last_id))
    )
    cell_stats = (
        remaining_df.groupBy("_cell")
        .agg(F.min("_cosine"), F.min("_length"), F.max("_length"))
        .toArrow()
    )
    cell_ids, *cell_stats = (col.to_numpy() for col in cell_stats.columns)
    return (
        Band.of(top_by_norm),
        remaining_df.select("id", "features", "_cell"),
        Cones(frame, axes[cell_ids], *cell_stats),
        cell_ids,
    )


def _match_first_block(queries: DataFrame, block: Band, k: int) -> DataFrame:
    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, scores, _ = block.best(as_matrix(batch["features"]), k)
            yield batch.append_column("matches", as_match_lists(ids, scores))

    return queries.mapInArrow(
        match_batches, _extend_schema(queries, f"matches {MATCHES_TYPE}")
    )


def _route_queries_to_cells(
    initial_df: DataFrame, k: int, cones: Cones, cell_ids: np.ndarray
) -> DataFrame:
    """Return one row per query and `_cell` whose upper bound exceeds the query's initial k-th best score."""
    threshold = F.coalesce(F.get("matches", k - 1)["score"], F.lit(-math.inf))
    queries = initial_df.select("_row", "features", threshold.alias("_to_beat"))

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[i : i + _SMALL_QUERY_LIMIT]
            for batch in batches
            for i in range(0, len(batch), _SMALL_QUERY_LIMIT)
        ):
            cone_idx, query_idx = np.nonzero(
                cones.bounds(as_matrix(chunk["features"]))
                > chunk["_to_beat"].to_numpy()
            )
            yield chunk.take(query_idx).append_column(
                "_cell", pa.array(cell_ids[cone_idx])
            )

    return queries.mapInArrow(route_batches, _extend_schema(queries, "_cell bigint"))


def _search_cells(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Return up to `k` matches (`_challengers`) per `_row` that exceed the query's initial k-th best score.

    To handle skew, a cell with too many candidates (e.g. duplicate vectors) is split into several blocks. A cell with
    many queries is replicated across shards, which limits each group to about `_QUERIES_PER_SHARD` queries.
    """
    n_partitions = get_shuffle_partitions(queries.sparkSession)
    sides = {
        "_shard": (queries, "_row", min(block_rows, _QUERIES_PER_SHARD)),
        "_band": (candidates, "id", block_rows),
    }
    salt_counts = [
        df.groupBy("_cell").agg(F.ceil(F.count("*") / n).alias(f"{name}s"))
        for name, (df, _, n) in sides.items()
    ]
    salt_counts = materialize(salt_counts[0].join(salt_counts[1], "_cell"), "shards")

    def salt_and_group(salt_col: str, replica_col: str) -> GroupedData:
        df, id_col, _ = sides[salt_col]
        df = lookup_join(df, salt_counts, ["_cell"]).withColumn(
            salt_col, F.pmod(F.xxhash64(id_col), f"{salt_col}s")
        )
        df = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1))
        ).drop("_shards", "_bands")
        # Fix the partition count: AQE coalesces by size in bytes, and these groups are small but CPU-intensive.
        return df.repartition(n_partitions, "_cell", *sides).groupBy("_cell", *sides)

    def match_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return pa.table(
                {"_row": shard["_row"], "id": shard["_row"], "score": shard["_to_beat"]}
            )[:0]
        thresholds = shard["_to_beat"].to_numpy()
        ids, scores, _ = Band.of(block).best(
            as_matrix(shard["features"]), k, thresholds
        )
        query_idx, rank = np.nonzero(scores > thresholds[:, None])
        return pa.table(
            {
                "_row": shard["_row"].take(query_idx),
                "id": ids[query_idx, rank],
                "score": scores[query_idx, rank],
            }
        )

    cogrouped = salt_and_group("_shard", "_band").cogroup(
        salt_and_group("_band", "_shard")
    )
    return _collect_top_k(
        cogrouped.applyInArrow(match_shard, "_row bigint, id bigint, score double"), k
    )


def _collect_top_k(scored_df: DataFrame, k: int) -> DataFrame:
    top_k_df = top_rows_per_group(
        scored_df, ["_row"], [F.col("score").desc(), F.col("id")], k
    )
    return top_k_df.groupBy("_row").agg(
        F.collect_list(F.struct("id", "score")).alias("_challengers")
    )


def _top_k_by_score(matches: Column, k: int) -> Column:
    sorted_matches = F.array_sort(
        matches, lambda a, b: F.signum(b["score"] - a["score"]).cast("int")
    )
    return F.slice(sorted_matches, 1, k).alias("matches")


def _extend_schema(df: DataFrame, extra_columns: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(extra_columns)])
