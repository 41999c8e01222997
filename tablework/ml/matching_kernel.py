"""Executor-side array operations for `matching`. Depends only on NumPy and Arrow."""

from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablework.ml.score_bounds import Cells, Cones, Frame

_CANDIDATES_PER_GROUP = 192
_BOUNDS_AT_A_TIME = 1 << 21


@dataclass(frozen=True)
class Band:
    """A block of candidates split into groups, each with an offset in `starts` and a bounding cone."""

    ids: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    cones: Cones

    @classmethod
    def of(cls, candidates: pa.Table) -> "Band":
        ids = candidates["id"].to_numpy()
        vectors = as_matrix(candidates["features"])
        frame = Frame.around(vectors)
        directions, norms = frame.of_candidates(vectors)
        tree = Cells.fit(directions, norms, len(ids) // _CANDIDATES_PER_GROUP + 1)
        cell_ids = tree.of(directions, norms)
        axes = tree.axes(directions, cell_ids)
        order = np.lexsort((ids, cell_ids))
        cosines, (nonempty_cells, starts) = (directions * axes[cell_ids]).sum(
            axis=1
        ), np.unique(cell_ids[order], return_index=True)
        reductions = (np.minimum, cosines), (np.minimum, norms), (np.maximum, norms)
        cones = Cones(
            frame,
            axes[nonempty_cells],
            *(op.reduceat(values[order], starts) for op, values in reductions),
        )
        return cls(ids[order], vectors[order], starts, cones)

    def best(
        self, queries: np.ndarray, k: int, threshold: np.ndarray | float = -np.inf
    ) -> "Lists":
        """Return the top `k` candidates for each query. Unfilled slots keep `threshold` as their score.

        Each query scores the group with the highest upper bound first, then only the groups whose bound exceeds its
        current k-th best score.
        """
        k, n_scored = min(k, len(self.ids)), 0
        scores = np.full((k, len(queries)), threshold).T.copy()
        indices = np.zeros((len(queries), k), np.int64)
        kth_scores = scores[:, 0].copy()
        groups = np.split(self.vectors, self.starts[1:])
        chunk_size = _BOUNDS_AT_A_TIME // max(len(groups), *map(len, groups)) + 1
        for chunk in (
            slice(offset, offset + chunk_size)
            for offset in range(0, len(queries), chunk_size)
        ):
            bounds = self.cones.bounds(queries[chunk])
            is_top_group = bounds.argmax(axis=0) == np.arange(len(groups))[:, None]
            for pass_mask, group in product(
                (is_top_group, ~is_top_group), np.argsort(-self.cones.longest)
            ):
                active = chunk.start + np.flatnonzero(
                    pass_mask[group] & (bounds[group] > kth_scores[chunk])
                )
                block = queries[active] @ groups[group].T
                # Top-k selection costs far more than scoring, and most groups improve the results of few queries.
                n_scored = n_scored + block.size
                improves = block.max(axis=1) > kth_scores[active]
                if len(rows := active[improves]):
                    start = self.starts[group]
                    indices[rows], scores[rows] = _merge_top_k(
                        indices[rows], scores[rows], block[improves], start
                    )
                    kth_scores[rows] = scores[rows].min(axis=1)
        order = np.argsort(-scores, axis=1, kind="stable")
        return Lists(
            self.ids[np.take_along_axis(indices, order, axis=1)],
            np.take_along_axis(scores, order, 1),
            n_scored,
        )


class Lists(NamedTuple):
    """Top-k results: one row of ids and scores per query, highest score first, and the number of pairs scored."""

    ids: np.ndarray
    scores: np.ndarray
    n_scored: int


def _merge_top_k(
    indices: np.ndarray, scores: np.ndarray, block: np.ndarray, start: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge `block`, the scores of the candidates from offset `start`, into each query's top-k indices and scores."""
    k = indices.shape[1]
    merged_scores = np.hstack([scores, block])
    top_idx = np.argpartition(merged_scores, -k, axis=1)[:, -k:]
    prev_indices = np.take_along_axis(indices, np.minimum(top_idx, k - 1), axis=1)
    return np.where(top_idx < k, prev_indices, top_idx - k + start), np.take_along_axis(
        merged_scores, top_idx, axis=1
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a float64 matrix with one row per list."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        lists.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(lists), -1)
    )


def as_match_lists(ids: np.ndarray, scores: np.ndarray) -> pa.ListArray:
    """Build an Arrow array with one list of (id, score) structs per row."""
    entries = pa.StructArray.from_arrays(
        [pa.array(ids.ravel()), pa.array(scores.ravel())], ["id", "score"]
    )
    return pa.ListArray.from_arrays(
        np.arange(len(ids) + 1, dtype=np.int32) * ids.shape[1], entries
    )
