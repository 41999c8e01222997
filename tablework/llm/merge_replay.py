"""Vectorised application of byte-level BPE merges to a batch of words.

Words are concatenated into a linked list of tokens. An inverted index tracks the positions of every mergeable
adjacent pair. Merges are applied in rank order, each at all of its positions in one step, and only the pairs
adjacent to those positions are reindexed.
"""

import heapq
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from tablework.llm.arrays import segment_ids, run_offsets, sorted_distinct

_NONE = -1
_LOOKUP_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class Merges:
    """Merge table of sorted token id `pairs` and their `ranks`, which are also the ids of the merged tokens.

    `overtaken` flags tokens that appear in a pair with a lower rank than their own.
    """

    pairs: np.ndarray
    ranks: np.ndarray
    overtaken: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> "Merges":
        """Recover merges from token ranks. A token always forms from the same pair as when encoded in isolation."""
        merge_rules = [
            (*map(ranks.get, pair), rank)
            for token, rank in ranks.items()
            if (pair := _find_final_merge_pair(token, ranks))
        ]
        left, right, merged = np.array(sorted(merge_rules), np.int64).reshape(-1, 3).T
        has_lower_rank_merge = np.zeros(max(ranks.values()) + 1, bool)
        has_lower_rank_merge[left[left > merged]] = has_lower_rank_merge[
            right[right > merged]
        ] = True
        # Append a sentinel larger than any pair so that binary search stays in bounds.
        return cls(
            np.append(left << 32 | right, 1 << 62),
            np.append(merged, _NONE).astype(np.int32),
            has_lower_rank_merge,
        )

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(pairs)
        return np.where(
            self.pairs.take(indices) == pairs, self.ranks.take(indices), _NONE
        )


def _find_final_merge_pair(
    token: bytes, ranks: Mapping[bytes, int]
) -> list[bytes] | None:
    """Return the last pair merged when encoding the token's bytes, or None if no merge produces the token."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        candidates = [
            (ranks[merged], i)
            for i in range(len(parts) - 1)
            if (merged := parts[i] + parts[i + 1]) in ranks
        ]
        if not candidates:
            return None
        i = min(candidates)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts if len(parts) == 2 else None


class _PairIndex:
    """Inverted index from merge rank to pair positions. Stale positions remain until their rank is popped.

    Most inserts add only one or two positions per pair, so they are packed into one buffer at four bytes each.
    """

    def __init__(self):
        self._positions: dict[int, bytearray] = {}
        self._ranks: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._ranks)

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        entries = (ranks.astype(np.int64) << 32 | positions).compress(ranks != _NONE)
        entries.sort()
        ranks = entries >> 32
        packed = entries.astype(np.uint32).tobytes()
        boundaries = run_offsets(ranks).tolist()
        for rank, start, stop in zip(
            ranks[boundaries[:-1]].tolist(), boundaries, boundaries[1:]
        ):
            if rank not in self._positions:
                heapq.heappush(self._ranks, rank)
                self._positions[rank] = bytearray()
            self._positions[rank] += packed[4 * start : 4 * stop]

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self._ranks)
        return rank, np.frombuffer(self._positions.pop(rank), np.uint32).astype(
            np.int64
        )


def apply_merges(
    merges: Merges, ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges to non-empty words until no mergeable pair remains. Return the token ids and word offsets."""
    sentinel = len(ids)
    ids = np.append(ids, _NONE).astype(np.int32)
    next_pos = np.arange(1, sentinel + 2, dtype=np.int32)
    prev_pos = np.arange(-1, sentinel, dtype=np.int32)
    next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = next_pos[sentinel] = sentinel
    pending_ranks = np.full(sentinel + 1, _NONE, np.int32)
    index = _PairIndex()

    def index_pairs(positions: np.ndarray) -> None:
        pending_ranks[positions] = ranks = merges.rank_of(
            ids.take(positions), ids.take(next_pos.take(positions))
        )
        index.add(ranks, positions)

    for start in range(0, sentinel, _LOOKUP_BATCH_SIZE):
        index_pairs(np.arange(start, min(start + _LOOKUP_BATCH_SIZE, sentinel)))
    while index:
        rank, left = index.pop_lowest()
        left = sorted_distinct(left.compress(pending_ranks.take(left) == rank))
        if not len(left):
            continue
        if merges.overtaken[rank]:
            # Merge only the first occurrence per word, as the new token may form a pair that must merge first.
            first_per_word = run_offsets(np.searchsorted(offsets, left, "right"))[:-1]
            index_pairs(np.delete(left, first_per_word))
            left = left[first_per_word]
        left = _drop_overlapping_pairs(left, next_pos)

        right = next_pos.take(left)
        ids[left], ids[right], pending_ranks[right] = rank, _NONE, _NONE
        next_pos[left] = successors = next_pos.take(right)
        prev_pos[successors] = left
        index_pairs(np.concatenate([left, prev_pos.take(left)]))

    remaining = np.flatnonzero(ids != _NONE)
    return ids[remaining], remaining.searchsorted(offsets)


def _drop_overlapping_pairs(left: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of identical tokens, starting with the first."""
    overlaps = next_pos.take(left[:-1]) == left[1:]
    if not overlaps.any():
        return left
    boundaries = np.flatnonzero(np.concatenate([[True], ~overlaps, [True]]))
    return left[(np.arange(len(left)) - boundaries[segment_ids(boundaries)]) % 2 == 0]
