"""Suffix array construction by induced sorting (SA-IS) and the permuted LCP array, for a single shard.

Based on Nong, Zhang and Chan (2009) and Kärkkäinen, Manzini and Puglisi (2009). A suffix is S-type if it sorts
before the next suffix, and L-type otherwise. An LMS (leftmost S-type) suffix is S-type with an L-type predecessor.
"""

import numpy as np

from tablework.llm.arrays import lengths_to_offsets

_EMPTY = -1
_MAX_INDUCE_BATCH_SIZE = 1 << 15


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array in lexicographic order, in linear time."""
    if not len(data):
        return np.zeros(0, np.int32)
    symbols = np.zeros(len(data) + 1, np.int16)
    np.add(data, 1, out=symbols[:-1], dtype=np.int16)
    return _sort_suffixes(symbols)[1:]


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of `symbols`, which must end in a unique zero sentinel."""
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(symbols, is_s_type)

    substring_order = buckets.induce(
        lms_positions[np.argsort(symbols[lms_positions], kind="stable")]
    )
    lms_indices = np.cumsum(is_lms, dtype=np.int32) - 1
    lms_order = lms_indices.take(substring_order.compress(is_lms.take(substring_order)))
    names = _name_lms_substrings(symbols, lms_positions, lms_order)
    if names[lms_order[-1]] + 1 < len(names):
        lms_order = _sort_suffixes(names)
    return buckets.induce(lms_positions.take(lms_order))


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. Ties are resolved by the next differing symbol."""
    is_s_type = np.append(symbols[:-1] < symbols[1:], True)
    ties = np.flatnonzero(symbols[:-1] == symbols[1:])
    run_ends = np.flatnonzero(np.diff(ties, append=-1) != 1)
    is_s_type[ties] = np.repeat(
        is_s_type[ties[run_ends] + 1], np.diff(run_ends, prepend=-1)
    )
    return is_s_type


def _name_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Name each LMS substring by its dense rank in `lms_order`, so that equal substrings share a name."""
    starts = lms_positions.take(lms_order)
    lengths = np.diff(lms_positions, append=lms_positions[-1]).take(lms_order)
    differs = np.append(False, lengths[1:] != lengths[:-1])
    pending, depth = np.flatnonzero(~differs)[1:], 0
    while len(pending):
        mismatch = symbols[depth:].take(starts.take(pending)) != symbols[depth:].take(
            starts.take(pending - 1)
        )
        differs[pending.compress(mismatch)] = True
        pending = pending.compress(~mismatch & (lengths.take(pending) > depth))
        depth = depth + 1
    names = np.empty(len(lms_order), np.int32)
    names[lms_order] = np.cumsum(differs, dtype=np.int32)
    return names


class _Buckets:
    """Suffix buckets keyed by first symbol. Within a bucket, L-type suffixes precede S-type suffixes."""

    def __init__(self, symbols: np.ndarray, is_s_type: np.ndarray):
        type_counts = np.bincount(
            2 * symbols + is_s_type, minlength=2 * int(symbols.max()) + 2
        )
        self.symbols = symbols
        self.edges = lengths_to_offsets(type_counts)[::2]
        self.holds_smaller = np.repeat(
            np.arange(len(type_counts)) % 2 == 1, type_counts
        )
        # Store the bucket of each suffix's predecessor for the pass that places it, and zero for the other pass.
        # The second pass runs right to left, so its buckets are numbered in reverse, starting at one.
        prev_symbols = np.roll(symbols, 1)
        prev_is_s_type = np.append(False, is_s_type[:-1])
        self.rising, self.falling = (
            prev_symbols * ~prev_is_s_type,
            (len(self.edges) - 1 - prev_symbols) * prev_is_s_type,
        )

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the order of the LMS suffixes."""
        # Suffix 0 induces nothing, so it is a safe placeholder for the S-type suffixes that the first pass skips.
        suffix_array = self.holds_smaller.astype(np.int32) + _EMPTY
        first_symbols = self.symbols.take(sorted_lms)
        offsets = self.edges[1:] - np.cumsum(
            np.bincount(first_symbols, minlength=len(self.edges) - 1)
        )
        suffix_array[offsets.take(first_symbols) + np.arange(len(sorted_lms))] = (
            sorted_lms
        )
        _induce_pass(suffix_array, self.rising, self.edges[:-1].copy())

        suffix_array[1:][self.holds_smaller[1:]] = _EMPTY
        reversed_array = suffix_array[::-1].copy()
        _induce_pass(
            reversed_array,
            self.falling,
            np.append(0, len(suffix_array) - self.edges[:0:-1]),
        )
        return reversed_array[::-1].copy()


def _induce_pass(
    suffix_array: np.ndarray, predecessor_buckets: np.ndarray, heads: np.ndarray
) -> None:
    """Scan `suffix_array` and insert each entry's predecessor at the head of its bucket, in place.

    All entries up to the next empty slot are final, so they can be processed as one batch.
    """
    indices = np.arange(_MAX_INDUCE_BATCH_SIZE)
    cursor, batch_size = 0, 64
    while cursor < len(suffix_array):
        batch = suffix_array[cursor : cursor + batch_size]
        min_index = batch.argmin()
        if batch[min_index] == _EMPTY:
            batch = batch[:min_index]
        cursor = cursor + len(batch)
        batch_size = min(4 * len(batch) + 1024, _MAX_INDUCE_BATCH_SIZE)

        buckets = predecessor_buckets.take(batch)
        active = (buckets > 0).nonzero()[0]
        keys = buckets.take(active).astype(np.int64) << 32 | active
        keys.sort()
        buckets, ranks = keys >> 32, indices[: len(keys)]
        # Consecutive heads differ by at least the bucket's entry count in this batch, so a running maximum finds them.
        slots = np.maximum.accumulate(heads.take(buckets) - ranks) + ranks
        suffix_array[slots] = batch.take(keys & 0xFFFFFFFF) - 1
        heads[buckets] = slots + 1


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's longest common prefix (LCP) length with the previous `suffix_array` entry.

    If both suffixes are preceded by the same byte, the value is the previous position's value minus one. Only the
    remaining (irreducible) positions are compared, eight bytes at a time.
    """
    size = len(data)
    prev_suffix = np.empty(size, np.int32)
    prev_suffix[suffix_array] = np.append(size, suffix_array)[:-1]
    prev_byte = np.append(np.int16(-1), data)
    irreducible = np.flatnonzero(
        (prev_byte[:-1] != prev_byte.take(prev_suffix)) | (prev_suffix == size)
    )

    words = np.ndarray(
        size + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    match_ends = np.zeros(size, np.int32)
    starts = irreducible
    pos = irreducible
    other_pos = prev_suffix.take(irreducible).astype(np.int64)
    while len(starts):
        diff_bits = words[pos] ^ words[other_pos]
        n_matched = np.minimum(
            np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3,
            size - np.maximum(pos, other_pos),
        )
        match_ends[starts] = pos + n_matched
        active = np.flatnonzero(n_matched == 8)
        starts = starts.take(active)
        pos = pos.take(active) + 8
        other_pos = other_pos.take(active) + 8
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)
