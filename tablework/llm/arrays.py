"""Task-local helpers for ragged arrays, stored as one flat buffer plus the start offset of each segment."""

import ctypes
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and the `len(values) + 1` offsets of a binary array that has no nulls."""
    large_binary = values.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. The inverse of `to_flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets into `lists.flatten()`, treating null lists as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def gather_and_concat_lists(
    lists: pa.ListArray, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Gather the lists at `indices` and concatenate them within each segment defined by `offsets`."""
    gathered = lists.take(indices)
    return to_list_array(gathered.values, gathered.offsets.to_numpy()[offsets])


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flat buffer."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive elements with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each run of True values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def ranges_to_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Build a boolean mask of length `size` that is True inside the given ranges, which may overlap."""
    edges = np.maximum.accumulate(
        np.column_stack([np.sort(starts), np.sort(stops)]).ravel()
    )
    return np.repeat(
        np.arange(len(edges) + 1) % 2 == 1, np.diff(edges, prepend=0, append=size)
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Equivalent to `np.unique`, but much faster for integers."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def hash_binary_values(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each binary value."""
    return np.fromiter(
        map(xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function that diffuses each input bit across the word."""
    mixed = values ^ (values >> 32)
    mixed *= 0x9E3779B97F4A7C15
    mixed ^= mixed >> 29
    return mixed


def slice_by_size(sizes: np.ndarray, max_size: int) -> list[slice]:
    """Split rows into the fewest slices that each total at most roughly `max_size`. A row is never split."""
    offsets = lengths_to_offsets(sizes)
    target_size = offsets[-1] // (offsets[-1] // max_size + 1) + 1
    boundaries = run_offsets(offsets[:-1] // target_size).tolist()
    return [slice(start, stop) for start, stop in zip(boundaries, boundaries[1:])]


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the group offsets of a batch that is sorted by integer keys."""
    return run_offsets(*(batch[key].to_numpy() for key in keys))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by integer keys so that no group spans two batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = group_offsets(combined, keys)[-2]
        pending = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from pending
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS. An idle worker would otherwise stay at its peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
