"""Rolling hashes of byte n-grams and sliding-window minimizers."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tablework.llm.arrays import mix_bits

_HASH_BASE = 0x2545F4914F6CDD1D
# Hashes are compared by their high bits; the low bits encode the position.
POSITION_BITS = 18
_POSITION_MASK = (1 << POSITION_BITS) - 1
# Number of windows per block, chosen so that the working arrays fit in the CPU cache.
_BLOCK_SIZE = 1 << 16
MAX_WINDOW_BYTES = _POSITION_MASK - _BLOCK_SIZE


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows that share a minimizer. `start` and `position` are offsets within each text."""

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    position: np.ndarray
    hash: np.ndarray


def ngram_hashes(data: np.ndarray, ngram_bytes: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of the n-gram at every position by repeatedly doubling the n-gram length."""
    byte_hashes = data.astype(np.uint64) + 1
    hashes, length = byte_hashes, 1
    for bit in f"{ngram_bytes:b}"[1:]:
        hashes = hashes[:-length] * pow(_HASH_BASE, length, 1 << 64) + hashes[length:]
        length = 2 * length
        if bit == "1":
            hashes = hashes[:-1] * _HASH_BASE + byte_hashes[length:]
            length = length + 1
    return mix_bits(hashes)


def rightmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each sliding window of `width` hashes, taking the rightmost on ties."""
    keys = (hashes | _POSITION_MASK) - np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width = current_width + step
    return (~keys & _POSITION_MASK).view(np.int64)


def iter_window_minimizers(
    data: np.ndarray, offsets: np.ndarray, ngram_bytes: int, window_bytes: int
) -> Iterator[MinimizerRuns]:
    """Yield the minimizer of every window of `window_bytes` bytes in each text, one block at a time.

    The minimizer depends only on the window's bytes, so identical windows select the same n-gram at any position.
    A run that crosses a block boundary is split in two.
    """
    for block_start in range(0, len(data) - window_bytes + 1, _BLOCK_SIZE):
        hashes = ngram_hashes(
            data[block_start : block_start + _BLOCK_SIZE + window_bytes - 1],
            ngram_bytes,
        )
        min_positions = rightmost_minima(hashes, window_bytes - ngram_bytes + 1)
        is_boundary = np.ones(len(min_positions) + 1, bool)
        is_boundary[1:-1] = min_positions[1:] != min_positions[:-1]
        local_offsets = (
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [block_start, block_start + _BLOCK_SIZE + window_bytes]
                    )
                )
            ]
            - block_start
        )
        is_boundary[
            np.clip(
                np.concatenate([local_offsets, local_offsets - window_bytes + 1]),
                0,
                len(min_positions),
            )
        ] = True

        boundaries = np.flatnonzero(is_boundary)
        text_indices = (
            np.searchsorted(offsets, block_start + boundaries[:-1], "right") - 1
        )
        in_bounds = (
            block_start + boundaries[:-1] + window_bytes <= offsets[text_indices + 1]
        )
        text_indices = text_indices[in_bounds]
        starts = boundaries[:-1][in_bounds]
        shift = block_start - offsets[text_indices]
        yield MinimizerRuns(
            text_indices,
            starts + shift,
            np.diff(boundaries)[in_bounds],
            min_positions[starts] + shift,
            hashes[min_positions[starts]],
        )
