"""SetSketch (Ertl, 2021): a compact sketch for estimating set cardinality and Jaccard similarity.

For each register, every element is hashed to an exponentially distributed value. The register stores the minimum,
quantized on a logarithmic scale. As in MinHash, the fraction of equal registers approximates the Jaccard
similarity of two sets. As in HyperLogLog, sketches are merged by taking the element-wise maximum.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tablework.llm import arrays

_MAX_REGISTER_VALUE = np.iinfo(np.uint16).max
_ELEMENTS_IN_CACHE = 1 << 17
_EPSILON = 1e-12


@dataclass(frozen=True)
class SetSketch:
    """SetSketch with quantization log base `base` and exponential distribution rate `rate`."""

    n_registers: int = 240
    base: float = 1.001
    rate: float = 20.0
    seed: int = 0

    def registers(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute one row of registers per set of 64-bit hashes. Empty sets get all zeros."""
        register_seeds = np.arange(self.n_registers, dtype=np.uint64) + (
            self.seed << 32 | 1
        )
        multipliers = (arrays.mix_bits(arrays.mix_bits(register_seeds)) >> 32).astype(
            np.uint32
        ) | 1
        sizes = np.array([len(elements) for elements in sets])
        non_empty = np.flatnonzero(sizes)
        registers = np.zeros((len(sets), self.n_registers), np.uint16)
        for batch in arrays.slice_by_size(sizes[non_empty], _ELEMENTS_IN_CACHE):
            elements = (
                np.concatenate([sets[i] for i in non_empty[batch]]) >> 32
            ).astype(np.uint32) | 1
            starts, hashes = arrays.lengths_to_offsets(sizes[non_empty[batch]])[
                :-1
            ], np.empty_like(elements)
            min_hashes = [
                np.minimum.reduceat(np.multiply(elements, m, out=hashes), starts)
                for m in multipliers
            ]
            exponential = -np.log1p(np.transpose(min_hashes) / -(2.0**32)) / self.rate
            registers[non_empty[batch]] = np.clip(
                np.floor(1 - np.log(exponential) / math.log(self.base)),
                0,
                _MAX_REGISTER_VALUE,
            )
        return registers

    @staticmethod
    def merged(registers: np.ndarray) -> np.ndarray:
        """Merge sketches, one per row, into the sketch of their union."""
        return registers.max(axis=0)

    def size(self, registers: np.ndarray) -> np.ndarray:
        """Estimate cardinality, for sets that are only available as merged sketches."""
        mean_minimum = (self.base ** -registers.astype(float)).mean(axis=-1)
        return (1 - 1 / self.base) / (self.rate * math.log(self.base) * mean_minimum)

    def jaccard(
        self,
        n_greater: np.ndarray,
        n_less: np.ndarray,
        size: np.ndarray,
        other_size: np.ndarray,
    ) -> np.ndarray:
        """Return the maximum likelihood estimate of Jaccard similarity for two sets of the given sizes.
        `n_greater` and `n_less` count the first set's registers that are greater and less than the other's.
        """
        estimate = np.zeros(np.shape(n_greater))
        for step in 0.5 ** np.arange(1, 21):
            estimate += step * self.jaccard_reaches(
                estimate + step, n_greater, n_less, size, other_size
            )
        return estimate

    def jaccard_reaches(
        self,
        threshold: float | np.ndarray,
        n_greater: np.ndarray,
        n_less: np.ndarray,
        size: np.ndarray,
        other_size: np.ndarray,
    ) -> np.ndarray:
        """Check whether the `jaccard` estimate is at least `threshold`.

        The likelihood is unimodal, so it is enough to check the sign of its gradient at the threshold.
        """
        rel_size = size / (size + other_size)
        scale = 1 - 1 / self.base
        # The fraction of the union exclusive to a set determines the probability that its register is greater.
        only_left = rel_size - (1 - rel_size) * threshold
        only_right = 1 - rel_size - rel_size * threshold
        p_greater, p_less = (
            np.maximum(-np.log1p(-scale * x) / math.log(self.base), _EPSILON)
            for x in (only_left, only_right)
        )
        equal_term = (self.n_registers - n_greater - n_less) / np.maximum(
            1 - p_greater - p_less, _EPSILON
        )
        gradient = (
            (equal_term - n_greater / p_greater)
            * (1 - rel_size)
            / (1 - scale * only_left)
        )
        gradient += (equal_term - n_less / p_less) * rel_size / (1 - scale * only_right)
        return (threshold <= 0) | (
            (only_left >= 0) & (only_right >= 0) & (gradient >= 0)
        )

    def band_width(self, similarity: float, max_false_negative_rate: float) -> int:
        """Return the largest LSH band width, in registers, that meets the false negative rate at `similarity`."""
        widths = range(self.n_registers, 0, -1)
        return next(
            (
                w
                for w in widths
                if (1 - similarity**w) ** (self.n_registers // w)
                <= max_false_negative_rate
            ),
            1,
        )
