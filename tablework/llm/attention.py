"""A small causal self-attention network in NumPy, with backpropagation.

A single head attends over a window, using a learned relative position bias instead of position embeddings. Its
output is added to the token's embedding and feeds a hierarchical softmax that predicts the next symbol: first a
class, then a member of that class. For rare symbols the member is a group, and a third level selects a leaf in it.
Every softmax uses base 2, because NumPy computes `exp2` several times faster than `exp`.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tablework.llm import arrays

PADDING = -1
# Bounding the exponents keeps every softmax within float32 range without having to subtract its maximum.
_MOST_AFFINITY, _MOST_LOGIT = 30.0, 120.0
_LN_2 = math.log(2)
_BLOCK_TARGETS, _BLOCK_WEIGHTS = 960, 1 << 15


@dataclass(frozen=True)
class Shape:
    """Network and window dimensions.

    Each window predicts `stride` symbols and starts `overlap` symbols earlier to give the first target context.
    There are `n_classes` classes with `n_classes` members each. The last eighth of the members are groups of
    `n_leaves` symbols; the rest are single symbols. Each symbol has an embedding of size `width`, which must be even.
    """

    width: int = 16
    overlap: int = 8
    stride: int = 24
    n_classes: int = 32
    n_leaves: int = 1

    @property
    def n_groups(self) -> int:
        return max(1, self.n_classes**2 // 8)

    @property
    def n_single(self) -> int:
        return self.n_classes**2 - self.n_groups

    @property
    def n_symbols(self) -> int:
        return self.n_single + self.n_groups * self.n_leaves

    def holding(self, n_symbols: int) -> "Shape":
        """Return a copy with enough leaves for `n_symbols`. Symbols after the single ones are grouped round-robin."""
        return replace(
            self,
            n_leaves=max(1, math.ceil((n_symbols - self.n_single) / self.n_groups)),
        )

    def windows(
        self, symbols: np.ndarray, offsets: np.ndarray, boundary: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build sliding windows in which every symbol, and the `boundary` after each text, is a target exactly once.

        A window's targets are its last `stride` symbols, and its inputs are all but its last symbol. Each text is
        left-padded with `boundary` and right-padded with `PADDING`. Also returns each text's offset into the windows.
        """
        lengths = np.diff(offsets)
        n_prefix = self.overlap + 1
        n_windows = lengths // self.stride + 1
        sizes = np.column_stack(
            np.broadcast_arrays(
                n_prefix, lengths, 1, n_windows * self.stride - lengths - 1
            )
        ).ravel()
        padded = np.repeat(
            np.tile(np.int32([boundary, 0, boundary, PADDING]), len(lengths)), sizes
        )
        padded[np.repeat(np.tile([False, True, False, False], len(lengths)), sizes)] = (
            symbols
        )
        window_offsets = arrays.lengths_to_offsets(n_windows)
        starts = (
            np.arange(window_offsets[-1]) * self.stride
            + arrays.segment_ids(window_offsets) * n_prefix
        )
        return (
            np.lib.stride_tricks.sliding_window_view(padded, n_prefix + self.stride)[
                starts
            ],
            window_offsets,
        )


class Network:
    """Model weights, stored as one flat vector for updates and averaging, with a named view per parameter."""

    def __init__(self, shape: Shape, weights: np.ndarray | None = None):
        width = shape.width
        n_classes = shape.n_classes
        seq_len = shape.overlap + shape.stride
        layout = [
            (shape.n_symbols, width),
            (width, width),
            (width, width),
            (seq_len,),
            (1 + n_classes, n_classes, width),
        ]
        layout.append((shape.n_groups, width, shape.n_leaves))
        ends = np.cumsum([math.prod(dims) for dims in layout])
        self.shape = shape
        self.weights = np.zeros(ends[-1], np.float32) if weights is None else weights
        views = [
            chunk.reshape(dims)
            for chunk, dims in zip(np.split(self.weights, ends), layout)
        ]
        (
            self.embedding,
            self.query,
            self.value,
            self.distance_bias,
            self.output,
            self.leaves,
        ) = views
        self.distances = np.arange(shape.overlap, seq_len)[:, None] - np.arange(seq_len)

    @classmethod
    def initial(cls, shape: Shape, symbol_counts: np.ndarray, seed: int) -> "Network":
        """Initialize random weights that attend mostly to recent symbols and predict the unigram distribution."""
        network = cls(shape)
        rng = np.random.default_rng(seed)
        network.weights[:] = rng.normal(0, 0.02, len(network.weights))
        network.embedding[:] = rng.normal(0, 0.3, network.embedding.shape)
        network.value[:] = rng.normal(0, shape.width**-0.5, network.value.shape)
        network.distance_bias[:] = -2 * np.log2(
            1 + np.abs(np.arange(len(network.distance_bias)) - 1)
        )
        # Rare symbols get too few updates to recover from random initialization, so start them at zero.
        network.embedding[shape.n_classes**2 :] = 0
        by_group = symbol_counts[shape.n_single :].reshape(shape.n_leaves, -1).T
        network.leaves[:, 0] = np.log2(
            by_group / np.sqrt(by_group.max(axis=1) * by_group.min(axis=1))[:, None]
        )
        by_class = np.append(
            symbol_counts[: shape.n_single], by_group.sum(axis=1)
        ).reshape(shape.n_classes, -1)
        log_counts = np.log2(np.vstack([by_class.sum(axis=1), by_class]))
        network.output[:, :, 0] = log_counts - log_counts.mean(axis=1, keepdims=True)
        network.keep_in_bounds()
        return network

    def keep_in_bounds(self) -> None:
        for weights in (self.output, self.leaves):
            np.clip(
                weights,
                -_MOST_LOGIT / self.shape.width,
                _MOST_LOGIT / self.shape.width,
                out=weights,
            )
        np.clip(
            self.distance_bias, -_MOST_AFFINITY, _MOST_AFFINITY, out=self.distance_bias
        )


class _HierarchicalSoftmaxBlock(NamedTuple):
    """Softmax intermediates for a `block` of targets.

    `runs` lists the runs of targets that share a class. `odds` has one row of unnormalized probabilities per target:
    all classes, then the members of the target's class. `totals` holds the normalizers of both levels, and `chosen`
    holds the targets' indices into the flattened `odds`.
    """

    block: slice
    runs: list[tuple[int, slice]]
    odds: np.ndarray
    totals: np.ndarray
    chosen: np.ndarray


class ForwardPass:
    """A forward pass over a batch of windows that caches the activations needed for backpropagation.

    Matrix products are computed per window or in short runs, which BLAS handles without copying its operands.
    """

    def __init__(self, network: Network, windows: np.ndarray):
        shape = network.shape
        self.network = network
        self.inputs = windows[:, :-1].clip(min=0).astype(np.intp)
        self.seen = network.embedding.take(self.inputs, axis=0)
        self.keys, self.own = (
            self.seen.swapaxes(1, 2).copy(),
            self.seen[:, shape.overlap :],
        )
        self.queries = self.own @ network.query

        self.attention = attention = self.queries @ self.keys
        np.exp2(
            attention.clip(-_MOST_AFFINITY, _MOST_AFFINITY, out=attention),
            out=attention,
        )
        attention *= np.exp2(network.distance_bias)[network.distances] * (
            network.distances >= 0
        )
        self.scale = 1 / _row_sums(attention)
        self.context = attention @ self.seen
        self.context *= self.scale
        hidden = self.context @ network.value
        hidden += self.own
        self._sort(
            np.tanh(hidden, out=hidden).reshape(-1, shape.width),
            windows[:, -shape.stride :].ravel(),
        )

    def _sort(self, hidden: np.ndarray, targets: np.ndarray) -> None:
        """Sort the targets by class so that one matrix product per run gives both class and member logits."""
        output = self.network.output
        shape = self.network.shape
        leaves, groups = np.divmod(targets - shape.n_single, shape.n_groups)
        members = np.where(leaves < 0, targets, shape.n_single + groups).astype(
            np.int16
        )
        self.order = members.argsort(kind="stable")[
            np.count_nonzero(targets == PADDING) :
        ]
        self.hidden, members = hidden.take(self.order, axis=0), members.take(self.order)
        self.hidden[:, 0] = 1  # Constant input for the bias terms
        self.classes, self.groups = members // shape.n_classes, members - shape.n_single
        self.columns = np.stack(
            [self.classes, members - (self.classes - 1) * shape.n_classes]
        )
        self.leaf_columns = leaves.take(self.order)
        self.both_steps = np.concatenate(
            np.broadcast_arrays(output[:1], output[1:]), axis=1
        )

    def _softmaxes(self) -> Iterator[_HierarchicalSoftmaxBlock]:
        """Yield the class and member softmaxes per block of sorted targets, reusing one buffer for cache locality."""
        weights = self.both_steps.swapaxes(1, 2).copy()
        n_classes = self.network.shape.n_classes
        buffer = np.empty((_BLOCK_TARGETS, 2 * n_classes), np.float32)
        row_starts = np.arange(0, buffer.size, 2 * n_classes)
        for block in (
            slice(start, start + _BLOCK_TARGETS)
            for start in range(0, len(self.order), _BLOCK_TARGETS)
        ):
            hidden = self.hidden[block]
            runs = _find_runs(self.classes[block])
            scores = buffer[: len(hidden)]
            for class_id, run in runs:
                np.dot(hidden[run], weights[class_id], scores[run])
            totals = _row_sums(np.exp2(scores, out=scores).reshape(-1, n_classes))
            yield _HierarchicalSoftmaxBlock(
                block,
                runs,
                scores,
                totals,
                self.columns[:, block] + row_starts[: len(scores)],
            )

    def _leaf_softmaxes(self) -> Iterator[_HierarchicalSoftmaxBlock]:
        """Yield the leaf softmaxes like `_softmaxes`, with one run per group. Targets that have a leaf sort last."""
        leaves = self.network.leaves
        buffer = np.empty((_BLOCK_TARGETS, leaves.shape[2]), np.float32)
        row_starts = np.arange(0, buffer.size, leaves.shape[2])
        for start in range(
            self.groups.searchsorted(0), len(self.order), _BLOCK_TARGETS
        ):
            block = slice(start, start + _BLOCK_TARGETS)
            hidden = self.hidden[block]
            runs = _find_runs(self.groups[block])
            scores = buffer[: len(hidden)]
            for group_id, run in runs:
                np.dot(hidden[run], leaves[group_id], scores[run])
            totals = _row_sums(np.exp2(scores, out=scores))
            yield _HierarchicalSoftmaxBlock(
                block,
                runs,
                scores,
                totals,
                self.leaf_columns[block] + row_starts[: len(scores)],
            )

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of each target, one row per window, with zeros for padding."""
        log_probs = np.zeros(self.scale.size, np.float32)
        for block, _, scores, totals, target_indices in self._softmaxes():
            class_log_probs, member_log_probs = (
                np.log(scores.take(target_indices)) - np.log(totals).reshape(-1, 2).T
            )
            log_probs[self.order[block]] = class_log_probs + member_log_probs
        for block, _, scores, totals, target_indices in self._leaf_softmaxes():
            log_probs[self.order[block]] += (
                np.log(scores.take(target_indices)) - np.log(totals).ravel()
            )
        return log_probs.reshape(len(self.scale), -1)

    def gradient(self) -> np.ndarray:
        """Compute the gradient of the cross-entropy loss summed over the targets.

        This overwrites the cached activations, so the forward pass cannot be reused.
        """
        network, shape = self.network, self.network.shape
        gradient = Network(shape)
        d_hidden = self._through_output(gradient).reshape(self.queries.shape)
        gradient.value[:] = _sum_over_windows(self.context.swapaxes(1, 2) @ d_hidden)

        d_context = d_hidden @ network.value.T.copy()
        d_context *= self.scale
        self.context *= d_context
        d_scores = d_context @ self.keys
        d_scores -= _row_sums(self.context)
        d_scores *= self.attention
        d_position_bias = _sum_over_windows(d_scores).ravel()
        gradient.distance_bias[:] = _LN_2 * np.bincount(
            network.distances.clip(min=0).ravel(), d_position_bias
        )

        d_queries = np.matmul(d_scores, self.seen, out=self.context)
        gradient.query[:] = _LN_2 * _sum_over_windows(
            self.own.swapaxes(1, 2) @ d_queries
        )
        d_embeddings = np.matmul(
            self.attention.swapaxes(1, 2), d_context, out=self.seen
        )
        self.queries *= _LN_2
        d_embeddings += np.matmul(
            d_scores.swapaxes(1, 2),
            self.queries,
            out=self.keys.reshape(d_embeddings.shape),
        )
        d_hidden += np.matmul(
            d_queries, (_LN_2 * network.query).T.copy(), out=self.queries
        )
        d_embeddings[:, shape.overlap :] += d_hidden
        # View the rows as complex64 so the scatter-add processes two floats at a time.
        sums, updates = (
            grad.reshape(-1).view(np.complex64)
            for grad in (gradient.embedding, d_embeddings)
        )
        np.add.at(
            sums,
            np.arange(len(sums))
            .reshape(shape.n_symbols, -1)
            .take(self.inputs, axis=0)
            .ravel(),
            updates,
        )
        return gradient.weights

    def _through_output(self, gradient: Network) -> np.ndarray:
        hidden = self.hidden
        n_classes = self.network.shape.n_classes
        # Padding positions index the extra last row, which stays zero.
        d_sorted = np.zeros((len(hidden) + 1, hidden.shape[1]), np.float32)
        d_weights = np.zeros_like(self.both_steps)
        level_mask = np.repeat(np.eye(2, dtype=np.float32), n_classes, axis=1)
        for block, runs, d_logits, totals, target_indices in self._softmaxes():
            d_logits *= np.dot(_LN_2 / totals.reshape(-1, 2), level_mask)
            d_logits.reshape(-1)[target_indices] -= _LN_2
            inputs = hidden[block]
            d_inputs = d_sorted[:-1][block]
            for class_id, run in runs:
                np.dot(d_logits[run], self.both_steps[class_id], d_inputs[run])
                d_weights[class_id] += np.dot(d_logits[run].T, inputs[run])
        for block, runs, d_logits, totals, target_indices in self._leaf_softmaxes():
            d_logits *= _LN_2 / totals
            d_logits.reshape(-1)[target_indices] -= _LN_2
            inputs = hidden[block]
            d_inputs = np.empty_like(hidden[block])
            for group_id, run in runs:
                np.dot(d_logits[run], self.network.leaves[group_id].T, d_inputs[run])
                gradient.leaves[group_id] += np.dot(inputs[run].T, d_logits[run])
            d_sorted[:-1][block] += d_inputs
        d_sorted[:-1] *= 1 - hidden * hidden
        gradient.output[0], gradient.output[1:] = (
            d_weights[:, :n_classes].sum(axis=0),
            d_weights[:, n_classes:],
        )
        inverse_order = np.full(self.scale.size, len(hidden))
        inverse_order[self.order] = np.arange(len(hidden))
        return d_sorted.take(inverse_order, axis=0)


def _find_runs(values: np.ndarray) -> list[tuple[int, slice]]:
    boundaries = [
        0,
        *((values[1:] != values[:-1]).nonzero()[0] + 1).tolist(),
        len(values),
    ]
    return [(values[start], slice(start, stop)) for start, stop in pairwise(boundaries)]


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Compute `values.sum(axis=-1, keepdims=True)` as a matrix-vector product, which is much faster for short rows."""
    *leading_dims, row_length = values.shape
    return (values.reshape(-1, row_length) @ np.ones(row_length, np.float32)).reshape(
        *leading_dims, 1
    )


def _sum_over_windows(values: np.ndarray) -> np.ndarray:
    return (np.ones(len(values), np.float32) @ values.reshape(len(values), -1)).reshape(
        values.shape[1:]
    )


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015), which scales updates by running moments of the gradient."""

    def __init__(self, network: Network, learning_rate: float):
        self.network = network
        self.learning_rate = learning_rate
        self.n_steps = 0
        self.mean = np.zeros_like(network.weights)
        self.square = np.zeros_like(network.weights)

    def step(self, windows: np.ndarray) -> None:
        gradient = ForwardPass(self.network, windows).gradient()
        self.n_steps += 1
        step_size = (
            self.learning_rate
            * math.sqrt(1 - 0.99**self.n_steps)
            / (1 - 0.9**self.n_steps)
        )
        for block in (
            slice(start, start + _BLOCK_WEIGHTS)
            for start in range(0, len(gradient), _BLOCK_WEIGHTS)
        ):
            # The epsilon keeps the moments of unused weights from decaying into slow subnormal numbers.
            grad = gradient[block] + 1e-12
            first_moment = self.mean[block]
            second_moment = self.square[block]
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            self.network.weights[block] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-3)
            )
        self.network.keep_in_bounds()
