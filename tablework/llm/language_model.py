"""Text scoring with a causal self-attention language model trained on the corpus itself.

Texts are split into lowercase words, which are encoded as subwords using a given byte-level vocabulary. Training
runs one epoch over all training tokens, split into a few rounds: each task updates the weights on its own
partition, and Spark averages the weights across tasks before the next round.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm import arrays
from tablework.llm.attention import Adam, Network, ForwardPass, Shape
from tablework.llm.frames import repartition_if_small, utf8, with_arrow_columns
from tablework.llm.word_counts import (
    END_TOKEN,
    SLICE_BYTES,
    TOKEN_STATS_SCHEMA,
    CommonWords,
    WordCounts,
    count_words,
    split_into_slices,
)
from tablework.llm.words import join_with_spaces, split_words

_WEIGHT_PARTS = "part long, n long, weights array<float>"
_WEIGHTS_PER_PART = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Documents are split into one round per learning rate. A task with little data makes up to
    `most_passes` passes to approach `least_steps` steps of `batch_windows` windows. Up to `common_words`
    frequent words are shipped with each task as an optimization that does not affect scores.
    """

    shape: Shape = Shape()
    learning_rates: tuple[float, ...] = (0.03, 0.015)
    batch_windows: int = 320
    least_steps: int = 200
    most_passes: int = 8
    common_words: int = 1 << 19
    seed: int = 0


class SubwordEncoder:
    """Encodes words as subword ids. Each word is prefixed with a space and tokenized independently."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = dict(ranks)
        self.end_id = max(ranks.values()) + 1
        self.opens_word = np.zeros(self.end_id, bool)
        self.opens_word[
            [rank for token, rank in ranks.items() if token.startswith(b" ")]
        ] = True
        self._encoding = None

    def spell(self, words: pa.Array) -> pa.ListArray:
        if self._encoding is None:
            self._encoding = tiktoken.Encoding(
                "words", pat_str=" [^ ]*", mergeable_ranks=self.ranks, special_tokens={}
            )
        text = join_with_spaces(words)[0].tobytes().decode(errors="replace")
        ids = self._encoding.encode_to_numpy(text, disallowed_special=()).view(np.int32)
        return arrays.to_list_array(
            ids, np.append(np.flatnonzero(self.opens_word.take(ids)), len(ids))
        )


@dataclass(frozen=True)
class Alphabet:
    """Maps subword ids to network symbols, most frequent first. Every subword seen in training has its own symbol.
    Unseen subwords that do not fit share the last symbol; `log_shares` holds the log of their equal probability shares.
    """

    symbols: np.ndarray
    log_shares: np.ndarray
    symbol_counts: np.ndarray

    @classmethod
    def of(cls, subword_counts: np.ndarray, n_symbols: int) -> "Alphabet":
        frequency_ranks = np.argsort(np.argsort(-subword_counts, kind="stable"))
        symbols = np.minimum(frequency_ranks, n_symbols - 1).astype(np.int32)
        smoothed = subword_counts + 0.02
        symbol_counts = np.bincount(symbols, smoothed, n_symbols)
        return cls(
            symbols,
            np.log(smoothed / symbol_counts[symbols]).astype(np.float32),
            symbol_counts + 1,
        )


@dataclass(frozen=True)
class WindowEncoder:
    """Converts words into the network's input windows within a task. Encodings of common words are precomputed."""

    common: CommonWords
    common_spellings: pa.ListArray
    speller: SubwordEncoder
    alphabet: Alphabet
    shape: Shape

    def subwords(
        self, words: pa.Array, offsets: np.ndarray, common_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated subword ids of all texts and each text's offset into them."""
        rare_positions = np.flatnonzero(common_indices < 0)
        lookup_indices = common_indices.copy()
        lookup_indices[rare_positions] = len(self.common_spellings) + np.arange(
            len(rare_positions)
        )
        encodings = pa.concat_arrays(
            [self.common_spellings, self.speller.spell(words.take(rare_positions))]
        )
        ids_by_text = arrays.gather_and_concat_lists(encodings, lookup_indices, offsets)
        return ids_by_text.values.to_numpy().astype(np.intp), arrays.list_offsets(
            ids_by_text
        )

    def windows(
        self, subwords: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.shape.windows(
            self.alphabet.symbols.take(subwords), offsets, self.alphabet.symbols[-1]
        )

    def read(self, texts: pa.Array) -> np.ndarray:
        words, offsets = split_words(texts)
        return self.windows(*self.subwords(words, offsets, self.common.places(words)))[
            0
        ]


@dataclass(frozen=True)
class LanguageModel:
    word_counts: WordCounts
    reader: WindowEncoder
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train on the full text of every document. `ranks` is a byte-level vocabulary, as returned by `bpe.read_ranks`.

    Null texts are treated as empty (only the end token), and duplicate rows are counted each time. An empty input
    yields a near-uniform model. The weights depend slightly on how the input is partitioned.
    """
    word_counts = count_words(docs)
    subword_counts = _count_subwords(word_counts, SubwordEncoder(ranks))
    shape = training.shape.holding(np.count_nonzero(subword_counts) + 1)
    alphabet = Alphabet.of(subword_counts, shape.n_symbols)
    words, frequencies = word_counts.commonest(training.common_words)
    common_words = CommonWords(words, frequencies, word_counts.n_ends)
    encodings = SubwordEncoder(ranks).spell(words)
    reader = WindowEncoder(
        common_words, encodings, SubwordEncoder(ranks), alphabet, shape
    )

    weights = Network.initial(shape, alphabet.symbol_counts, training.seed).weights
    assigned_round = F.pmod(
        F.xxhash64("doc_id", F.octet_length("text")), len(training.learning_rates)
    )
    for round_index, rate in enumerate(training.learning_rates):
        texts = docs.filter(assigned_round == round_index).select(utf8().alias("text"))
        task_weights = texts.mapInArrow(
            partial(_train_partition, reader, weights, training, rate), _WEIGHT_PARTS
        )
        mean_weights = (
            task_weights.groupBy("part")
            .applyInArrow(_average_weights, _WEIGHT_PARTS)
            .toArrow()
            .sort_by("part")
        )
        if len(mean_weights):
            weights = (
                mean_weights["weights"].combine_chunks().flatten().to_numpy().copy()
            )
    return LanguageModel(word_counts, reader, weights)


def _average_weights(parts: pa.Table) -> pa.Table:
    """Average one part of the weight vector across tasks, weighted by each task's window count."""
    n_windows = parts["n"].to_numpy()
    mean = (
        n_windows
        @ parts["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(n_windows), -1)
        / n_windows.sum()
    )
    return pa.table(
        {
            "part": parts["part"][:1],
            "n": [n_windows.sum()],
            "weights": [mean.astype(np.float32)],
        }
    )


def _count_subwords(word_counts: WordCounts, encoder: SubwordEncoder) -> np.ndarray:
    """Count each subword id in the corpus, with the end token's count last. Each distinct word is encoded once."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(encoder.end_id, np.int64)
        for batch in batches:
            ids_by_word = encoder.spell(batch["word"])
            np.add.at(
                totals,
                ids_by_word.values.to_numpy(),
                np.repeat(batch["n"].to_numpy(), ids_by_word.value_lengths()),
            )
        yield pa.record_batch({"id": np.flatnonzero(totals), "n": totals[totals > 0]})

    words = word_counts.table.filter(F.col("word") != END_TOKEN)
    subword_counts = (
        words.mapInArrow(count_partition, "id long, n long")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.append(np.zeros(encoder.end_id), word_counts.n_ends)
    totals[subword_counts["id"].to_numpy()] = subword_counts["n"].to_numpy()
    return totals


def _train_partition(
    reader: WindowEncoder,
    weights: np.ndarray,
    training: TrainingConfig,
    rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on all windows in a partition and yield the updated weights, split into parts, with the window count."""
    _reuse_freed_memory()
    optimizer = Adam(Network(reader.shape, weights.copy()), rate)
    rng = np.random.default_rng(0)
    n_windows = 0
    for batch in filter(len, batches):
        windows = np.concatenate(
            [reader.read(texts) for texts in split_into_slices(batch["text"])]
        )
        n_steps = math.ceil(len(windows) / training.batch_windows)
        n_windows = n_windows + len(windows)
        for _ in range(
            np.clip(
                (training.least_steps - optimizer.n_steps) // n_steps,
                1,
                training.most_passes,
            )
        ):
            for minibatch_indices in np.array_split(
                rng.permutation(len(windows)), n_steps
            ):
                optimizer.step(windows.take(minibatch_indices, axis=0))
    if n_windows:
        parts = np.split(
            optimizer.network.weights,
            range(_WEIGHTS_PER_PART, len(weights), _WEIGHTS_PER_PART),
        )
        yield pa.record_batch(
            {
                "part": np.arange(len(parts)),
                "n": [n_windows] * len(parts),
                "weights": parts,
            }
        )


def score_texts(
    docs: DataFrame, model: LanguageModel, batch_windows: int = 320
) -> DataFrame:
    """Return `doc_id` and `score`, the log10 probability of the full text and its end token, for each input row.

    `n_subwords` and `n_tokens` count the text's subwords and words, both including the end token. `n_known` counts
    the tokens seen in training, and `unigram_score` is a baseline computed from word counts alone. A null or
    empty text is scored as only the end token. Other input columns are dropped.
    """
    score_fn = partial(_score_batch, model.reader, model.weights, batch_windows)
    schema = f"score double, n_subwords long, {TOKEN_STATS_SCHEMA}"
    scored_docs = with_arrow_columns(
        repartition_if_small(docs.select("doc_id", "text")),
        score_fn,
        schema,
        utf8(),
        slice_bytes=SLICE_BYTES,
    )
    return model.word_counts.with_unigram_score(scored_docs.drop("text"))


def _score_batch(
    reader: WindowEncoder, weights: np.ndarray, batch_windows: int, texts: pa.Array
) -> dict:
    _reuse_freed_memory()
    words, offsets = split_words(texts)
    common_indices = reader.common.places(words)
    subwords, subword_offsets = reader.subwords(words, offsets, common_indices)
    windows, window_offsets = reader.windows(subwords, subword_offsets)

    network = Network(reader.shape, weights)
    batches = np.array_split(windows, math.ceil(len(windows) / batch_windows))
    window_log_probs = np.concatenate(
        [
            ForwardPass(network, batch).log_probabilities().sum(axis=1)
            for batch in batches
        ]
    )
    log_shares = arrays.segment_sums(
        reader.alphabet.log_shares.take(subwords), subword_offsets, np.float64
    )
    log_shares += reader.alphabet.log_shares[-1]
    return {
        "score": (
            arrays.segment_sums(window_log_probs, window_offsets, np.float64)
            + log_shares
        )
        / math.log(10),
        "n_subwords": np.diff(subword_offsets) + 1,
        **reader.common.tally(words, offsets, common_indices),
    }


def _reuse_freed_memory() -> None:
    """Allocate and free a large block so that the C allocator retains smaller ones for reuse. Otherwise it returns
    each batch's arrays to the OS, and about 10% of the runtime is spent remapping them.
    """
    np.empty(24 << 20, np.uint8)
