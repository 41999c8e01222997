"""Exact corpus word counts and unigram scoring of texts.

Counts for a bounded number of the most frequent words are sent to every task. All other counts are looked up
with a join, which has no hot keys because each remaining word is rare.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm import arrays
from tablework.llm.frames import repartition_if_small, utf8
from tablework.llm.words import join_with_spaces, split_words
from tablework.workspace import materialize

# Every text is terminated by an end token, which is counted as the empty word.
END_TOKEN = b""
TOKEN_STATS_SCHEMA = "n_tokens long, n_known long, log_counts double, rare_words binary"
# Bytes of text to tokenize at a time, chosen so that the working arrays fit in the CPU cache.
SLICE_BYTES = 1 << 20

_SMOOTHING = 0.5
# A common word fits in a 16-byte key with at least one byte of padding. A mask per length zeroes the bytes after it.
_KEY_BYTES = 16
_KEY_MASKS = (255 * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).view(np.uint64)


class CommonWords:
    """A static hash table with one word per slot. On a collision, the less frequent word is treated as rare."""

    def __init__(self, words: pa.Array, counts: np.ndarray, n_ends: int):
        """Build the table. `words` must be sorted by descending count."""
        self.n_ends = n_ends
        self._slot_bits = (3 * len(words) + 1).bit_length()
        # Empty slots point to a trailing sentinel entry with the empty word's key and a count of zero.
        self._keys = np.vstack([_keys(words), np.zeros(2, np.uint64)])
        self._log_counts = np.log10(np.append(counts, 0) + _SMOOTHING)
        self._slots = np.full(1 << self._slot_bits, -1, np.int32)
        occupied_slots, first_indices = np.unique(
            self._slot_of(self._keys[:-1]), return_index=True
        )
        self._slots[occupied_slots] = first_indices

    def _slot_of(self, keys: np.ndarray) -> np.ndarray:
        hashes = arrays.mix_bits(keys[:, 0] + arrays.mix_bits(keys[:, 1]))
        return (hashes >> (64 - self._slot_bits)).view(np.int64)

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's index among the common words, or -1 if it is not found."""
        keys = _keys(words)
        word_indices = self._slots.take(self._slot_of(keys)).astype(np.intp)
        keys ^= self._keys.take(word_indices, axis=0)
        return np.where(keys[:, 0] | keys[:, 1], -1, word_indices)

    def tally(
        self, words: pa.Array, offsets: np.ndarray, word_indices: np.ndarray
    ) -> dict:
        """Compute the `TOKEN_STATS_SCHEMA` columns for each text.

        The sums treat only common words as known. All other words are returned in `rare_words`.
        """
        rare_indices = np.flatnonzero(word_indices < 0)
        rare_bytes, starts = join_with_spaces(words.take(rare_indices))
        rare_offsets = np.searchsorted(rare_indices, offsets)
        end_log_count = math.log10(self.n_ends + _SMOOTHING)
        return {
            "n_tokens": np.diff(offsets) + 1,
            "n_known": np.diff(offsets - rare_offsets) + (self.n_ends > 0),
            "log_counts": arrays.segment_sums(
                self._log_counts.take(word_indices), offsets, np.float64
            )
            + end_log_count,
            "rare_words": arrays.to_binary_array(rare_bytes, starts[rare_offsets]),
        }


def _keys(words: pa.Array) -> np.ndarray:
    """Pack the first 16 bytes of each word into two uint64 values, XORed so that zero padding represents spaces."""
    data, offsets = arrays.to_flat_bytes(words)
    padded = np.append(data ^ ord(" "), np.zeros(_KEY_BYTES, np.uint8))
    keys = np.ndarray(len(data) + 1, f"V{_KEY_BYTES}", padded, strides=(1,))[
        offsets[:-1]
    ].view(np.uint64)
    return keys.reshape(-1, 2) & _KEY_MASKS.take(np.diff(offsets), axis=0, mode="clip")


@dataclass(frozen=True)
class WordCounts:
    """Corpus word counts. `table` holds every `word` with its count `n`. The totals include the end token."""

    table: DataFrame
    n_tokens: int
    n_distinct: int
    n_ends: int

    def commonest(self, max_words: int) -> tuple[pa.Array, np.ndarray]:
        """Return up to `max_words` top words short enough for `CommonWords`, and their counts, by descending count."""
        short_words = self.table.filter(F.length("word").between(1, _KEY_BYTES - 1))
        histogram = (
            short_words.groupBy("n")
            .count()
            .orderBy(F.desc("n"))
            .limit(max_words + 1)
            .toArrow()
        )
        count_cutoff = (
            histogram["n"]
            .to_numpy()[np.cumsum(histogram["count"].to_numpy()) > max_words]
            .max(initial=0)
        )
        common_words = (
            short_words.filter(F.col("n") > int(count_cutoff))
            .toArrow()
            .sort_by([("n", "descending")])
        )
        return common_words["word"].combine_chunks(), common_words["n"].to_numpy()

    def with_unigram_score(self, token_stats: DataFrame) -> DataFrame:
        """Look up the rare words of rows with `TOKEN_STATS_SCHEMA` columns, update `n_known` and add
        `unigram_score`, the sum over tokens of log10((count + 0.5) / (n_tokens + 0.5 * (n_distinct + 1))).
        """
        df = materialize(
            token_stats.withColumn("row", F.monotonically_increasing_id()), "tallies"
        )
        # Decode as Latin-1 so that arbitrary bytes can be split as a string without loss.
        rare_word = F.explode(F.split(F.decode("rare_words", "ISO-8859-1"), " ")).alias(
            "word"
        )
        vocabulary = self.table.select(
            F.decode("word", "ISO-8859-1").alias("word"), "n"
        )
        rare_counts = (
            df.select("row", rare_word)
            .filter("word != ''")
            .join(vocabulary.hint("shuffle_hash"), "word")
        )
        agg_exprs = F.count("*").alias("n_rare"), F.sum(
            F.log10(F.col("n") / _SMOOTHING + 1)
        ).alias("log_rare")
        df = df.join(rare_counts.groupBy("row").agg(*agg_exprs), "row", "left").fillna(
            0, ["n_rare", "log_rare"]
        )
        log_total = math.log10(self.n_tokens + _SMOOTHING * (self.n_distinct + 1))
        score = F.col("log_counts") + F.col("log_rare") - F.col("n_tokens") * log_total
        df = df.withColumns(
            {"n_known": F.col("n_known") + F.col("n_rare"), "unigram_score": score}
        )
        return df.drop("row", "log_counts", "rare_words", "n_rare", "log_rare")


def count_words(docs: DataFrame) -> WordCounts:
    """Count the words and end tokens across all texts."""
    partial_counts = (
        repartition_if_small(docs)
        .select(utf8().alias("text"))
        .mapInArrow(_count_batch_words, "word binary, n long")
    )
    table = materialize(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    agg_exprs = (
        F.sum("n"),
        F.count("*"),
        F.sum(F.when(F.col("word") == END_TOKEN, F.col("n"))),
    )
    n_tokens, n_distinct, n_ends = (
        total or 0 for total in table.agg(*agg_exprs).first()
    )
    return WordCounts(table, n_tokens, n_distinct, n_ends)


def _count_batch_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = pa.chunked_array(
            [split_words(texts)[0] for texts in split_into_slices(batch["text"])],
            pa.binary(),
        )
        yield pa.record_batch(words.value_counts().flatten(), ["word", "n"])
        yield pa.record_batch({"word": [END_TOKEN], "n": [len(batch)]})


def split_into_slices(texts: pa.Array) -> list[pa.Array]:
    return [
        texts[text_slice]
        for text_slice in arrays.slice_by_size(
            pc.binary_length(texts).to_numpy(), SLICE_BYTES
        )
    ]
