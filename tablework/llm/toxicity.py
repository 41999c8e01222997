"""Toxicity scoring based on how much better text windows compress with a toxic dictionary than a non-toxic one.

Most words in a toxic document are non-toxic, so dictionaries trained on whole documents would differ mainly by
noise. Each Zstandard dictionary is instead trained on the discriminative excerpts of its class. The main feature is
the peak number of bytes the toxic dictionary saves over a few consecutive windows, so a single toxic paragraph is
detected even in a long text. A logistic regression on that peak and the text length, fitted on all labelled rows,
gives a calibrated probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions.hashing import deterministic_uniform
from tablework.llm import arrays
from tablework.llm.frames import (
    broadcast_if_small,
    repartition_if_small,
    unique_column_name,
    utf8,
    with_arrow_columns,
)
from tablework.llm.logistic import fit_logistic, sigmoid
from tablework.workspace import materialize

# Zstandard stores up to 63 literals uncompressed, so in a window this short only matches affect the output size.
_WINDOW_BYTES = 62
_STRIDE_BYTES = 54
_WINDOWS_PER_PEAK = 16
# A window that saves too little is stored raw. This prefix is in both dictionaries and guarantees the minimum saving.
_PRIMER = bytes(range(1, 17))
_PASSAGE_BYTES = 1024
_GRAM_BYTES = 5
_CONTEXT_BITS = 24
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """Settings for dictionary training, which samples at most `toxic_passages` and `ordinary_passages` 1 KiB passages.

    An n-gram is discriminative for a class if it is at least `least_ratio` times as frequent there as in the other
    class, with a log-likelihood ratio of at least `least_evidence`.
    """

    toxic_passages: int = 4096
    ordinary_passages: int = 12288
    dictionary_bytes: int = 16384
    least_ratio: float = 15.0
    least_evidence: float = 12.0
    seed: int = 0


@dataclass(frozen=True)
class CompressionDictionaries:
    toxic: bytes
    ordinary: bytes

    def evidence(self, texts: pa.Array) -> dict:
        """Compute each text's features: `peak` (maximum bytes saved) and `scale` (bit length of its window count)."""
        compress_toxic = _build_compressor(self.toxic).compress
        compress_non_toxic = _build_compressor(self.ordinary).compress
        peaks = []
        scales = []
        kernel = np.ones(_WINDOWS_PER_PEAK, np.int64)
        for text in map(_encode_word_prefixes, texts.to_pylist()):
            savings = np.array(
                [
                    len(compress_non_toxic(window)) - len(compress_toxic(window))
                    for window in _windows(text)
                ]
            )
            peaks.append(np.convolve(np.maximum(savings, 0), kernel).max())
            scales.append(len(savings).bit_length())
        return {"peak": np.array(peaks), "scale": np.array(scales)}


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    calibration: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            _build_feature_matrix(**self.dictionaries.evidence(texts))
            @ self.calibration
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicityTrainingSettings = ToxicityTrainingSettings(),
) -> ToxicityModel:
    """Fit a model on the documents whose `doc_id` has a `toxic` label of 0 or 1. Other and null labels are ignored.

    Conflicting labels for an id resolve to toxic. If only one class is present, every text scores close to that
    class's label. If there are no labels, every text scores 0.5.
    """
    valid_labels = labels.filter(F.col("toxic").cast("int").isin(0, 1)).groupBy(
        "doc_id"
    )
    valid_labels = materialize(
        valid_labels.agg(F.max(F.col("toxic").cast("int")).alias("toxic")), "labels"
    )
    labelled_docs = (
        repartition_if_small(docs)
        .select("doc_id", utf8().alias("text"))
        .join(broadcast_if_small(valid_labels), "doc_id")
    )
    labelled_docs = materialize(labelled_docs, "labelled")

    toxic, non_toxic = (
        _Sample(passages) for passages in _sample_passages(labelled_docs, settings)
    )
    dictionaries = CompressionDictionaries(
        toxic.dictionary(non_toxic, settings), non_toxic.dictionary(toxic, settings)
    )

    features_df = with_arrow_columns(
        labelled_docs, dictionaries.evidence, "peak long, scale long", F.col("text")
    )
    # Safe to collect: a peak is bounded by the size of its windows, so the aggregate is small for any row count.
    feature_counts = sorted(
        features_df.groupBy("peak", "scale", "toxic").count().collect()
    )
    peak, scale, label, count = np.array(feature_counts, float).reshape(-1, 4).T
    return ToxicityModel(
        dictionaries, fit_logistic(_build_feature_matrix(peak, scale), label, count)
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity`, the probability that the text is toxic, computed from the full text and no other column.

    Null and empty texts get the same score as any very short text with no compression savings.
    """
    return with_arrow_columns(
        repartition_if_small(docs),
        lambda texts: {"toxicity": model.probabilities(texts)},
        "toxicity double",
        utf8(),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the documents with toxicity below `threshold`, leaving their columns unchanged."""
    score_col = unique_column_name(docs, "toxicity")
    scored_df = with_arrow_columns(
        repartition_if_small(docs),
        lambda texts: {score_col: model.probabilities(texts)},
        f"{score_col} double",
        utf8(),
    )
    return scored_df.filter(F.col(score_col) < threshold).drop(score_col)


def _build_feature_matrix(peak: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(peak)), peak / 4, scale / 4])


def _sample_passages(
    labelled_docs: DataFrame, settings: ToxicityTrainingSettings
) -> Iterator[list[bytes]]:
    """Sample distinct passages from anywhere in the texts. Yield the toxic sample, then the non-toxic sample."""
    n_passages = F.floor(F.length("text") / _PASSAGE_BYTES).cast("int") + 1
    totals = dict(labelled_docs.groupBy("toxic").agg(F.sum(n_passages)).collect())
    exploded_df = labelled_docs.withColumn(
        "number", F.explode(F.sequence(F.lit(0), n_passages - 1))
    )
    passage = F.substring(
        "text", F.col("number") * _PASSAGE_BYTES + 1, _PASSAGE_BYTES
    ).alias("passage")
    sample_key = deterministic_uniform(["passage"], settings.seed)
    for label, max_passages in (
        (1, settings.toxic_passages),
        (0, settings.ordinary_passages),
    ):
        sampled_df = (
            exploded_df.filter(F.col("toxic") == label)
            .select(passage)
            .filter(sample_key < 1.2 * max_passages / totals.get(label, 1))
        )
        yield sampled_df.distinct().orderBy(sample_key).limit(max_passages).toArrow()[
            "passage"
        ].to_pylist()


class _Sample:
    """Sampled text for one class, with the number of distinct contexts in which each n-gram occurs.

    Counting contexts rather than occurrences prevents duplicate documents from inflating the counts.
    """

    def __init__(self, passages: Sequence[bytes]):
        self.text = b"".join(map(_encode_word_prefixes, passages))
        self._words = np.ndarray(
            len(self.text) + 16, "<u8", bytes(8) + self.text + bytes(16), strides=(1,)
        )
        keys = np.empty(len(self.text), np.uint64)
        for block in self._blocks():
            context_hashes = arrays.mix_bits(
                arrays.mix_bits(self._words[block])
                + self._words[8 + _GRAM_BYTES :][block]
            )
            keys[block] = self._grams(block) << _CONTEXT_BITS | context_hashes >> (
                64 - _CONTEXT_BITS
            )
        keys.sort()
        is_new = np.append(True, keys[1:] != keys[:-1])
        keys >>= _CONTEXT_BITS
        runs = arrays.run_offsets(keys)
        self.grams = keys[runs[:-1]]
        self.counts = np.add.reduceat(is_new, runs[:-1], dtype=np.int32)

    def _blocks(self) -> list[slice]:
        return [
            slice(start, min(start + (1 << 16), len(self.text)))
            for start in range(0, len(self.text), 1 << 16)
        ]

    def _grams(self, block: slice) -> np.ndarray:
        return self._words[8:][block] & ((1 << 8 * _GRAM_BYTES) - 1)

    def excerpts(
        self, other: "_Sample", settings: ToxicityTrainingSettings
    ) -> list[bytes]:
        """Return the spans of this sample in which every n-gram is discriminative relative to `other`."""
        ngrams, counts = self.grams[self.counts > 1], self.counts[self.counts > 1]
        left, right = (
            other.grams.searchsorted(ngrams, side) for side in ("left", "right")
        )
        expected = np.full(len(ngrams), 0.5)
        expected[left < right] += other.counts[left[left < right]]
        expected *= self.counts.sum() / max(1, other.counts.sum())
        log_likelihood_ratio = counts * np.log(counts / expected) - counts + expected
        discriminative = ngrams[
            (counts >= settings.least_ratio * expected)
            & (log_likelihood_ratio >= settings.least_evidence)
        ]

        is_discriminative = np.zeros(len(self.text), bool)
        for block in self._blocks() if len(discriminative) else ():
            ngrams = self._grams(block)
            is_discriminative[block] = (
                discriminative.take(discriminative.searchsorted(ngrams), mode="clip")
                == ngrams
            )
        return [
            self.text[start : stop + _GRAM_BYTES - 1] + b"\0"
            for start, stop in zip(*arrays.find_true_runs(is_discriminative))
        ]

    def dictionary(self, other: "_Sample", settings: ToxicityTrainingSettings) -> bytes:
        excerpts = self.excerpts(other, settings)
        try:
            return zstandard.train_dictionary(
                settings.dictionary_bytes, excerpts, k=64, d=6, split_point=1
            ).as_bytes()
        except zstandard.ZstdError:
            # Too few excerpts to train on, so fall back to concatenating the distinct excerpts.
            return b"".join(sorted(set(excerpts)))


def _encode_word_prefixes(text: bytes) -> bytes:
    """Lowercase the text, strip punctuation and replace each byte with the prefix sum of its word's bytes.

    This anchors matches at word starts, so a non-toxic word does not match on an inner substring shared with a toxic
    one. The sum resets at each character of three or more bytes, since most such scripts have no word delimiters.
    """
    words = (
        text.decode(errors="ignore")
        .lower()
        .encode()
        .translate(_PUNCTUATION_TO_SPACE)
        .split()
    )
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    sums = np.cumsum(data, dtype=np.uint8)
    starts = np.flatnonzero((data == ord(" ")) | (data >= 0xE0))
    return (
        sums - np.repeat(sums[starts] - data[starts], np.diff(starts, append=len(data)))
    ).tobytes()


def _windows(text: bytes) -> Iterator[bytes]:
    starts = range(0, max(1, len(text) - _WINDOW_BYTES + _STRIDE_BYTES), _STRIDE_BYTES)
    return (_PRIMER + text[start : start + _WINDOW_BYTES] for start in starts)


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that uses the dictionary as raw content.

    Entropy tables are ignored so that text found in neither dictionary costs the same with both.
    """
    raw_dict = zstandard.ZstdCompressionDict(
        bytes(8) + dictionary + _PRIMER, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(
        window_log=max(15, len(raw_dict).bit_length()),
        hash_log=16,
        chain_log=15,
        search_log=3,
        min_match=6,
        strategy=zstandard.STRATEGY_GREEDY,
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)
