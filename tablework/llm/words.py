"""Vectorized tokenization and shingling. Words are split on ASCII whitespace, and only A-Z are lowercased."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablework.llm import arrays


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts, and each text's offset into it."""
    trimmed = pc.ascii_trim_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    # Filter out empty texts, which would otherwise be split into one empty word.
    has_words = pc.binary_length(trimmed).to_numpy() > 0
    words = pc.ascii_split_whitespace(trimmed.filter(has_words))
    offsets = arrays.list_offsets(words)[arrays.lengths_to_offsets(has_words)]
    return words.flatten().view(pa.binary()), offsets


def join_with_spaces(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the words with a space before each, and return the bytes and the offsets of those spaces."""
    data, offsets = arrays.to_flat_bytes(words)
    return np.insert(data, offsets[:-1], ord(" ")), offsets + np.arange(len(offsets))


def compute_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of `n_words` words.

    A text with fewer words produces a single shingle of all its words. A text with no words produces none.
    """
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    hashes = arrays.hash_binary_values(encoded.dictionary).take(
        encoded.indices.to_numpy()
    )
    shingles = _hash_ngrams(hashes, n_words)
    return [
        (
            arrays.sorted_distinct(shingles[start : stop - n_words + 1])
            if stop - start >= n_words
            else _hash_ngrams(hashes[start:stop], stop - start)
        )
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist())
    ]


def _hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    combined = hashes
    for offset in range(1, length):
        combined = arrays.mix_bits(combined[:-1]) + hashes[offset:]
    return arrays.mix_bits(combined)
