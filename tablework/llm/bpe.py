"""Byte-level BPE encoding and decoding using a pretrained vocabulary of token ranks.

Each task batches several megabytes of text, deduplicates the words and applies the merges to all of them at
once. Encoding runs within the input partitions and requires no shuffle.
"""

import base64
import os
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm import arrays
from tablework.llm.frames import utf8, with_arrow_columns
from tablework.llm.merge_replay import Merges, apply_merges

# Pre-tokenization pattern used by byte-level vocabularies. Each matched word is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

_IS_NON_SPACE_END_BYTE = np.ones(256, bool)
_IS_NON_SPACE_END_BYTE[
    [
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ]
] = False
_POOL_BYTES = 12 << 20
_SEGMENTS_PER_BATCH = 1 << 14


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a file with one Base64 token and rank per line. Defaults to the multilingual file in TOKENIZER_DIR."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: `tokens` indexed by id, the 256 single-byte ids, the merges and the pre-tokenization pattern."""

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: Merges
    pattern: str

    @classmethod
    def of(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        byte_ids = [ranks.get(bytes([value])) for value in range(256)]
        if None in byte_ids:
            raise ValueError(
                f"the vocabulary has no token for the byte {byte_ids.index(None)}"
            )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )
        return cls(tokens, np.array(byte_ids, np.int32), Merges.of(ranks), pattern)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Invalid UTF-8 bytes are treated as punctuation, so they survive a round trip."""
        segments, segment_offsets = self._stretches(texts)
        words, word_offsets = self._split(segments.dictionary)
        words = words.dictionary_encode()
        # Merging uses NumPy while the surrounding steps use Arrow, and neither reuses memory freed by the other.
        arrays.release_memory()
        ids_by_word = self._encode_words(words.dictionary)
        arrays.release_memory()
        ids_by_segment = arrays.gather_and_concat_lists(
            ids_by_word, words.indices, word_offsets
        )
        return arrays.gather_and_concat_lists(
            ids_by_segment, segments.indices, segment_offsets
        )

    def _stretches(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split at safe boundaries and return the dictionary-encoded segments and each text's offset into them."""
        data, offsets = arrays.to_flat_bytes(texts)
        boundaries = self._safe_cuts(data, offsets)
        return arrays.to_binary_array(
            data, boundaries
        ).dictionary_encode(), np.searchsorted(boundaries, offsets)

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return byte offsets that no word crosses, so the pattern only has to run once per distinct segment."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.pattern == SPLIT_PATTERN:
            whitespace_indices = np.flatnonzero(
                (data == ord(" ")) | (data == ord("\n"))
            )
            is_boundary[whitespace_indices] = _IS_NON_SPACE_END_BYTE[
                data[whitespace_indices - 1]
            ]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _split(self, segments: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words and each segment's offset into them. Only one batch at a time is held as Python objects."""
        find_words = regex.compile(self.pattern).findall
        chunks = []
        word_counts = []
        for start in range(0, len(segments), _SEGMENTS_PER_BATCH):
            words = []
            for segment in segments.slice(start, _SEGMENTS_PER_BATCH).to_numpy(
                zero_copy_only=False
            ):
                matches = find_words(segment.decode("utf-8", "surrogateescape"))
                word_counts.append(len(matches))
                words += [word.encode("utf-8", "surrogateescape") for word in matches]
            chunks.append(pa.array(words, pa.binary()))
        return pa.chunked_array(
            chunks, pa.binary()
        ).combine_chunks(), arrays.lengths_to_offsets(word_counts)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Map in-vocabulary words directly to their token id, and apply BPE merges to the bytes of the rest."""
        data, offsets = arrays.to_flat_bytes(words)
        word_ids = pc.index_in(words, self.tokens).fill_null(-1).to_numpy()
        lengths = np.where(word_ids >= 0, 1, np.diff(offsets))
        data = data[
            arrays.ranges_to_mask(offsets[:-1], offsets[:-1] + lengths, len(data))
        ]
        token_ids = self.byte_ids[data]
        offsets = arrays.lengths_to_offsets(lengths)
        token_ids[offsets[:-1][word_ids >= 0]] = word_ids[word_ids >= 0]
        return arrays.to_list_array(*apply_merges(self.merges, token_ids, offsets))

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = self.tokens.take(token_ids.flatten())
        if tokens.null_count:
            raise IndexError("an id is null or not in the vocabulary")
        data, offsets = arrays.to_flat_bytes(tokens)
        return arrays.to_binary_array(data, offsets[arrays.list_offsets(token_ids)])


def with_token_ids(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Add a `token_ids` column. If `round_trip` is set, also add the `decoded` bytes in the same pass.

    No special tokens are used. A null or empty text yields an empty list. Row order is preserved.
    """

    def encode(texts: pa.Array) -> dict:
        token_ids = vocabulary.encode(texts)
        return {
            "token_ids": token_ids,
            "decoded": vocabulary.decode(token_ids) if round_trip else None,
        }

    schema = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )
    return with_arrow_columns(docs, encode, schema, utf8(), slice_bytes=_POOL_BYTES)


def with_decoded(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a `decoded` column. A null list yields empty bytes; a null or unknown id raises."""

    def decode(token_ids: pa.ListArray) -> dict:
        return {"decoded": vocabulary.decode(token_ids)}

    return with_arrow_columns(df, decode, "decoded binary", F.col("token_ids"))
