"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each byte n-gram gets a rolling hash, and each window of n-grams selects its minimizer: the smallest hash, rightmost
on ties. Two texts that share a full window therefore share a minimizer, whose positions locate the match.
"""

import base64
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.llm import arrays
from tablework.llm.frames import repartition_if_small, utf8, with_arrow_columns
from tablework.llm.minimizers import (
    MAX_WINDOW_BYTES,
    ngram_hashes,
    rightmost_minima,
    iter_window_minimizers,
)

# A fingerprint is a text's minimizers in this record layout, ordered by position and Base64-encoded.
FINGERPRINT_DTYPE = np.dtype([("hash", "<u4"), ("position", "<u4")])


@dataclass(frozen=True)
class Winnowing:
    """Fingerprinter that detects all matches of at least `guarantee_bytes` and none shorter than `gram_bytes`."""

    gram_bytes: int = 20
    guarantee_bytes: int = 50

    def __post_init__(self):
        if not 1 <= self.gram_bytes <= self.guarantee_bytes <= MAX_WINDOW_BYTES:
            raise ValueError(
                f"need 1 <= gram_bytes <= guarantee_bytes <= {MAX_WINDOW_BYTES}"
            )

    def marks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return flat arrays of minimizer hashes and byte positions, and each text's offset into them."""
        data, offsets = arrays.to_flat_bytes(texts)
        lengths = np.diff(offsets)
        short_ids = np.flatnonzero((lengths > 0) & (lengths < self.guarantee_bytes))
        short_minimizers = np.array(
            [self._only_mark(data[offsets[i] : offsets[i + 1]]) for i in short_ids],
            "u8, i8",
        )
        blocks = iter_window_minimizers(
            data, offsets, self.gram_bytes, self.guarantee_bytes
        )
        chunks = [
            (short_ids, short_minimizers["f0"], short_minimizers["f1"]),
            *((block.text, block.hash, block.position) for block in blocks),
        ]
        text_ids, hashes, positions = map(np.concatenate, zip(*chunks))

        distinct = arrays.run_offsets(text_ids, positions)[:-1]
        order = distinct[np.argsort(text_ids[distinct], kind="stable")]
        return (
            hashes[order],
            positions[order],
            np.searchsorted(text_ids[order], np.arange(len(offsets))),
        )

    def _only_mark(self, text: np.ndarray) -> tuple[int, int]:
        hashes = ngram_hashes(text, min(self.gram_bytes, len(text)))
        position = rightmost_minima(hashes, len(hashes))[0]
        return hashes[position], position

    def fingerprints(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's minimizers as an array of `FINGERPRINT_DTYPE` records."""
        hashes, positions, offsets = self.marks(texts)
        records = np.empty(len(hashes), FINGERPRINT_DTYPE)
        records["hash"], records["position"] = hashes, positions
        return np.split(records, offsets[1:-1])


def with_fingerprints(
    docs: DataFrame,
    comparison_cols: Mapping[str, Column] | None = None,
    winnowing: Winnowing = Winnowing(),
) -> DataFrame:
    """Add the text's `fingerprint`, plus `<name>_fingerprint` and `near_<name>` for each comparison column.

    `near_<name>` is the Jaccard similarity of the minimizer hashes. A text shorter than `guarantee_bytes` is
    treated as one window with one minimizer. Null and empty texts get an empty fingerprint, which has
    similarity 1 to another empty fingerprint and 0 to any other.
    """
    other_cols = dict(comparison_cols or {})
    names = list(other_cols)

    def compare_fingerprints(texts: pa.Array, *other_texts: pa.Array) -> dict:
        fingerprints = winnowing.fingerprints(texts)
        hash_sets = [arrays.sorted_distinct(marks["hash"]) for marks in fingerprints]
        results = {"fingerprint": list(map(base64.b64encode, fingerprints))}
        for name, other_fingerprints in zip(
            names, map(winnowing.fingerprints, other_texts)
        ):
            results[f"{name}_fingerprint"] = list(
                map(base64.b64encode, other_fingerprints)
            )
            results[f"near_{name}"] = list(
                map(_jaccard_similarity, hash_sets, other_fingerprints)
            )
        return results

    schema = ", ".join(
        [
            "fingerprint string",
            *(f"{name}_fingerprint string, near_{name} double" for name in names),
        ]
    )
    return with_arrow_columns(
        docs, compare_fingerprints, schema, utf8(), *map(utf8, other_cols.values())
    )


def _jaccard_similarity(hashes: np.ndarray, marks: np.ndarray) -> float:
    other_hashes = arrays.sorted_distinct(marks["hash"])
    union_size = len(arrays.sorted_distinct(np.concatenate([hashes, other_hashes])))
    return (
        (len(hashes) + len(other_hashes) - union_size) / union_size
        if union_size
        else 1.0
    )


def build_fingerprint_index(
    docs: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Return `doc_id`, `hash` and byte `position` for every minimizer. Join on `hash` to find shared passages.

    Hashes keep all 64 bits to limit collisions across a whole corpus. Null and empty texts produce no rows.
    """

    def compute_minimizers(texts: pa.Array) -> dict:
        hashes, positions, offsets = winnowing.marks(texts)
        marks = pa.StructArray.from_arrays(
            [hashes.view(np.int64), positions], ["hash", "position"]
        )
        return {"marks": arrays.to_list_array(marks, offsets)}

    minimizers_df = with_arrow_columns(
        repartition_if_small(docs),
        compute_minimizers,
        "marks array<struct<hash: long, position: long>>",
        utf8(),
    )
    return minimizers_df.select("doc_id", F.inline_outer("marks")).filter(
        F.col("position").isNotNull()
    )
