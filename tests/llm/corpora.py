"""Synthetic texts and tables for tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = (
    "ba be bi do du fa ge hi ka ko la li me mu na no pe ra ri sa so ta tu ve".split()
)

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMN_NAMES = "doc id_key text_key _results _windows suspects cleared node digest stream bucket size count".split()


def words(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(words(seed, n_words, syllables))


def edge_case_documents() -> list[tuple]:
    """Return `(doc_id, text, lang, source, n_chars)` rows covering nulls, extreme values, ties and duplicates."""
    texts = [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "12345 !!!"),
        (5, generate_text(5, 60)),
        (5, generate_text(5, 60)),
        (6, generate_text(6, 70)),
        (6, generate_text(7, 70)),
        (None, generate_text(8, 80)),
        (None, None),
        (7, generate_text(9, 40_000)),
        (8, "a" * 3000),
        (9, "Größe 語 😀 é\x00 " * 40),
        (10, "one"),
        (11, "ONE"),
        (-(2**63), generate_text(10, 90)),
        (2**63 - 1, generate_text(10, 90)),
    ]
    langs = ["en", None, "de", "fr"]
    sources = ["web", "books", None]
    return [
        (doc_id, text, langs[i % 4], sources[i % 3], i % 2 and None)
        for i, (doc_id, text) in enumerate(texts)
    ]


def binary(texts: list[str | bytes]) -> pa.Array:
    return pa.array(texts, pa.binary())


def read_stored_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
