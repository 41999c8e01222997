import base64

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablework.llm.minimizers import POSITION_BITS, ngram_hashes
from tablework.llm.winnowing import (
    FINGERPRINT_DTYPE,
    Winnowing,
    build_fingerprint_index,
    with_fingerprints,
)
from tests.llm.corpora import binary, edge_case_documents, generate_text


def brute_force_fingerprint_positions(text: bytes, winnowing: Winnowing) -> list[int]:
    """Return the positions selected by winnowing: the rightmost minimum hash in each window."""
    if not text:
        return []
    gram_bytes = min(winnowing.gram_bytes, len(text))
    hashes = (
        ngram_hashes(np.frombuffer(text, np.uint8), gram_bytes) >> POSITION_BITS
    ).tolist()
    width = min(winnowing.guarantee_bytes - winnowing.gram_bytes + 1, len(hashes))
    windows = (range(start, start + width) for start in range(len(hashes) - width + 1))
    return sorted({min(reversed(window), key=hashes.__getitem__) for window in windows})


def assert_matches_brute_force(texts, winnowing):
    actual = [
        fingerprint["position"].tolist()
        for fingerprint in winnowing.fingerprints(binary(texts))
    ]
    assert actual == [
        brute_force_fingerprint_positions(text.encode(), winnowing) for text in texts
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abé", max_size=40), min_size=1, max_size=6),
    st.integers(1, 5),
    st.integers(0, 6),
)
def test_selects_rightmost_minimum_in_each_window(texts, gram_bytes, extra_bytes):
    assert_matches_brute_force(texts, Winnowing(gram_bytes, gram_bytes + extra_bytes))


def test_handles_texts_longer_than_a_block():
    assert_matches_brute_force(
        [generate_text(1, 9000), "", "z" * 70_000, generate_text(2, 15_000)],
        Winnowing(),
    )


def test_rolling_hash_equals_standalone_ngram_hash():
    data = np.frombuffer(generate_text(1, 30).encode(), np.uint8)
    assert ngram_hashes(data, 21).tolist() == [
        ngram_hashes(data[i : i + 21], 21)[0] for i in range(len(data) - 20)
    ]


def test_locates_every_match_of_guaranteed_length(documents):
    passages = [generate_text(seed, 30)[:50] for seed in range(40)]
    texts = [
        f"{generate_text(100 + n, 5 + n)}|{passage}|{generate_text(200 + n, 20)}"
        for n, passage in enumerate(passages * 2)
    ]
    index_df = build_fingerprint_index(documents(texts))
    pairs = (
        index_df.toDF("a", "hash", "in_a")
        .join(index_df.toDF("b", "hash", "in_b"), "hash")
        .filter("a < b")
        .collect()
    )
    assert {(pair.a, pair.b) for pair in pairs} == {(n, n + 40) for n in range(40)}
    assert all(
        texts[pair.a][pair.in_a :][:20] == texts[pair.b][pair.in_b :][:20]
        for pair in pairs
    )


def test_similarity_reflects_text_overlap(documents):
    first = generate_text(1, 2000)
    second = generate_text(2, 2000)
    other = generate_text(3, 2000)
    versions = {
        "same": F.col("text"),
        "half": F.lit(first + other),
        "other": F.lit(other),
        "null": F.lit(None),
    }
    row = with_fingerprints(documents([first + second]), versions).first()
    assert (row.near_same, row.near_half, row.near_other, row.near_null) == (
        1,
        pytest.approx(1 / 3, abs=0.04),
        0,
        0,
    )
    assert row.fingerprint == row.same_fingerprint


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = with_fingerprints(odd_docs, {"same": F.col("text")}).collect()
    assert len(rows) == len(edge_case_documents())
    for row in rows:
        positions = np.frombuffer(base64.b64decode(row.fingerprint), FINGERPRINT_DTYPE)[
            "position"
        ].tolist()
        assert (
            positions
            == brute_force_fingerprint_positions((row.text or "").encode(), Winnowing())
            and row.near_same == 1
        )
    assert (
        with_fingerprints(no_docs).collect()
        == build_fingerprint_index(no_docs).collect()
        == []
    )
