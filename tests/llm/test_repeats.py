import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from tablework.llm.queries import repeated_passage_removal
from tablework.llm.repeats import RepeatSettings, with_repeats_removed
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    edge_case_documents,
    generate_text,
    read_stored_rows,
)


def brute_force_remove_repeats(
    texts: list[str | None], width: int = 200
) -> list[tuple[list, bytes]]:
    """Return each text's removed ranges and remaining bytes by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + width] for text in encoded for i in range(len(text) - width + 1)
    )
    results = []
    for text in encoded:
        removed_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if counts[text[i : i + width]] > 1:
                removed_mask[i : i + width] = b"\1" * width
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"\1+", removed_mask)
        ]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removed_mask)
                    if not is_removed
                ),
            )
        )
    return results


def assert_matches_brute_force(docs, texts, settings=RepeatSettings()):
    result_df = with_repeats_removed(docs, settings).select("text", "removed", "kept")
    assert_same_rows(
        result_df,
        [
            (text, *expected)
            for text, expected in zip(
                texts, brute_force_remove_repeats(texts, settings.window_bytes)
            )
        ],
    )


def test_handles_repeat_boundary_cases(documents):
    at_threshold = generate_text(1, 99)[:200]
    below_threshold = generate_text(2, 99)[:199]
    internal_repeat = generate_text(3, 50)
    split_passage = generate_text(4, 99)[:300]
    texts = [
        f"A{at_threshold}B",
        f"C{at_threshold}D",
        f"A{below_threshold}B",
        f"C{below_threshold}D",
        f"{internal_repeat}|{generate_text(5, 30)}|{internal_repeat}",
    ]
    texts += [
        split_passage[:150],
        split_passage[150:],
        split_passage,
        "x" * 200,
        "y" * 201,
        "ab" * 101,
        "cd" * 100 + "c",
    ]
    assert_matches_brute_force(documents(texts), texts)


@pytest.mark.parametrize("width", [2, 9, 16])
def test_handles_short_windows_over_small_alphabet(documents, width):
    rng = random.Random(width)
    texts = ["".join(rng.choices("abé", k=rng.randint(0, 150))) for _ in range(60)]
    assert_matches_brute_force(
        documents(texts), texts, RepeatSettings(width, shard_bytes=256)
    )


def test_handles_frequent_passages_spread_across_shards(documents, cluster_like):
    shared_passages = [generate_text(1, 25), generate_text(2, 60), ""]
    texts = [
        f"{generate_text(100 + i, 40)} {shared_passages[i % 3]} {generate_text(500 + i, 40)}"
        for i in range(150)
    ]
    assert_matches_brute_force(
        documents(texts), texts, RepeatSettings(shard_bytes=2000)
    )


def test_handles_edge_case_rows(odd_docs):
    assert_matches_brute_force(odd_docs, [row[1] for row in edge_case_documents()])
    assert with_repeats_removed(odd_docs).select(
        CONFLICTING_COLUMN_NAMES
    ).distinct().collect() == [("extra",) * len(CONFLICTING_COLUMN_NAMES)]


def test_handles_dash_runs_of_varying_length(documents):
    texts = [f"{n}|{'-' * n}|{n}" for n in range(190, 900)]
    assert_matches_brute_force(documents(texts), texts)


def test_handles_empty_input(no_docs):
    assert with_repeats_removed(no_docs).collect() == []


def test_removal_can_respect_utf8_character_boundaries(documents):
    # In UTF-8, é and ĩ share their last byte, and é and è share their first byte.
    docs = documents([f"1é{generate_text(1, 60)}é2", f"3ĩ{generate_text(1, 60)}è4"])
    result_df = with_repeats_removed(docs, RepeatSettings(whole_characters=True))
    assert_same_rows(result_df.select("kept"), [(b"12",), (b"34",)])


def test_query_matches_brute_force(spark, data_dir):
    rows = read_stored_rows(data_dir)
    expected = [
        (
            row["doc_id"],
            size := len(row["text"].encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for row, (spans, kept_bytes) in zip(
            rows, brute_force_remove_repeats([row["text"] for row in rows])
        )
    ]
    assert_same_rows(repeated_passage_removal(spark, data_dir), expected)
