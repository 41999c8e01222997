import random
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tablework.llm.bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    read_ranks,
    with_decoded,
    with_token_ids,
)
from tablework.llm.queries import token_round_trip
from tests.comparing import assert_same_rows
from tests.llm.corpora import binary, edge_case_documents, read_stored_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x1f\x85\xa0   ​　﻿aAé語😀1٣½.-'",
    "  ",
    "'s",
    "'LL",
    " the",
]


def build_tiktoken_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.of(read_ranks())


@pytest.fixture(scope="module")
def expected_ids():
    return build_tiktoken_encoder(read_ranks())


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        max_size=8,
    )
)
def test_encoding_matches_tiktoken_on_whitespace_and_unicode(
    vocabulary, expected_ids, texts
):
    assert vocabulary.encode(binary(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.binary(max_size=40), max_size=6))
def test_arbitrary_bytes_round_trip(vocabulary, texts):
    assert vocabulary.decode(vocabulary.encode(binary(texts))).to_pylist() == texts


def test_repeated_tokens_merge_left_to_right(vocabulary, expected_ids):
    texts = [
        fragment * count
        for fragment in ("a", "-", " ", "ha", "0", "\n")
        for count in (*range(1, 20), 2001)
    ]
    assert vocabulary.encode(binary(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_encodes_batch_with_multiple_blocks_of_distinct_words(vocabulary, expected_ids):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aaeeinnorsttlé0,  ", k=20_000)) for _ in range(50)]
    assert vocabulary.encode(binary(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_tiktoken_with_shuffled_ranks_and_custom_pattern(seed):
    rng = random.Random(seed)
    multibyte_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)}
    )
    rng.shuffle(multibyte_tokens)
    ranks = {
        token: rank
        for rank, token in enumerate(
            [bytes([byte]) for byte in range(256)] + multibyte_tokens
        )
    }
    texts = ["".join(rng.choices("aaabbb ", k=40)) for _ in range(50)]
    actual = Vocabulary.of(ranks, r"\S+\s?|\s").encode(binary(texts))
    assert actual.to_pylist() == list(
        map(build_tiktoken_encoder(ranks, r"\S+\s?|\s"), texts)
    )


def test_decode_raises_on_unknown_token_id(vocabulary):
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[10**6]]))


def test_edge_case_documents_round_trip(odd_docs, vocabulary, expected_ids):
    result_df = with_decoded(with_token_ids(odd_docs, vocabulary), vocabulary)
    assert result_df.columns == [*odd_docs.columns, "token_ids", "decoded"]
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text, *_ in edge_case_documents()
    ]
    assert_same_rows(result_df.select("doc_id", "token_ids", "decoded"), expected)


def test_handles_null_token_ids_and_empty_input(frame, no_docs, vocabulary):
    assert (
        with_decoded(frame("token_ids array<int>", [[None]]), vocabulary).first()[
            "decoded"
        ]
        == b""
    )
    assert with_token_ids(no_docs, vocabulary).collect() == []


def test_token_round_trip_query_matches_tiktoken(spark, data_dir, expected_ids):
    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    encoded = [
        (row["doc_id"], row["text"], expected_ids(row["text"]))
        for row in read_stored_rows(data_dir)
    ]
    expected = [
        (doc_id, len(ids), hash_text(",".join(map(str, ids))), hash_text(text))
        for doc_id, text, ids in encoded
    ]
    assert_same_rows(token_round_trip(spark, data_dir), expected)
