from hypothesis import given, settings
from hypothesis import strategies as st

from tablework.llm.words import compute_shingle_sets, split_words
from tests.llm.corpora import binary

TEXTS = st.lists(
    st.lists(
        st.sampled_from([*b"aAb \t\n\x0b\x0c\r\x00\x1c\x85\xa0\xc9\xff"]), max_size=30
    ).map(bytes)
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_whitespace_splitting_and_lowercasing_are_ascii_only(texts):
    words, offsets = split_words(binary([b"not in the slice", *texts])[1:])
    actual = [
        words[start:stop].to_pylist() for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [text.lower().split() for text in texts]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_each_distinct_shingle_has_one_hash(texts):
    token_lists = [text.lower().split() for text in texts]
    expected = [
        len(
            {
                tuple(tokens[i : i + 3])
                for i in range(max(len(tokens) - 2, bool(tokens)))
            }
        )
        for tokens in token_lists
    ]
    assert list(map(len, compute_shingle_sets(binary(texts), 3))) == expected
