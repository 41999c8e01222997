from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablework.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.corpora import generate_text


def assert_matches_naive_sort(text: bytes) -> None:
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *suffix_array], suffix_array)
    ]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.binary(max_size=60)
    | st.lists(st.sampled_from([b"\0", b"a", b"ab", b"\xff"]), max_size=90).map(
        b"".join
    )
)
def test_matches_naive_sort_on_arbitrary_bytes(text):
    assert_matches_naive_sort(text)


def fibonacci_word(steps: int) -> bytes:
    previous, current = b"a", b"ab"
    for _ in range(steps):
        previous, current = current, current + previous
    return current


@pytest.mark.parametrize(
    "text",
    [
        b"",
        b"\0" * 700,
        bytes(range(255, -1, -1)) * 3,
        fibonacci_word(14),
        generate_text(1, 500).encode() * 2,
    ],
    ids=["empty", "one byte", "falling", "deep recursion", "doubled prose"],
)
def test_matches_naive_sort_on_pathological_inputs(text):
    assert_matches_naive_sort(text)
