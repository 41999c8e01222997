from itertools import groupby
from random import Random
from statistics import fmean

import pytest

from tablework.functions.sentiment import WORD_WEIGHTS, sentiment
from tablework.functions.text import (
    dashed_ssn,
    empty_to_null,
    pieces,
    title_year,
    words,
)


def test_only_empty_string_becomes_null(evaluate):
    assert evaluate(empty_to_null, "string", ["", " ", "null", None]) == [
        None,
        " ",
        "null",
        None,
    ]


def test_split_preserves_empty_elements_and_whitespace(evaluate):
    actual = evaluate(lambda text: pieces(text, "|"), "string", ["a| b||a|", "", None])
    assert actual == [["a", " b", "", "a", ""], None, None]


def test_title_year_is_extracted_from_trailing_parentheses(evaluate):
    assert evaluate(
        title_year, "string", ["A (1999)", "A (B) (1999) ", "(0042)\n"]
    ) == [1999, 1999, 42]
    titles_without_year = [
        "A (1999) (B)",
        "A (1999-)",
        "A (1999))",
        "A (1999) (",
        "A (١٩٩٩)",
        "A (19999)",
        "",
        None,
    ]
    assert set(evaluate(title_year, "string", titles_without_year)) == {None}


def test_ssn_requires_exactly_nine_digits(evaluate):
    # Synthetic SSNs.
    assert set(
        evaluate(dashed_ssn, "string", ["000123456", "000-12-3456", "-0-00123456-"])
    ) == {"000-12-3456"}
    assert set(
        evaluate(
            dashed_ssn, "string", ["00012345", "000123456\n", "000 12 3456", "", None]
        )
    ) == {None}


def test_words_extracts_unicode_letter_sequences(evaluate):
    assert evaluate(words, "string", ["it's so_good2 Ünï 日本😀"]) == [
        ["it", "s", "so", "good", "Ünï", "日本"]
    ]


def test_sentiment_matches_reference_implementation(evaluate):
    def compute_expected_score(text: str) -> float:
        tokens = [
            "".join(chars).lower()
            for is_word, chars in groupby(text, str.isalpha)
            if is_word
        ]
        return fmean(
            [WORD_WEIGHTS[word] for word in tokens if word in WORD_WEIGHTS] or [0]
        )

    fragments = [
        *WORD_WEIGHTS,
        "GREAT",
        "Bad",
        "ly",
        "é",
        "𝐀",
        "😀",
        "_",
        "7",
        "\n",
        *" " * 8,
    ]
    rng = Random(1)
    texts = [
        "",
        *(
            "".join(rng.choices(fragments, k=length))
            for length in [*range(1, 200), 20_000]
        ),
    ]
    assert evaluate(sentiment, "string", texts) == pytest.approx(
        [compute_expected_score(text) for text in texts]
    )
    assert evaluate(sentiment, "string", [None]) == [None]
