"""Sentiment scoring based on a small weighted lexicon."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case words and their polarity, from 1 (positive) to -1 (negative).
WORD_WEIGHTS = {
    "great": 1.0,
    "good": 0.75,
    "love": 0.5,
    "fast": 0.25,
    "slow": -0.25,
    "broken": -0.5,
    "bad": -0.75,
    "awful": -1.0,
}


def sentiment(text: Column, weights: Mapping[str, float] = WORD_WEIGHTS) -> Column:
    """Return the mean weight of all lexicon matches, 0 if there are none, or null for null input.

    Words are maximal runs of Unicode letters, matched case-insensitively. Scoring is stateless and needs no shuffle,
    so a streaming query can still aggregate the result. For a large lexicon use `operators.lexicon.score_sentiment`.
    """
    word_pattern = "|".join(map(re.escape, weights))
    # Consume the boundary because a lookbehind sees only half of the surrogate pair for letters above U+FFFF.
    matches = F.regexp_extract_all(
        text, F.lit(rf"(?iu)(?:\A|\P{{L}})({word_pattern})(?!\p{{L}})"), 1
    )
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit([float(w) for w in weights.values()])
    )

    def accumulate(acc: Column, weight: Column) -> Column:
        return F.struct(
            (acc["total"] + weight).alias("total"), (acc["n"] + 1).alias("n")
        )

    return F.aggregate(
        F.array_compact(
            F.transform(
                matches, lambda word: F.try_element_at(weight_map, F.lower(word))
            )
        ),
        F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("n")),
        accumulate,
        lambda acc: acc["total"] / F.greatest(acc["n"], F.lit(1)),
    )
