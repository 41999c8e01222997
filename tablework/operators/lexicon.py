"""Score text sentiment against a lexicon stored as a DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions.names import column, columns
from tablework.functions.numbers import is_finite
from tablework.functions.text import words
from tablework.operators.joins import lookup_join, materialize_lookup


def normalize_lexicon(lexicon_df: DataFrame) -> DataFrame:
    """Return one row per lowercase `word`, with `weight` set to the mean of its distinct finite weights."""
    weights_df = (
        lexicon_df.filter(is_finite(F.col("weight")))
        .select(F.lower("word").alias("word"), "weight")
        .distinct()
    )
    return materialize_lookup(
        weights_df.groupBy("word").agg(F.avg("weight").alias("weight"))
    )


def score_sentiment(
    df: DataFrame, keys: Sequence[str], text_col: str, lexicon_df: DataFrame
) -> DataFrame:
    """Return `keys` and `sentiment` per row: the mean weight of matched words, 0 if none match, null for null text.

    `keys` must uniquely identify a row. `lexicon_df` has a lowercase `word` and its `weight`, and can be any size.
    Scores match `functions.sentiment.sentiment`, which is cheaper for a small lexicon.
    """
    tokens_df = df.select(
        *columns(keys),
        column(text_col).isNotNull().alias("_has_text"),
        F.explode_outer(words(column(text_col))).alias("_word")
    )
    weights_df = lexicon_df.select(
        F.col("word").alias("_word"), F.col("weight").alias("_weight")
    )
    joined_df = lookup_join(
        tokens_df.withColumn("_word", F.lower("_word")), weights_df, ["_word"], "left"
    )
    score = F.when(F.some("_has_text"), F.coalesce(F.avg("_weight"), F.lit(0.0)))
    return joined_df.groupBy(columns(keys)).agg(score.alias("sentiment"))
