import pytest
from pyspark.sql import functions as F

from tablework.functions.sentiment import WORD_WEIGHTS, sentiment
from tablework.operators.joins import lookup_join, with_group_aggregates
from tablework.operators.lexicon import score_sentiment
from tablework.operators.profile import count_rows_per_partition
from tablework.plans.explain import summarize_plan
from tablework.session import session_settings
from tests.comparing import assert_same_rows

FACTS = [
    (key, n) for n, key in enumerate([1] * 2000 + [None] * 2000 + list(range(2000)))
]
LOOKUP = [(1, "hot"), (1, "hot too"), (5, "rare"), (None, "null"), (-1, "unused")]


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_nested_loop_reference(frame, how, nulls_match):
    expected = []
    for fact in FACTS:
        matches = [
            (*fact, label)
            for key, label in LOOKUP
            if key == fact[0] and (nulls_match or key is not None)
        ]
        expected += {
            "inner": matches,
            "left": matches or [(*fact, None)],
            "left_semi": [fact] if matches else [],
            "left_anti": [] if matches else [fact],
        }[how]
    facts_df = frame("`a key` int, n int", FACTS)
    lookup_df = frame("`a key` bigint, label string", LOOKUP)
    assert_same_rows(
        lookup_join(facts_df, lookup_df, ["a key"], how, nulls_match=nulls_match),
        expected,
    )


@pytest.mark.usefixtures("cluster_like")
def test_skewed_join_key_is_distributed_across_partitions(spark):
    facts_df = spark.range(0, 90_000, numPartitions=30).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": 10}):
        joined_df = lookup_join(facts_df, spark.range(90_000).toDF("key"), ["key"])
        partition_sizes = [
            row.n_rows for row in count_rows_per_partition(joined_df).collect()
        ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 18_000


def test_lookup_is_broadcast_only_within_threshold(spark):
    facts_df = spark.range(100_000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 8000}):
        assert (
            summarize_plan(lookup_join(facts_df, spark.range(1000), ["id"])).shuffles
            == 0
        )
        assert (
            summarize_plan(
                lookup_join(facts_df, spark.range(10_000), ["id"])
            ).broadcasts
            == 0
        )


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


def test_group_aggregates_avoid_shuffling_input_for_low_cardinality_keys(spark):
    df = spark.range(100_000).selectExpr("nullif(id % 4, 3) AS key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 50_000}):
        result_df = with_group_aggregates(df, ["key"], F.count("*").alias("size"))
        assert summarize_plan(result_df).shuffles == 0
    assert_same_rows(
        result_df.groupBy("key", "size").count(),
        [(key, 25_000, 25_000) for key in range(3)],
    )


@pytest.mark.usefixtures("either_scale")
def test_lexicon_table_scores_match_sentiment_expression(frame):
    texts_df = frame(
        "id int, text string",
        enumerate(["GOOD good, bad", "goodness", "", None, "slow " * 5000 + "great"]),
    )
    lexicon_df = frame("word string, weight double", WORD_WEIGHTS.items())
    assert_same_rows(
        score_sentiment(texts_df, ["id"], "text", lexicon_df),
        texts_df.select("id", sentiment(F.col("text"))),
    )
