from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tablework.operators.ordering import (
    top_rows,
    top_rows_per_group,
    with_rank,
    with_running_total,
)
from tablework.operators.profile import count_rows_per_partition
from tablework.plans.explain import summarize_plan
from tablework.session import session_settings
from tests.comparing import assert_same_rows


def test_top_rows_overall_and_per_group(frame):
    df = frame(
        "team string, score int", [("a", 1), ("a", 3), ("a", 2), (None, 5), ("b", None)]
    )
    assert_same_rows(top_rows(df, [F.desc("score")], 2), [(1, None, 5), (2, "a", 3)])
    top_df = top_rows_per_group(df, ["team"], [F.desc("score")], 2)
    assert_same_rows(top_df, [("a", 3, 1), ("a", 2, 2), (None, 5, 1), ("b", None, 1)])


def test_group_limit_is_applied_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS team", "id")
    operators = summarize_plan(
        top_rows_per_group(df, ["team"], [F.col("id")], 3)
    ).operators
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.usefixtures("either_scale")
def test_running_totals_match_sequential_reference(frame):
    rng = Random(1)
    rows = [
        (rng.choice([None, "big", "big", "big", f"small{n % 40}"]), n, rng.randrange(9))
        for n in range(900)
    ]
    totals, preceding_totals = Counter(), []
    for team, _, weight in rows:
        preceding_totals.append(totals[team])
        totals[team] += weight
    result_df = with_running_total(
        frame("team string, n int, w int", rows[::-1]),
        [F.col("n")],
        F.col("w"),
        ["team"],
    )
    assert_same_rows(
        result_df,
        [
            (*row, preceding, totals[row[0]])
            for row, preceding in zip(rows, preceding_totals)
        ],
    )


@pytest.mark.usefixtures("cluster_like")
def test_global_running_total_has_balanced_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 8}):
        result_df = with_running_total(
            spark.range(80_000), [F.col("id").desc()], F.lit(1)
        )
        partition_sizes = [
            row.n_rows
            for row in count_rows_per_partition(
                result_df.filter("preceding + id = 79999")
            ).collect()
        ]
    assert sum(partition_sizes) == 80_000
    assert max(partition_sizes) < 15_000


@pytest.mark.usefixtures("either_scale")
def test_ties_share_a_rank_and_leave_a_gap(frame):
    ranked_df = with_rank(
        frame("n int", [[5], [9], [9], [None], [1], [1]]), "n", "rank"
    )
    assert_same_rows(ranked_df, [(9, 1), (9, 1), (5, 3), (1, 4), (1, 4), (None, None)])
