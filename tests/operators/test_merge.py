from datetime import datetime
from random import Random

import pytest

from tablework.operators.checks import SchemaMismatch
from tablework.operators.merge import Merge
from tests.comparing import assert_same_rows
from tests.odd_tables import LONG_MAX, LONG_MIN, NAN

SCHEMA = "a int, b string, n int"


def make_random_rows(seed: int, n_rows: int) -> list[tuple]:
    choice = Random(seed).choice
    return [
        (choice([None, *range(25)]), choice([None, "", "x", "X"]), choice([None, 1, 2]))
        for _ in range(n_rows)
    ]


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize("nulls_match", [False, True])
def test_merge_matches_row_by_row_reference(frame, nulls_match):
    target = make_random_rows(1, 120)
    source = make_random_rows(2, 90)

    def find_matches(row, candidates):
        return [
            other
            for other in candidates
            if other[:2] == row[:2] and (nulls_match or None not in row[:2])
        ]

    updated = [
        matches[0] if len(matches := find_matches(row, source)) == 1 else row
        for row in target
    ]
    inserted = [row for row in source if not find_matches(row, target)]
    ambiguous = [
        row
        for row in source
        if find_matches(row, target) and len(find_matches(row, source)) > 1
    ]

    merge = Merge(["a", "b"], nulls_match=nulls_match)
    target_df = frame(SCHEMA, target)
    source_df = frame(SCHEMA, source)
    assert_same_rows(merge.apply(target_df, source_df), updated + inserted)
    assert_same_rows(
        merge.ambiguous(source_df, merge.matches(target_df, source_df)), ambiguous
    )


@pytest.mark.parametrize(
    "merge, expected",
    [
        (Merge(["a"], insert=False), [(1, "new", 3), (2, "new", 9)]),
        (Merge.adding(["a"], "n"), [(1, "old", 8), (2, "old", 14), (3, "new", 1)]),
        (Merge.newer_wins(["a"], "n"), [(1, "old", 5), (2, "new", 9), (3, "new", 1)]),
    ],
)
def test_merge_strategies(frame, merge, expected):
    target_df = frame(SCHEMA, [(1, "old", 5), (2, "old", 5)])
    source_df = frame(SCHEMA, [(1, "new", 3), (2, "new", 9), (3, "new", 1)])
    assert_same_rows(merge.apply(target_df, source_df), expected)


def test_source_columns_are_matched_by_name(frame):
    merged_df = Merge(["a"]).apply(
        frame(SCHEMA, [(1, "kept", 5)]), frame("n int, a int", [(7, 1), (8, 2)])
    )
    assert_same_rows(merged_df, [(1, "kept", 7), (2, None, 8)])
    with pytest.raises(SchemaMismatch, match="other"):
        Merge(["a"]).apply(frame(SCHEMA), frame("a int, other int"))


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize(
    "data_type, inside, outside",
    [
        ("bigint", [LONG_MIN, 0, LONG_MAX - 1], [LONG_MAX]),
        ("string", ["", " b ", "é"], ["😀"]),
        (
            "timestamp_ntz",
            [datetime.min, datetime(2024, 3, 10, 2, 30, 0, 1)],
            [datetime(2024, 3, 10, 2, 30, 0, 2)],
        ),
        ("double", [NAN, -0.0], []),
    ],
)
def test_key_range_filter_includes_all_source_keys(frame, data_type, inside, outside):
    source_df, target_df = (
        frame(f"key {data_type}", zip(keys))
        for keys in (inside, [*inside, *outside, None])
    )
    assert_same_rows(
        target_df.filter(Merge(["key"], nulls_match=True).within_reach(source_df)),
        zip([*inside, None]),
    )


def test_duplicate_keys_on_both_sides_do_not_cause_join_explosion(spark):
    skewed_df = spark.range(300_000).selectExpr("1 AS key", "id")
    assert_same_rows(Merge(["key"]).matches(skewed_df, skewed_df), [(1, 0, 300_000)])
