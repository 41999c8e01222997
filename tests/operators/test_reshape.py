from pyspark.sql import functions as F

from tablework.operators.reshape import (
    strip_column_affixes,
    pivot_counts,
    with_struct_fields,
)
from tablework.plans.explain import get_plan_text
from tests.comparing import assert_same_rows


def test_selects_and_renames_columns_by_prefix_or_suffix(frame):
    df = frame(
        "wind_origin int, origin int, _origin int, `w.a b_origin` int, wind_dest int"
    )
    assert df.select(strip_column_affixes(df, suffix="_origin")).columns == [
        "wind",
        "w.a b",
    ]
    assert df.select(strip_column_affixes(df, prefix="wind_")).columns == [
        "origin",
        "dest",
    ]


def test_flattened_struct_is_evaluated_once_even_when_filtered(spark):
    json_df = spark.range(3).select(
        F.when(F.col("id") > 0, F.format_string('{"a":%d,"b":7}', "id")).alias("text")
    )
    flattened_df = with_struct_fields(
        json_df, F.from_json("text", "a int, b int")
    ).drop("text")
    assert_same_rows(flattened_df, [(None, None), (1, 7), (2, 7)])
    assert get_plan_text(flattened_df.filter("a > 1 AND b > 1")).count("from_json") == 1


def test_pivot_fills_missing_counts_with_zero_and_keeps_all_groups(frame):
    df = frame(
        "team string, day int", [("a", 1), ("a", 1), ("a", None), (None, 2), ("b", 9)]
    )
    pivoted_df = pivot_counts(
        df, ["team"], "day", {1: "first", 2: "second", None: "unknown"}
    )
    assert pivoted_df.columns == ["team", "first", "second", "unknown"]
    assert_same_rows(pivoted_df, [("a", 2, 0, 1), (None, 0, 1, 0), ("b", 0, 0, 0)])
