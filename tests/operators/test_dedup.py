from pyspark.sql import functions as F

from tablework.operators.dedup import deduplicate_normalized, get_latest_per_key
from tests.comparing import as_tuples, assert_same_rows


def test_keeps_latest_row_per_key_regardless_of_input_order(frame):
    rows = [
        ("old", "a", 1),
        (None, "a", 2),
        ("undated", "a", None),
        ("x", None, None),
        ("y", None, None),
    ]
    for input_rows in (rows, rows[::-1] * 3):
        latest_df = get_latest_per_key(
            frame("note string, `the.key` string, time int", input_rows),
            ["the.key"],
            ["time"],
        )
        assert_same_rows(latest_df, [(None, "a", 2), ("y", None, None)])


def test_deduplicate_keeps_one_original_row_per_normalized_key(frame):
    variants = [("ann", "LEE", 1), ("ANN", "lee", 1)]
    other_rows = [("ann", "lee", 2), ("ann ", "lee", 1), (None, "x", None)]
    normalizers = {"first": F.lower("first"), "last": F.lower("last")}
    deduped_df = deduplicate_normalized(
        frame("first string, last string, pay int", variants + other_rows * 2),
        normalizers,
    )
    [retained_row] = set(as_tuples(deduped_df)) - set(other_rows)
    assert retained_row in variants
    assert_same_rows(deduped_df, [retained_row, *other_rows])
    assert_same_rows(deduplicate_normalized(deduped_df, normalizers), deduped_df)
