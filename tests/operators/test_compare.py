from tablework.operators.compare import diff_rows, compare_fingerprints, have_same_rows
from tests.comparing import assert_same_rows

SCHEMA = "a string, b string"
ROWS = [("x", None), ("x", None), ("ab", "c"), (None, None)]


def test_fingerprint_ignores_only_row_order(frame):
    variants = {
        "original": ROWS,
        "reversed": ROWS[::-1],
        "null moved": [(None, "x"), *ROWS[1:]],
        "null emptied": [("x", ""), *ROWS[1:]],
        "letter moved": [*ROWS[:2], ("a", "bc"), ROWS[3]],
        "two more copies": ROWS + ROWS[:2],
        "other row doubled": [*ROWS[1:], ROWS[2]],
        "empty": [],
    }
    fingerprints = compare_fingerprints(
        {name: frame(SCHEMA, rows) for name, rows in variants.items()}
    ).collect()
    assert {row.variant_name for row in fingerprints if row.same_as_original} == {
        "original",
        "reversed",
    }
    assert len({row.fingerprint for row in fingerprints}) == len(variants) - 1
    assert {row.variant_name: row.n_rows for row in fingerprints} == {
        name: len(rows) for name, rows in variants.items()
    }


def test_tables_are_compared_by_column_name(frame):
    df = frame(SCHEMA, ROWS)
    assert have_same_rows(df, df.select("b", "a").repartition(3))
    assert not have_same_rows(df, df.toDF("b", "a"))
    assert not have_same_rows(df, df.drop("b"))


def test_diff_counts_duplicate_rows(frame):
    after_df = frame(
        f"{SCHEMA}, c int", [("x", None, None), ("ab", "c", 1), (None, None, None)]
    )
    expected = [("x", None, None, 2, 1), ("ab", "c", None, 1, 0), ("ab", "c", 1, 0, 1)]
    assert_same_rows(diff_rows(frame(SCHEMA, ROWS), after_df), expected)
