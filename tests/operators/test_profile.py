from datetime import date
from decimal import Decimal

from tablework.operators.profile import profile_columns, count_rows_per_partition
from tests.comparing import assert_same_rows
from tests.odd_tables import INF, LONG_MAX, NAN


def test_profiles_columns_of_different_data_types(frame):
    columns = {
        "id bigint": [LONG_MAX, LONG_MAX - 1, None, None, None, None],
        "x double": [0.0, -0.0, NAN, -NAN, INF, 3.0],
        "`a.b` string": ["", " ", "a", "A", "a", None],
        "price decimal(4,2)": [
            Decimal("1.50"),
            Decimal("2.50"),
            None,
            None,
            None,
            None,
        ],
        "day date": [date(2024, 1, 1)] * 6,
    }
    expected = [
        ("id", 6, 4, 2, 2.0**63, 2.0**63, 2.0**63),
        ("x", 6, 0, 4, 0.0, 3.0, 1.0),
        ("a.b", 6, 1, 4, None, None, None),
        ("price", 6, 4, 2, 1.5, 2.5, 2.0),
        ("day", 6, 0, 1, None, None, None),
    ]
    assert_same_rows(
        profile_columns(frame(", ".join(columns), zip(*columns.values()))), expected
    )


def test_empty_table_profile_has_one_row_per_column(frame):
    assert_same_rows(
        profile_columns(frame("n int")), [("n", 0, 0, 0, None, None, None)]
    )


def test_counts_rows_per_partition(spark):
    assert_same_rows(
        count_rows_per_partition(spark.range(0, 10, numPartitions=2)), [(0, 5), (1, 5)]
    )
