from datetime import datetime

import pytest

from tablework.sources.json_lines import (
    CORRUPT_RECORD_COLUMN,
    read_json_lines,
    read_json_recursive,
    write_json_lines,
)
from tests.comparing import assert_same_rows
from tests.odd_tables import INF, LONG_MAX, EDGE_CASE_STRINGS


@pytest.mark.usefixtures("cluster_like")
def test_edge_case_values_round_trip(spark, frame, tmp_path):
    rows = [
        (None,) * 4,
        *(
            (text, LONG_MAX, INF, datetime(2024, 3, 10, 2, 30, 0, 1))
            for text in EDGE_CASE_STRINGS
        ),
    ]
    df = frame("text string, id bigint, x double, time timestamp_ntz", rows)
    write_json_lines(df, f"{tmp_path}/files")
    assert_same_rows(read_json_lines(spark, f"{tmp_path}/files", df.schema), rows)


@pytest.fixture
def tree(tmp_path):
    (tmp_path / "2024/03").mkdir(parents=True)
    # The second record is intentionally truncated.
    (tmp_path / "2024/03/a.json").write_text(
        '{"place":{"city":"Oslo"}}\n{"place":{"ci\n{"n":1}\n'
    )
    return tmp_path


def test_recursive_read_preserves_valid_and_corrupt_records(spark, tree):
    df = read_json_recursive(spark, f"{tree}/20*", required="device string")
    expected = [
        ("Oslo", None, None, None),
        (None, None, None, '{"place":{"ci'),
        (None, 1, None, None),
    ]
    assert_same_rows(
        df.select("place.city", "n", "device", CORRUPT_RECORD_COLUMN), expected
    )


def test_strict_read_fails_on_corrupt_record(spark, tree):
    with pytest.raises(Exception, match="MALFORMED"):
        read_json_lines(spark, f"{tree}/2024/03", "n int").collect()
