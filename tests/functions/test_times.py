from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tablework.functions import times

pytestmark = pytest.mark.usefixtures("cluster_like")

EPOCH = datetime(1970, 1, 1)
NEW_YORK_DST_GAP = datetime(2024, 3, 10, 2, 30)
EDGE_CASE_TIMESTAMPS = [
    datetime.min,
    datetime(1582, 10, 10),
    EPOCH - timedelta(microseconds=1),
    NEW_YORK_DST_GAP,
    datetime.max,
]


def test_from_epoch_millis_returns_null_outside_years_1_to_9999(evaluate):
    min_millis = times.MIN_EPOCH_SECONDS * 1000
    max_millis = times.MAX_EPOCH_SECONDS * 1000 + 999
    actual = evaluate(
        times.from_epoch_millis,
        "bigint",
        [
            min_millis,
            max_millis,
            min_millis - 1,
            max_millis + 1,
            2**63 - 1,
            -(2**63),
            None,
        ],
    )
    assert actual == [
        datetime.min,
        datetime(9999, 12, 31, 23, 59, 59, 999000),
        *[None] * 5,
    ]


def test_pre_epoch_timestamps_are_rounded_down(evaluate):
    assert evaluate(times.second_of_epoch_millis, "bigint", [-1, 999]) == [
        EPOCH - timedelta(seconds=1),
        EPOCH,
    ]
    nanos = [-1, 1999, 2**63 - 1, -(2**63)]
    assert evaluate(times.from_epoch_nanos, "bigint", nanos) == [
        EPOCH + timedelta(0, 0, n // 1000) for n in nanos
    ]


def test_to_epoch_seconds_ignores_session_time_zone(evaluate):
    expected = [(ts - EPOCH) // timedelta(seconds=1) for ts in EDGE_CASE_TIMESTAMPS]
    assert (
        evaluate(times.to_epoch_seconds, "timestamp_ntz", EDGE_CASE_TIMESTAMPS)
        == expected
    )


def test_timestamp_round_trips_through_instant(evaluate):
    assert (
        evaluate(
            lambda ts: times.from_instant(times.to_instant(ts)),
            "timestamp_ntz",
            EDGE_CASE_TIMESTAMPS,
        )
        == EDGE_CASE_TIMESTAMPS
    )


def test_parse_time_requires_valid_timestamp_in_exact_format(evaluate):
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": NEW_YORK_DST_GAP,
    }
    out_of_range = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "0000-01-01 00:00:00",
    ]
    malformed = [
        "2024-01-01T00:00:00",
        "2024-1-1 0:0:0",
        "2024-01-01 00:00:00\n",
        "2024-01-01 00:00:00Z",
        "",
        None,
    ]
    assert evaluate(times.parse_time, "string", valid) == list(valid.values())
    assert set(evaluate(times.parse_time, "string", out_of_range + malformed)) == {None}


def test_minute_label(evaluate):
    timestamps = [datetime(2024, 1, 5, 9, 7), NEW_YORK_DST_GAP]
    assert evaluate(times.minute_label, "timestamp_ntz", timestamps) == [
        "Jan-05 09:07",
        "Mar-10 02:30",
    ]


def test_date_key_does_not_overflow(evaluate):
    keys = evaluate(
        lambda year: times.date_key(year, F.lit(3), F.lit(9)), "int", [2024, 2**31 - 1]
    )
    assert keys == [20240309, (2**31 - 1) * 10000 + 309]


def test_current_second_is_utc(evaluate):
    [now] = evaluate(lambda _: times.current_utc_second(), "int", [0])
    assert now.microsecond == 0
    assert abs(now.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=5)
