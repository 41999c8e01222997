from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tablework.streaming.control import await_termination
from tablework.streaming.sinks import append_closed_windows, read_output_files
from tablework.streaming.windows import aggregate_by_window, compute_trailing_sums
from tests.comparing import assert_same_rows
from tests.streaming.crashes import delete_last_checkpoint_commit
from tests.streaming.inbox import FileStreamSource

pytestmark = pytest.mark.usefixtures("cluster_like")


def make_dst_day_timestamp(hours: float) -> datetime:
    """Return midnight plus `hours` on the day DST starts, when the session time zone skips 02:00-03:00."""
    return datetime(2024, 3, 10) + timedelta(hours=hours)


def test_row_is_counted_in_every_overlapping_sliding_window(frame):
    df = frame(
        "time timestamp_ntz",
        [
            [make_dst_day_timestamp(2)],
            [make_dst_day_timestamp(2.9)],
            [make_dst_day_timestamp(3)],
            [None],
        ],
    )
    windows_df = aggregate_by_window(
        df, "time", "2 hours", [], F.count("*"), slide="1 hour"
    )
    assert_same_rows(
        windows_df,
        [
            (make_dst_day_timestamp(1), make_dst_day_timestamp(3), 2),
            (make_dst_day_timestamp(2), make_dst_day_timestamp(4), 3),
            (make_dst_day_timestamp(3), make_dst_day_timestamp(5), 1),
        ],
    )


def test_closed_window_is_emitted_once_and_evicted_from_state(spark, tmp_path, run):
    source = FileStreamSource(spark, tmp_path / "inbox", "time timestamp_ntz")

    def process_events(*hours: float):
        source.deliver(*[(make_dst_day_timestamp(hour),) for hour in hours])
        windows_df = aggregate_by_window(
            source.stream(),
            "time",
            "1 hour",
            [],
            F.count("*").alias("n"),
            watermark="2 hours",
        )
        query = append_closed_windows(windows_df.drop("window_end"), run)
        await_termination(query)
        delete_last_checkpoint_commit(run)
        return (
            read_output_files(spark, run),
            query.lastProgress.stateOperators[0].numRowsTotal,
        )

    assert process_events(2.1, 4.5)[0].isEmpty()
    assert_same_rows(process_events(2.9, 5)[0], [(make_dst_day_timestamp(2), 2)])
    closed_windows_df, n_open_windows = process_events(2.5, 9)
    assert_same_rows(
        closed_windows_df,
        [
            (make_dst_day_timestamp(2), 2),
            (make_dst_day_timestamp(4), 1),
            (make_dst_day_timestamp(5), 1),
        ],
    )
    assert n_open_windows == 1


def test_trailing_sums_treat_missing_periods_as_zero(frame):
    sales = {0: 1.0, 1: 2.0, 3: -4.0, 4: 8.0, 50: 16.0}
    lag_ranges = {"recent": range(2), "before": range(2, 4)}
    totals_df = frame(
        "hour timestamp_ntz, sales double",
        [(make_dst_day_timestamp(hour), value) for hour, value in sales.items()],
    )
    expected = [
        (
            make_dst_day_timestamp(h),
            *(
                sum(sales.get(h - lag, 0.0) for lag in lags)
                for lags in lag_ranges.values()
            ),
        )
        for h in sales
    ]
    assert_same_rows(
        compute_trailing_sums(totals_df, "hour", "sales", "HOUR", lag_ranges), expected
    )
