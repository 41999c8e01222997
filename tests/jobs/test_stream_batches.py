"""Verify that streaming queries return correct results across multiple micro-batches and after a crash and restart."""

import pytest
from pyspark.sql.streaming import DataStreamWriter
from tablework.session import session_settings
from tablework.streaming.control import StreamRun, await_termination, wait_until_idle
from tablework.streaming.sources import FILES_PER_BATCH_SETTING
from tests.jobs import test_activity, test_delay_models
from tests.streaming.crashes import delete_last_checkpoint_commit

# Files per micro-batch, chosen so each query runs at least three batches on the edge-case tables.
FILES_PER_BATCH = {
    "activity_backfill": 1,
    "activity_gold_counts": 1,
    "activity_hour_of_day_counts": 1,
    "activity_message_flatten": 7,
    "activity_silver_table": 1,
    "activity_stream_to_files": 1,
    "event_hourly_counts": 1,
    "event_minute_counts": 1,
    "flight_stream_airline_counts": 7,
    "flight_stream_upsert": 8,
    "invoice_table_follow": 2,
    "message_decode_audit": 7,
    "order_stream_upsert": 8,
    "post_sentiment_sliding_windows": 7,
    "post_sentiment_stream": 7,
    "post_sentiment_windows": 7,
    "sales_trend_stream": 7,
}


@pytest.fixture
def restarts(monkeypatch):
    """Run and restart each stream, deleting its last commit where applicable. At least one must reach a third batch."""
    original_writer = StreamRun.writer
    original_start = DataStreamWriter.start
    queries = []

    def make_restarting_writer(run: StreamRun, *args) -> DataStreamWriter:
        writer = original_writer(run, *args)

        def start_and_restart(*start_args):
            queries.append(first_query := original_start(writer, *start_args))
            if run.every:
                wait_until_idle(first_query)
                first_query.stop()
            elif await_termination(first_query) != [0]:
                delete_last_checkpoint_commit(run)
            queries.append(original_start(writer, *start_args))
            return queries[-1]

        writer.start = start_and_restart
        return writer

    monkeypatch.setattr(StreamRun, "writer", make_restarting_writer)
    yield
    assert (
        max(
            progress.batchId
            for query in queries
            for progress in query.recentProgress
            if progress.numInputRows
        )
        >= 2
    )


@pytest.mark.parametrize(
    "check",
    [
        test_activity.test_closed_hours_count_at_least_the_rows_that_were_on_time,
        test_activity.test_published_bodies_parse_back_to_their_rows,
        test_delay_models.test_a_stream_is_scored_like_a_batch,
    ],
)
def test_query_without_reference_sql_is_correct_after_restart(
    spark, odd_dir, restarts, check
):
    with session_settings(spark, {FILES_PER_BATCH_SETTING: 1}):
        check(spark, odd_dir)
