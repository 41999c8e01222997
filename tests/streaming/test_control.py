from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tablework.streaming.control import (
    find_stream,
    await_termination,
    stop_stream,
    wait_until_idle,
    wait_until_ready,
)
from tablework.streaming.sinks import append_to_files, read_output_files


def test_each_run_reports_only_new_rows(spark, inbox, run):
    inbox.deliver(("a", 1), ("a", 1))
    inbox.deliver(("b", 2))
    assert await_termination(append_to_files(inbox.stream(), run)) == [3]
    inbox.deliver(("c", 3))
    assert [
        await_termination(append_to_files(inbox.stream(), run)) for _ in range(2)
    ] == [[1], [0]]
    assert read_output_files(spark, run).count() == 4


def test_active_query_processes_new_files_and_can_be_stopped_by_name(spark, inbox, run):
    inbox.deliver(("a", 1))
    query = append_to_files(inbox.stream(), replace(run, every="100 milliseconds"))
    wait_until_ready(query)
    assert read_output_files(spark, run).count() == 1
    inbox.deliver(("b", 2))
    wait_until_idle(find_stream(spark, run.name))
    assert read_output_files(spark, run).count() == 2
    assert [stop_stream(spark, run.name) for _ in range(2)] == [True, False]


def test_await_termination_times_out_if_query_keeps_running(inbox, run):
    with pytest.raises(TimeoutError, match=run.name):
        await_termination(
            append_to_files(inbox.stream(), replace(run, every="1 second")),
            time_limit=0,
        )


def test_wait_until_idle_times_out_if_backlog_remains(inbox, run):
    inbox.deliver(("a", 1))
    inbox.deliver(("b", 2))
    with pytest.raises(TimeoutError, match=run.name):
        wait_until_idle(
            append_to_files(inbox.stream(), replace(run, every="1 day")), time_limit=2
        )


def test_query_failure_stops_other_queries(inbox, run):
    inbox.deliver(("a", 0))
    healthy_query = append_to_files(
        inbox.stream(), replace(run.branch("healthy"), every="1 second")
    )
    with pytest.raises(StreamingQueryException, match="DIVIDE_BY_ZERO"):
        await_termination(
            append_to_files(inbox.stream().selectExpr("1 / n AS ratio"), run),
            healthy_query,
        )
    assert not healthy_query.isActive
