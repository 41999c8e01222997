from dataclasses import replace
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from tablework.operators.merge import Merge
from tablework.streaming import sinks
from tablework.streaming.control import await_termination
from tablework.versioned import (
    VersionedTable,
    compact,
    delete_rows,
    merge_into,
    update_rows,
)
from tests.comparing import as_tuples, assert_same_rows
from tests.streaming.crashes import delete_last_checkpoint_commit

EARLY = [("a", 1), ("a", 1), (None, 2)]
LATE = [("b", 5), (None, 3)]
TOTALS = [(None, 5), ("a", 2), ("b", 5)]


@pytest.fixture
def table(spark, run) -> VersionedTable:
    return sinks.output_table(spark, run)


@pytest.fixture
def across_a_crash(inbox, run):
    """Return a helper that runs a query on EARLY, deletes its last checkpoint commit, and reruns it with LATE added."""

    def run_with_restart(start_query) -> None:
        inbox.deliver(*EARLY)
        await_termination(start_query(inbox.stream()))
        delete_last_checkpoint_commit(run)
        inbox.deliver(*LATE)
        await_termination(start_query(inbox.stream()))

    return run_with_restart


def sums(df):
    return df.groupBy("key").agg(F.sum("n").alias("n"))


def test_file_sink_writes_exactly_once_after_crash(spark, run, across_a_crash):
    across_a_crash(lambda stream: sinks.append_to_files(stream, run))
    assert_same_rows(sinks.read_output_files(spark, run), EARLY + LATE)


def test_table_sink_writes_exactly_once_after_crash(table, run, across_a_crash):
    across_a_crash(lambda stream: sinks.append_to_table(stream, table, run))
    assert_same_rows(table.read(), EARLY + LATE)


def test_published_aggregates_are_complete_and_sorted(spark, run, across_a_crash):
    across_a_crash(
        lambda stream: sinks.publish_aggregates(sums(stream), run, order_by=["key"])
    )
    assert (
        as_tuples(spark.table(run.name))
        == as_tuples(sinks.output_table(spark, run).read())
        == TOTALS
    )


@pytest.mark.parametrize("state_partitions, expected", [(None, 8), (2, 2)])
def test_state_partitions_use_session_default_unless_overridden(
    inbox, run, state_partitions, expected
):
    inbox.deliver(*EARLY)
    await_termination(
        sinks.publish_aggregates(
            sums(inbox.stream()), replace(run, state_partitions=state_partitions)
        )
    )
    assert len(list(Path(run.checkpoint).glob("state/0/[0-9]*"))) == expected


def test_file_with_old_modification_time_is_read_exactly_once(spark, inbox, run):
    for rows, days_old in ((EARLY, 0), (LATE, 30), ([], 0)):
        inbox.deliver(*rows, days_old=days_old)
        assert await_termination(sinks.append_to_files(inbox.stream(), run)) == [
            len(rows)
        ]
    assert_same_rows(sinks.read_output_files(spark, run), EARLY + LATE)


def test_upsert_aggregates_matches_null_keys(spark, run, across_a_crash):
    across_a_crash(lambda stream: sinks.upsert_aggregates(sums(stream), ["key"], run))
    assert_same_rows(spark.table(run.name), TOTALS)


def test_apply_batches_is_idempotent_on_replay(table, run, across_a_crash):
    def merge_batch(batch_df, batch_mark):
        merge_into(
            table,
            sums(batch_df.fillna("unknown")),
            Merge.adding(["key"], "n"),
            batch=batch_mark,
        )

    table.create("key string, n bigint")
    across_a_crash(lambda stream: sinks.apply_batches(stream, table, merge_batch, run))
    assert_same_rows(table.read(), [("unknown", 5), *TOTALS[1:]])


def test_apply_batches_retries_after_commit_conflict(spark, table, inbox, run):
    def overwrite_with_conflict(batch_df, batch_mark):
        parent = table.version()
        if parent.number == 0:
            compact(VersionedTable(spark, table.path))
        table.replace_files(
            "merge", parent, table.files(parent), batch_df, batch=batch_mark
        )

    table.create("key string, n bigint")
    inbox.deliver(*EARLY)
    await_termination(
        sinks.apply_batches(inbox.stream(), table, overwrite_with_conflict, run)
    )
    assert_same_rows(table.read(2), EARLY)


@pytest.mark.parametrize(
    "deliveries",
    list(permutations([[("a", 1), ("a", 4), (None, 2)], [("a", 3), (None, 5)]])),
)
def test_upsert_keeps_latest_record_regardless_of_arrival_order(
    frame, table, inbox, run, deliveries
):
    table.overwrite(frame("key string", [["a"], ["a"], ["b"], [None]]))
    for rows in deliveries:
        inbox.deliver(*rows)
    await_termination(sinks.upsert_latest(inbox.stream(), table, ["key"], "n", run))
    assert_same_rows(
        table.read(),
        [("a", 4), ("a", 4), ("b", None), (None, None), (None, 2), (None, 5)],
    )


def test_table_stream_emits_appends_and_ignores_compaction(spark, frame, run, tmp_path):
    source = VersionedTable(spark, f"{tmp_path}/source")
    source.create("key string, n bigint", partition_by="key")
    for rows in ([], EARLY, LATE):
        source.append(frame("key string, n bigint", rows))
        compact(source, all_files=True)
        await_termination(sinks.append_to_files(source.read_stream(), run))
    assert_same_rows(sinks.read_output_files(spark, run), EARLY + LATE)


WRITE_OPERATIONS = {
    "overwrite": lambda table, df: table.overwrite(df),
    "merge": lambda table, df: merge_into(table, df, Merge(["key"])),
    "upsert": lambda table, df: table.upsert(df, ["key"], "n"),
    "update": lambda table, df: update_rows(table, F.col("n") == 1, {"n": F.lit(7)}),
    "delete": lambda table, df: delete_rows(table, F.col("n") > 0),
}


@pytest.mark.parametrize("change", WRITE_OPERATIONS)
def test_table_stream_fails_on_changed_rows_unless_skip_changes_is_set(
    spark, frame, run, tmp_path, change
):
    source = VersionedTable(spark, f"{tmp_path}/source")
    schema = "key string, n bigint"

    def run_stream(**options) -> None:
        await_termination(
            sinks.append_to_files(source.read_stream(**options).filter("n > 0"), run)
        )

    source.overwrite(frame(schema, EARLY))
    run_stream()
    WRITE_OPERATIONS[change](source, frame(schema, [("a", 9), ("z", 9)]))
    source.append(frame(schema, LATE))
    with pytest.raises(
        StreamingQueryException,
        match="version 1 of .* overwrote, changed or deleted rows",
    ):
        run_stream()
    assert_same_rows(sinks.read_output_files(spark, run), EARLY)
    run_stream(skip_changes=True)
    assert_same_rows(sinks.read_output_files(spark, run), EARLY + LATE)


def test_sparse_upserts_do_not_rewrite_existing_files(spark, table, inbox, run):
    initial_version = table.overwrite(
        spark.range(0, 20_000, numPartitions=20).selectExpr("string(id) AS key")
    )
    inbox.deliver(*((str(50 * n), n) for n in range(500)))
    await_termination(sinks.upsert_latest(inbox.stream(), table, ["key"], "n", run))
    assert_same_rows(
        table.files(table.version()).groupBy("added_by").sum("n_rows"),
        [(0, initial_version.n_rows), (1, 500)],
    )
    for _ in ("pending", "folded in"):
        assert table.read().agg(F.count("*"), F.count("n")).first() == (20_100, 500)
        assert not compact(table).pending


def test_foreach_and_console_sinks_process_all_rows(inbox, run, tmp_path):
    inbox.deliver(*LATE)
    foreach_query = sinks.send_rows(
        inbox.stream(), lambda row: (tmp_path / f"sent-{row.n}").touch(), run
    )
    assert await_termination(
        foreach_query, sinks.print_batches(inbox.stream(), run.branch("console"))
    ) == [2, 2]
    assert {path.name for path in tmp_path.glob("sent-*")} == {"sent-3", "sent-5"}


def test_sorting_unaggregated_stream_fails(inbox, run):
    with pytest.raises(AnalysisException, match="Sorting"):
        sinks.append_to_files(inbox.stream().orderBy("n"), run)
