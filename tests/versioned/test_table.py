from datetime import UTC, date, timedelta, timezone

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tablework.operators.checks import SchemaMismatch
from tablework.plans.explain import summarize_plan
from tablework.plans.parallel import run_concurrently
from tablework.versioned import (
    BatchMark,
    ConcurrentCommit,
    VersionedTable,
    VersionUnavailable,
)
from tests.comparing import assert_same_rows
from tests.odd_tables import EDGE_CASE_STRINGS

A = (1, "Norway", 10)
B = (2, "Peru", 20)
C = (3, None, None)


def test_every_version_stays_readable(table, other_writer, lines):
    table.overwrite(lines(A, A), partition_by="country")
    initial_df = table.read()
    table.append(lines(B, C))
    table.append(lines())
    table.overwrite(lines(C))
    for version, expected in enumerate([[A, A], [A, A, B, C], [A, A, B, C], [C]]):
        assert_same_rows(other_writer.read(version), expected)
    assert_same_rows(initial_df, [A, A])
    assert_same_rows(table.changes(0, 3), [(*A, 2, 0), (*C, 0, 1)])
    assert_same_rows(
        other_writer.history().drop("committed_at", "rows_updated"),
        [
            (0, "write", 2, 0, 2),
            (1, "append", 2, 0, 4),
            (2, "append", 0, 0, 4),
            (3, "write", 1, 4, 1),
        ],
    )


def test_read_fails_on_missing_version(table, lines):
    with pytest.raises(VersionUnavailable, match="no version yet"):
        table.read()
    table.create(lines().schema)
    assert table.read().isEmpty()
    for version in (-1, 1):
        with pytest.raises(VersionUnavailable, match=f"no version {version}"):
            table.read(version)


def test_time_travel_by_timestamp(table, lines):
    first_ts, second_ts = (table.append(lines(row)).committed_at for row in (A, B))
    epsilon = timedelta(microseconds=1)
    non_utc_ts = (
        (second_ts - epsilon)
        .replace(tzinfo=UTC)
        .astimezone(timezone(timedelta(hours=5)))
    )
    assert [
        table.version_at(ts).number
        for ts in (first_ts, second_ts - epsilon, non_utc_ts, second_ts)
    ] == [0, 0, 0, 1]
    assert_same_rows(table.read_as_of(first_ts), [A])
    with pytest.raises(VersionUnavailable, match="had no version at"):
        table.read_as_of(first_ts - epsilon)


def test_new_reader_loads_long_version_history(table, other_writer, lines):
    for n in range(23):
        table.append(lines((n, None, n)))
    assert other_writer.version().number == 22
    assert [other_writer.version(version).n_rows for version in range(23)] == list(
        range(1, 24)
    )
    assert_same_rows(other_writer.read(21), [(n, None, n) for n in range(22)])


def test_table_name_resolves_to_latest_version(spark, table, lines):
    named_table = VersionedTable(spark, table.path, "named_lines")
    named_table.overwrite(lines(A))
    named_table.append(lines(B))
    assert_same_rows(spark.sql("SELECT * FROM named_lines"), [A, B])


def test_partitioning_supports_edge_case_strings(table, lines):
    countries = [None, "Peru", "peru", "Peru ", "007", "a.", "a+b", *EDGE_CASE_STRINGS]
    rows = [(n, country, n) for n, country in enumerate(countries)]
    table.overwrite(lines(*rows), partition_by="country")
    assert_same_rows(table.read(), rows)
    assert_same_rows(
        table.detail().drop("size_bytes"), [(country, 1, 1) for _, country, _ in rows]
    )


@pytest.mark.usefixtures("cluster_like")
def test_write_splits_skewed_partition_and_limits_file_count(spark, table):
    table.overwrite(
        spark.range(0, 40_000, numPartitions=40).selectExpr(
            "id % 100 > 0 AS is_common"
        ),
        "is_common",
    )
    assert table.version().n_files <= 16
    assert max(file.n_rows for file in table.files(table.version()).collect()) <= 20_000


def test_partitioning_supports_dates_and_rejects_doubles(table, frame):
    df = frame(
        "day date, x double",
        [(date.min, 1.0), (date(1582, 10, 10), 2.0), (date.max, 3.0), (None, 4.0)],
    )
    table.overwrite(df, partition_by="day")
    assert_same_rows(table.read(), df)
    with pytest.raises(SchemaMismatch, match="double"):
        table.overwrite(df, partition_by="x")


@pytest.mark.parametrize("country", ["Peru", "Côte d'Or", ""])
def test_partition_filter_prunes_other_partitions(table, lines, tmp_path, country):
    table.overwrite(lines(A, C, (4, "Türkiye", 0)), partition_by="country")
    for path in tmp_path.rglob("_partition=*/*.parquet"):
        path.write_text("spoiled on purpose")
    table.append(lines((9, country, 9)))
    filtered_df = table.read().filter(F.col("country") == country)
    assert "[]" not in summarize_plan(filtered_df).partition_filters
    assert_same_rows(filtered_df, [(9, country, 9)])


def test_detail_counts_only_current_version_files(table, lines, tmp_path):
    table.overwrite(lines(A, B, C))
    table.overwrite(lines(A).coalesce(1))
    [path] = tmp_path.glob("*/_version=1/_kind=*/*.parquet")
    assert_same_rows(table.detail(), [(1, 1, path.stat().st_size)])


def test_append_schema_enforcement_and_evolution(table, lines, frame):
    table.overwrite(lines(A))
    extra_column_df = frame("note string, n int, id int", [("late", 20, 2)])
    with pytest.raises(
        SchemaMismatch, match="column n is int in the table, not string"
    ):
        table.append(frame("id int, n string"), extend_schema=True)
    with pytest.raises(SchemaMismatch, match="no column note"):
        table.append(extra_column_df)
    assert table.append(extra_column_df, extend_schema=True).number == 1
    assert_same_rows(table.read(), [(*A, None), (2, None, 20, "late")])
    assert_same_rows(table.read(0), [A])


def test_failed_write_does_not_commit_version(spark, table):
    table.overwrite(spark.range(3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.append(spark.range(1000).selectExpr("1 div (999 - id) AS id"))
    assert table.append(spark.range(3, 5)).number == 1
    assert_same_rows(table.read(), spark.range(5))


def test_task_retries_do_not_duplicate_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    df = spark.range(0, 50_000, numPartitions=2)
    assert (
        table.overwrite(df.mapInArrow(fail_first_attempt, "id bigint")).n_rows == 50_000
    )
    assert table.read().distinct().count() == 50_000


def test_concurrent_appends_all_commit(spark, table, lines):
    table.overwrite(lines(A))
    run_concurrently(
        spark,
        lambda n: VersionedTable(spark, table.path).append(lines((n, None, n))),
        range(6),
    )
    assert table.version().number == 6
    assert_same_rows(table.read(), [A, *((n, None, n) for n in range(6))])


def inject_concurrent_commit(monkeypatch, table, commit):
    """Patch `table` to call `commit` just before publishing its next staged version."""

    def publish_after_commit(staging_dir, destination):
        monkeypatch.undo()
        commit()
        return table.folder.publish(staging_dir, destination)

    monkeypatch.setattr(table.folder, "publish", publish_after_commit)


def test_conflicting_append_is_retried_with_new_partitioning(
    table, other_writer, lines, monkeypatch
):
    table.overwrite(lines(A), partition_by="n")
    inject_concurrent_commit(
        monkeypatch,
        table,
        lambda: other_writer.overwrite(lines(B), partition_by="country"),
    )
    version = table.append(lines(A, C))
    assert (version.number, version.partition_by) == (2, "country")
    assert_same_rows(table.read(), [A, B, C])
    assert table.folder.matching("_drafts/*") == []


def test_concurrent_append_of_same_batch_is_rejected(
    table, other_writer, lines, monkeypatch
):
    batch_mark = BatchMark("stream", 0)
    inject_concurrent_commit(
        monkeypatch, table, lambda: other_writer.append(lines(A), batch=batch_mark)
    )
    with pytest.raises(ConcurrentCommit):
        table.append(lines(A), batch=batch_mark)
    assert_same_rows(table.read(), [A])


def test_commit_based_on_stale_version_is_rejected(table, other_writer, lines):
    stale_version = table.overwrite(lines(A))
    other_writer.append(lines(B))
    with pytest.raises(ConcurrentCommit):
        table.replace_files(
            "update", stale_version, table.files(stale_version), lines(C)
        )
    assert_same_rows(table.read(), [A, B])


def test_read_does_not_require_earlier_commit_metadata_or_manifests(
    table, other_writer, lines, tmp_path
):
    for row in (A, B, C):
        table.append(lines(row))
    for path in [
        *tmp_path.glob("*/_version=[01]/*.json"),
        *tmp_path.glob("*/_version=[01]/manifest/*.parquet"),
    ]:
        path.write_text("spoiled on purpose")
    assert_same_rows(other_writer.read(), [A, B, C])
    assert_same_rows(
        other_writer.files(other_writer.version()).select("added_by", "n_rows"),
        [(0, 1), (1, 1), (2, 1)],
    )


def test_pending_upserts_are_merged_on_read_and_materialized_before_other_writes(
    table, other_writer, lines
):
    table.overwrite(lines(A, A, B), partition_by="country")
    table.upsert(lines((1, "Mali", 11), (2, "Chad", 19), (7, None, 1)), ["id"], "n")
    table.upsert(lines((7, "Peru", 2), (None, None, 3)), ["id"], "n")
    expected = [(1, "Mali", 11), (1, "Mali", 11), B, (7, "Peru", 2), (None, None, 3)]
    assert_same_rows(other_writer.read(), expected)
    assert_same_rows(
        table.changes(1, 2),
        [(7, None, 1, 1, 0), (7, "Peru", 2, 0, 1), (None, None, 3, 0, 1)],
    )
    assert not table.append(lines(A)).pending
    assert_same_rows(table.read(), [*expected, A])
    assert_same_rows(table.read(2), expected)
