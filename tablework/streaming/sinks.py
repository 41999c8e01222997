"""Streaming sinks. The file and table sinks guarantee exactly-once writes across restarts and failures.

A sink's `prepare` transform runs on each micro-batch before it is written. Use it to join against a table of any
size: unlike a stream, a micro-batch can be inspected for skewed join keys.
"""

import json
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablework.operators.merge import Merge, get_latest_changes
from tablework.session import session_settings
from tablework.sources.local import create_local_dataframe
from tablework.sources.storage import Folder
from tablework.streaming.control import StreamRun
from tablework.versioned import BatchMark, ConcurrentCommit, VersionedTable, merge_into

BatchTransform = Callable[[DataFrame], DataFrame]

_SCHEMA_FILE = "_schema.json"


def _identity(batch: DataFrame) -> DataFrame:
    return batch


def append_to_files(stream_df: DataFrame, run: StreamRun) -> StreamingQuery:
    """Append the stream to the Parquet directory `run.output`."""
    Folder(stream_df.sparkSession, run.output).write_text(
        _SCHEMA_FILE, stream_df.schema.json()
    )
    return run.writer(stream_df, "append").start(run.output, "parquet")


def read_output_files(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read the rows committed by `append_to_files` so far. The result is empty before the first micro-batch."""
    schema = StructType.fromJson(
        json.loads(Folder(spark, run.output).read_text(_SCHEMA_FILE))
    )
    return spark.read.schema(schema).parquet(run.output)


def apply_batches(
    stream_df: DataFrame,
    table: VersionedTable,
    commit_batch: Callable[[DataFrame, BatchMark], object],
    run: StreamRun,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `commit_batch(batch, batch_mark)` for each micro-batch not yet applied to the table.

    `commit_batch` must create one table version and record the batch mark with it. The mark keeps writes
    idempotent when Spark replays a micro-batch after a failure. A commit that conflicts with a concurrent
    writer, such as a compaction, is retried once before the stream fails.
    """

    def commit_idempotently(batch: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(
            Folder(table.spark, run.checkpoint).read_text("metadata")
        )["id"]
        batch_mark = BatchMark(stream_id, batch_id)
        if table.has_applied(batch_mark):
            # Force evaluation, because an aggregation saves its state only when the micro-batch is computed.
            batch.write.format("noop").mode("overwrite").save()
            return
        try:
            commit_batch(batch, batch_mark)
        except ConcurrentCommit:
            if not table.has_applied(batch_mark):
                commit_batch(batch, batch_mark)

    return run.writer(stream_df, output_mode).foreachBatch(commit_idempotently).start()


def append_to_table(
    stream_df: DataFrame,
    table: VersionedTable,
    run: StreamRun,
    prepare: BatchTransform = _identity,
) -> StreamingQuery:
    """Append each micro-batch to a versioned table. Batch jobs may append to the same table."""
    table.create(
        prepare(
            create_local_dataframe(stream_df.sparkSession, [], stream_df.schema)
        ).schema
    )
    return apply_batches(
        stream_df,
        table,
        lambda batch, batch_mark: table.append(prepare(batch), batch=batch_mark),
        run,
    )


def append_closed_windows(windowed_df: DataFrame, run: StreamRun) -> StreamingQuery:
    """Append each row of a watermarked aggregation to the directory `run.output` once its window has closed."""
    with _override_state_partitions(windowed_df, run):
        return append_to_files(windowed_df, run)


def publish_aggregates(
    aggregated_df: DataFrame,
    run: StreamRun,
    order_by: Sequence[str] = (),
    prepare: BatchTransform = _identity,
) -> StreamingQuery:
    """Overwrite the run's `output_table` with the complete aggregation result after each micro-batch.

    Suitable for results with few groups, and the only way to publish them sorted.
    """
    table = output_table(aggregated_df.sparkSession, run)
    table.create(
        prepare(
            create_local_dataframe(aggregated_df.sparkSession, [], aggregated_df.schema)
        ).schema
    )

    def commit_batch(result_df: DataFrame, batch_mark: BatchMark) -> None:
        table.overwrite(prepare(result_df), order_by=order_by, batch=batch_mark)

    with _override_state_partitions(aggregated_df, run):
        return apply_batches(aggregated_df, table, commit_batch, run, "complete")


def upsert_aggregates(
    aggregated_df: DataFrame, keys: Sequence[str], run: StreamRun
) -> StreamingQuery:
    """Upsert only the groups changed by each micro-batch into the run's `output_table`.

    Suitable for results that keep growing, such as counts per minute. Key matching is null-safe.
    """
    table = output_table(aggregated_df.sparkSession, run)
    table.create(aggregated_df.schema)

    def commit_batch(updates_df: DataFrame, batch_mark: BatchMark) -> None:
        merge_into(table, updates_df, Merge(keys, nulls_match=True), batch=batch_mark)

    with _override_state_partitions(aggregated_df, run):
        return apply_batches(aggregated_df, table, commit_batch, run, "update")


def upsert_latest(
    stream_df: DataFrame,
    table: VersionedTable,
    keys: Sequence[str],
    sequence_column: str,
    run: StreamRun,
    prepare: BatchTransform = _identity,
) -> StreamingQuery:
    """Upsert the latest change per key, equivalent to applying all changes in `sequence_column` order.

    The sequence column is added to the table so that a late-arriving older change cannot overwrite a newer
    one. A change with a null in any key column never matches and is inserted.

    Each micro-batch writes only its own changes, which are merged on read. They are merged into the base files by any
    compaction, or at the latest when they outnumber the base rows, which keeps the cost proportional to the input.
    """

    def commit_batch(batch: DataFrame, batch_mark: BatchMark) -> None:
        version = table.upsert(
            get_latest_changes(prepare(batch), keys, sequence_column),
            keys,
            sequence_column,
            batch_mark,
        )
        if version.n_rows > 2 * table.version(version.pending.since - 1).n_rows:
            table.settled()

    return apply_batches(stream_df, table, commit_batch, run)


def send_rows(
    stream_df: DataFrame, send_row: Callable[[Row], None], run: StreamRun
) -> StreamingQuery:
    """Call `send_row` for each row on the executors. Delivery is at-least-once: rows may be resent after a failure."""
    return run.writer(stream_df, "append").foreach(send_row).start()


def print_batches(
    stream_df: DataFrame, run: StreamRun, output_mode: str = "append"
) -> StreamingQuery:
    """Print the first rows of each micro-batch to the console for debugging."""
    return run.writer(stream_df, output_mode).start(format="console")


def output_table(spark: SparkSession, run: StreamRun) -> VersionedTable:
    """Return the versioned table at `run.output`, queryable as `run.name`."""
    return VersionedTable(spark, run.output, run.name)


def _override_state_partitions(
    stream_df: DataFrame, run: StreamRun
) -> AbstractContextManager[None]:
    settings = (
        {"spark.sql.shuffle.partitions": run.state_partitions}
        if run.state_partitions
        else {}
    )
    return session_settings(stream_df.sparkSession, settings)
