"""Streaming aggregations over event files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablework.functions.times import from_epoch_seconds, minute_label, to_epoch_seconds
from tablework.jobs.tables import read_table
from tablework.sources.storage import Folder
from tablework.streaming.control import (
    StreamRun,
    await_termination,
    running,
    wait_until_idle,
)
from tablework.streaming.replay import deliver_json
from tablework.streaming.sinks import (
    append_to_table,
    output_table,
    publish_aggregates,
    upsert_aggregates,
)
from tablework.streaming.sources import stream_files
from tablework.streaming.windows import aggregate_by_window
from tablework.workspace import make_unique_path

EVENT_SCHEMA = "event_id bigint, event_type string, ts timestamp_ntz"
EPOCH_EVENT_SCHEMA = "event_id bigint, event_type string, ts bigint"


def replay_events(spark: SparkSession, data_dir: str, input_dir: str) -> DataFrame:
    """Replay the stored events as a JSON file stream with schema `EVENT_SCHEMA`."""
    deliver_json(read_table(spark, data_dir, "events", EVENT_SCHEMA), input_dir)
    return stream_files(spark, input_dir, "json", EVENT_SCHEMA)


def start_hourly_counts(events: DataFrame, run: StreamRun) -> StreamingQuery:
    """Publish the complete event counts as `run.name` after each micro-batch, grouped and sorted by hour and type."""
    hourly_counts = aggregate_by_window(
        events, "ts", "1 hour", ["event_type"], F.count("*").alias("n_events")
    )
    return publish_aggregates(
        hourly_counts.drop("window_end"), run, order_by=["window_start", "event_type"]
    )


def event_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed events per hour and type. Late events are never dropped."""
    run = StreamRun("events_per_hour", make_unique_path(spark, "events"))
    await_termination(
        start_hourly_counts(replay_events(spark, data_dir, f"{run.home}/inbox"), run)
    )
    return spark.table(run.name)


def start_raw_and_minute_counts(
    spark: SparkSession, input_dir: str, run: StreamRun
) -> tuple[StreamingQuery, StreamingQuery]:
    """Stream JSON events with epoch-second timestamps into `<run.name>_raw` and `<run.name>_per_minute`.

    Each sink has its own query, so either can lag or be restarted independently.
    """
    events = stream_files(spark, input_dir, "json", EPOCH_EVENT_SCHEMA).withColumn(
        "ts", from_epoch_seconds(F.col("ts"))
    )
    counts = aggregate_by_window(
        events, "ts", "1 minute", ["event_type"], F.count("*").alias("n_events")
    ).select(
        "event_type",
        "window_end",
        minute_label(F.col("window_end")).alias("window_label"),
        "n_events",
    )
    raw_query = append_to_table(
        events, output_table(spark, run.branch("raw")), run.branch("raw")
    )
    try:
        return raw_query, upsert_aggregates(
            counts, ["event_type", "window_end"], run.branch("per_minute")
        )
    except Exception:
        raw_query.stop()
        raise


def event_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed events per minute and type, while writing the raw events to a second sink.

    Both queries start before the files arrive and are stopped once all input has been processed.
    """
    run = StreamRun(
        "live_events", make_unique_path(spark, "events"), every="100 milliseconds"
    )
    events = read_table(spark, data_dir, "events", EVENT_SCHEMA)
    input_dir = f"{run.home}/inbox"
    Folder(spark, input_dir).create()
    queries = start_raw_and_minute_counts(spark, input_dir, run)
    with running(*queries):
        deliver_json(events.withColumn("ts", to_epoch_seconds(F.col("ts"))), input_dir)
        for query in queries:
            wait_until_idle(query)
    return spark.table(run.branch("per_minute").name)
