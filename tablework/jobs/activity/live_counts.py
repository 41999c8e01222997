"""Streaming count aggregations over sensor readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablework.functions.times import from_epoch_millis, from_epoch_nanos
from tablework.jobs.tables import READING_SCHEMA, read_table, stream_table
from tablework.streaming.control import StreamRun, await_termination
from tablework.streaming.replay import deliver_in_order
from tablework.streaming.sinks import (
    append_closed_windows,
    read_output_files,
    publish_aggregates,
)
from tablework.streaming.sources import stream_files
from tablework.streaming.windows import aggregate_by_window
from tablework.workspace import make_unique_path


def start_hour_of_day_counts(readings_df: DataFrame, run: StreamRun) -> StreamingQuery:
    """Maintain running counts of readings by activity and hour of day, queryable as `run.name`."""
    hour = F.hour(from_epoch_millis(F.col("arrival_time"))).alias("hour_of_day")
    return publish_aggregates(
        readings_df.groupBy("gt", hour).agg(F.count("*").alias("total_events")), run
    )


def activity_hour_of_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all readings and return the final counts by activity and hour of day."""
    run = StreamRun("activity_by_hour_of_day", make_unique_path(spark, "activity"))
    await_termination(
        start_hour_of_day_counts(stream_table(spark, data_dir, "activity_events"), run)
    )
    return spark.table(run.name)


def start_watermarked_hourly_counts(
    readings_df: DataFrame, run: StreamRun, watermark_delay: str = "2 hours"
) -> StreamingQuery:
    """Append per-activity counts once per hourly event-time window, allowing `watermark_delay` for late data."""
    events_df = readings_df.select(
        "gt", from_epoch_nanos(F.col("creation_time")).alias("created")
    )
    hourly_df = aggregate_by_window(
        events_df,
        "created",
        "1 hour",
        ["gt"],
        F.count("*").alias("n_events"),
        watermark=watermark_delay,
    )
    return append_closed_windows(hourly_df.drop("window_end"), run)


def activity_watermarked_counts(
    spark: SparkSession, data_dir: str, files_per_batch: int = 12
) -> DataFrame:
    """Replay the 'stream' feed in arrival order and return the counts for all closed hourly windows.

    The watermark advances only between micro-batches, so `files_per_batch` determines which late rows are
    counted. Using a fixed batch size keeps the result independent of cluster size.
    """
    run = StreamRun("closed_hours", make_unique_path(spark, "activity"))
    live_df = read_table(spark, data_dir, "activity_events").filter(
        F.col("feed") == "stream"
    )
    deliver_in_order(
        live_df.select("file_no", "creation_time", "gt"), f"{run.home}/inbox", "file_no"
    )
    readings_df = stream_files(
        spark, f"{run.home}/inbox", "parquet", READING_SCHEMA, files_per_batch
    )
    await_termination(start_watermarked_hourly_counts(readings_df, run))
    return read_output_files(spark, run)
