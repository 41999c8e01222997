"""Streaming ingestion of sensor reading files into a Parquet landing directory."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablework.functions.times import from_epoch_millis
from tablework.jobs.tables import READING_SCHEMA, read_table
from tablework.operators.joins import lookup_join
from tablework.plans.arranging import repartition_for_write
from tablework.sources.catalog import (
    register_external_table,
    drop_external_table,
    qualify_table_name,
)
from tablework.sources.json_lines import write_json_lines
from tablework.sources.local import create_local_dataframe
from tablework.sources.storage import Folder
from tablework.streaming.control import TIMEOUT_SECONDS, StreamRun, await_termination
from tablework.streaming.sinks import append_to_files, read_output_files
from tablework.streaming.sources import stream_files
from tablework.workspace import materialize, make_unique_path


def start_ingestion(
    spark: SparkSession,
    input_dir: str,
    run: StreamRun,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream JSON readings from `input_dir` and append them to `run.output` exactly once."""
    readings_df = stream_files(
        spark, input_dir, "json", READING_SCHEMA, files_per_batch
    ).select(
        from_epoch_millis(F.col("arrival_time")).alias("recorded_at"),
        "device",
        F.col("sample_index").alias("user_id"),
        "model",
        "user_name",
        "gt",
        "x",
        "y",
        "z",
    )
    return append_to_files(readings_df, run)


def activity_stream_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all readings as a JSON file stream and return the contents of the landing directory."""
    run = StreamRun("landed_readings", make_unique_path(spark, "activity"))
    write_json_lines(
        read_table(spark, data_dir, "activity_events", READING_SCHEMA),
        f"{run.home}/inbox",
    )
    await_termination(start_ingestion(spark, f"{run.home}/inbox", run))
    return read_output_files(spark, run)


def copy_new_files(
    spark: SparkSession,
    input_dir: str,
    run: StreamRun,
    timeout: float = TIMEOUT_SECONDS,
) -> int:
    """Copy new Parquet readings from `input_dir` in a single incremental run and return the row count."""
    query = append_to_files(
        stream_files(spark, input_dir, "parquet", READING_SCHEMA), run
    )
    [n_rows] = await_termination(query, time_limit=timeout)
    return n_rows


def activity_stream_restart(
    spark: SparkSession, data_dir: str, n_initial_files: int = 18
) -> DataFrame:
    """Report input and output row counts for three runs: initial files, remaining files and no new files."""
    run = StreamRun("copied_readings", make_unique_path(spark, "activity"))
    readings_df = read_table(spark, data_dir, "activity_events")
    input_dir = f"{run.home}/inbox"
    is_initial = F.col("file_no") < n_initial_files
    run_metrics = []
    for run_no, batch_filter in enumerate([is_initial, ~is_initial, None], start=1):
        if batch_filter is not None:
            readings_df.filter(batch_filter).write.parquet(input_dir, "append")
        run_metrics.append(
            (
                run_no,
                copy_new_files(spark, input_dir, run),
                read_output_files(spark, run).count(),
            )
        )
    return create_local_dataframe(
        spark, run_metrics, "run_no int, input_rows bigint, output_rows bigint"
    )


def activity_folder_table(
    spark: SparkSession, data_dir: str, n_initial_files: int = 18
) -> DataFrame:
    """Summarize a partitioned external table by feed and file, before and after another job appends to it."""
    table_path = make_unique_path(spark, "deliveries")
    table_name = qualify_table_name(spark, "delivered_readings")
    readings_df = read_table(spark, data_dir, "activity_events")
    is_initial = F.col("file_no") < n_initial_files

    def append_and_group(df: DataFrame) -> GroupedData:
        repartition_for_write(df, "file_no").write.parquet(
            table_path, "append", partitionBy="file_no"
        )
        drop_external_table(spark, table_name)
        has_files = Folder(spark, table_path).matching("file_no=*")
        return (
            register_external_table(spark, table_name, table_path) if has_files else df
        ).groupBy("feed", "file_no")

    before_df = materialize(
        append_and_group(readings_df.filter(is_initial)).count(), "first-reading"
    )
    after_df = append_and_group(readings_df.filter(~is_initial)).agg(
        F.count("*").alias("rows_after"),
        F.count_distinct("geolocation.country").alias("n_countries"),
        F.max("arrival_time").alias("last_arrival"),
    )
    report_df = lookup_join(
        after_df, before_df, ["feed", "file_no"], "left"
    ).withColumn("rows_before", F.zeroifnull("count"))
    return materialize(
        report_df.select("feed", "file_no", "rows_before", *after_df.columns[2:]),
        "second-reading",
    )
