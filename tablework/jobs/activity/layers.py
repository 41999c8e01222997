"""Medallion pipeline for sensor readings: bronze (raw), silver (typed and flattened) and gold (hourly counts)."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablework.functions.times import from_epoch_nanos, second_of_epoch_millis
from tablework.jobs.tables import READING_SCHEMA, read_table, stream_table
from tablework.operators.joins import lookup_join
from tablework.sources.json_lines import read_json_lines, write_json_lines
from tablework.streaming.control import StreamRun, await_termination
from tablework.streaming.sinks import append_to_table, output_table, upsert_aggregates
from tablework.streaming.sources import stream_files
from tablework.streaming.windows import aggregate_by_window
from tablework.workspace import make_unique_path

GOLD_KEY = ("window_start", "gt", "country_code3")

_DELIVERY_COLUMNS = ("feed", "file_no")


def typed_readings(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Flatten readings, convert epoch values to timestamps and add the alpha-3 country code where one matches."""
    codes_df = countries.select(
        F.col("english_short_name").alias("country"),
        F.col("alpha3_code").alias("country_code3"),
    )
    flattened_df = raw.select(
        second_of_epoch_millis(F.col("arrival_time")).alias("arrival_time"),
        from_epoch_nanos(F.col("creation_time")).alias("creation_time"),
        "device",
        "sample_index",
        "model",
        "user_name",
        "gt",
        "x",
        "y",
        "z",
        "geolocation.country",
        "geolocation.city",
    )
    return lookup_join(flattened_df, codes_df, ["country"], "left")


def aggregate_hourly_activity(silver_df: DataFrame) -> DataFrame:
    """Count readings by arrival hour, activity and country."""
    hourly_df = aggregate_by_window(
        silver_df,
        "arrival_time",
        "1 hour",
        ["gt", "country_code3"],
        F.count("*").alias("n_events"),
    )
    return hourly_df.select(
        "window_start",
        F.hour("window_start").alias("hour_of_day"),
        "gt",
        "country_code3",
        "n_events",
    )


class ActivityMedallionPipeline:
    """Three independently checkpointed streams that populate the `<run.name>_bronze`, `_silver` and `_gold` tables.

    Gold has no watermark because a backfill may update any hourly window.
    """

    def __init__(self, raw: DataFrame, countries: DataFrame, run: StreamRun):
        self._raw = raw
        self._countries = countries
        self._run = run
        self.bronze, self.silver, self.gold = (
            output_table(raw.sparkSession, run.branch(layer))
            for layer in ("bronze", "silver", "gold")
        )

    def start_bronze(self) -> StreamingQuery:
        return append_to_table(self._raw, self.bronze, self._run.branch("bronze"))

    def start_silver(self) -> StreamingQuery:
        transform = partial(typed_readings, countries=self._countries)
        return append_to_table(
            self.bronze.read_stream(),
            self.silver,
            self._run.branch("silver"),
            transform,
        )

    def start_gold(self) -> StreamingQuery:
        return upsert_aggregates(
            aggregate_hourly_activity(self.silver.read_stream()),
            GOLD_KEY,
            self._run.branch("gold"),
        )

    def catch_up(self) -> None:
        """Process all pending rows through each layer in sequence. Only for runs without a trigger interval."""
        for start_layer in (self.start_bronze, self.start_silver, self.start_gold):
            await_termination(start_layer())

    def backfill(self, source: str) -> None:
        """Append historical JSON files to bronze in one batch. Silver picks up only the appended rows."""
        self.bronze.append(read_json_lines(self.bronze.spark, source, self._raw.schema))


def _build_pipeline(
    raw: DataFrame, data_dir: str, run_dir: str
) -> ActivityMedallionPipeline:
    countries = read_table(raw.sparkSession, data_dir, "country_codes")
    return ActivityMedallionPipeline(raw, countries, StreamRun("activity", run_dir))


def activity_silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all readings as a JSON file stream and return the silver table."""
    run_dir = make_unique_path(spark, "activity")
    write_json_lines(
        read_table(spark, data_dir, "activity_events").drop(*_DELIVERY_COLUMNS),
        f"{run_dir}/inbox",
    )
    pipeline = _build_pipeline(
        stream_files(spark, f"{run_dir}/inbox", "json", READING_SCHEMA),
        data_dir,
        run_dir,
    )
    await_termination(pipeline.start_bronze())
    await_termination(pipeline.start_silver())
    return pipeline.silver.read()


def activity_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all readings through the medallion pipeline and return the gold table."""
    raw = stream_table(spark, data_dir, "activity_events").drop(*_DELIVERY_COLUMNS)
    pipeline = _build_pipeline(raw, data_dir, make_unique_path(spark, "activity"))
    pipeline.catch_up()
    return pipeline.gold.read()


def activity_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the 'stream' feed, then compare gold counts before and after backfilling all other feeds."""
    run_dir = make_unique_path(spark, "activity")
    is_live = F.col("feed") == "stream"
    history_df = read_table(spark, data_dir, "activity_events").filter(~is_live)
    write_json_lines(history_df.drop(*_DELIVERY_COLUMNS), f"{run_dir}/history")

    live_df = stream_table(spark, data_dir, "activity_events").filter(is_live)
    pipeline = _build_pipeline(live_df.drop(*_DELIVERY_COLUMNS), data_dir, run_dir)
    pipeline.catch_up()
    before_df = pipeline.gold.read().select(
        *GOLD_KEY, F.col("n_events").alias("count_before")
    )
    pipeline.backfill(f"{run_dir}/history")
    pipeline.catch_up()
    after_df = pipeline.gold.read().select(
        *GOLD_KEY, F.col("n_events").alias("count_after")
    )
    comparison_df = lookup_join(
        after_df, before_df, GOLD_KEY, "left", nulls_match=True
    ).fillna(0, ["count_before"])
    return comparison_df.select(*GOLD_KEY, "count_before", "count_after")
