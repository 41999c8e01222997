"""Batch and streaming enrichment of flights with airline data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablework.jobs.tables import read_queue, read_table, stream_queue
from tablework.operators.joins import lookup_join
from tablework.sources.catalog import save_table, qualify_table_name
from tablework.streaming.control import StreamRun, await_termination
from tablework.streaming.queues import (
    append_to_capture,
    decode_messages,
    stream_capture,
)
from tablework.streaming.sinks import output_table, publish_aggregates, upsert_latest
from tablework.versioned import VersionedTable, compact
from tablework.workspace import make_unique_path

# Schema of the flight message body.
FLIGHT_MESSAGE_SCHEMA = (
    "Year int, Month int, DayOfMonth int, UniqueCarrier string, FlightNum int, TailNum string, "
    "ActualElapsedTime int, arrDelay int, depDelay int"
)
FLIGHT_KEY = ("flight_num", "tail_num", "airline_name")


def enrich_flights(
    flights: DataFrame, airlines: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Join flights to airlines on carrier code, producing one row per matching airline, and add the total delay."""
    airline_lookup = airlines.select(
        F.col("airline_code").alias("unique_carrier"), "airline_name", "alliance"
    )
    return lookup_join(flights, airline_lookup, ["unique_carrier"]).select(
        "flight_year",
        "flight_month",
        "day_of_month",
        "airline_name",
        "alliance",
        "flight_num",
        "tail_num",
        "actual_elapsed_time",
        "arr_delay",
        "dep_delay",
        (F.col("arr_delay").cast("long") + F.col("dep_delay")).alias("tot_delay"),
        *passthrough_cols,
    )


def publish_flights(
    flights: DataFrame, airlines: DataFrame, table: VersionedTable
) -> None:
    """Overwrite the table with the enriched flights, sorted by tail number for aircraft lookups."""
    table.overwrite(enrich_flights(flights, airlines))
    compact(table, ["tail_num"])


def flight_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish flights with their airline, alliance and total delay as the versioned table `enriched_flights`."""
    airlines = save_table(
        read_table(spark, data_dir, "airline_codes"),
        qualify_table_name(spark, "airlines"),
    )
    table = VersionedTable(
        spark, make_unique_path(spark, "flights"), "enriched_flights"
    )
    publish_flights(read_table(spark, data_dir, "flights"), airlines, table)
    return table.read()


def decode_flights(messages: DataFrame) -> DataFrame:
    """Decode flight messages and rename their fields to match the flight table, keeping `sequence_number`."""
    return decode_messages(messages, FLIGHT_MESSAGE_SCHEMA).withColumnsRenamed(
        {
            "Year": "flight_year",
            "Month": "flight_month",
            "DayOfMonth": "day_of_month",
            "UniqueCarrier": "unique_carrier",
            "FlightNum": "flight_num",
            "TailNum": "tail_num",
            "ActualElapsedTime": "actual_elapsed_time",
            "arrDelay": "arr_delay",
            "depDelay": "dep_delay",
        }
    )


def start_flight_upserts(
    messages: DataFrame, airlines: DataFrame, table: VersionedTable, run: StreamRun
) -> StreamingQuery:
    """Upsert streamed messages into the enriched flight table on `FLIGHT_KEY`. All matching rows are updated."""

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        return enrich_flights(batch_df, airlines, "sequence_number")

    return upsert_latest(
        decode_flights(messages),
        table,
        FLIGHT_KEY,
        "sequence_number",
        run,
        enrich_batch,
    )


def flight_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all captured flight messages into the enriched flight table and return the result."""
    run = StreamRun("current_flights", make_unique_path(spark, "flights"))
    table = output_table(spark, run)
    airlines = read_table(spark, data_dir, "airline_codes")
    table.overwrite(enrich_flights(read_table(spark, data_dir, "flights"), airlines))
    append_to_capture(read_queue(spark, data_dir, "flights"), f"{run.home}/capture")
    await_termination(
        start_flight_upserts(
            stream_capture(spark, f"{run.home}/capture"), airlines, table, run
        )
    )
    return table.read().drop("sequence_number")


def start_airline_counts(
    messages: DataFrame, airlines: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Start a query that publishes the running count of flight messages per airline as `run.name`."""
    carrier_counts = messages.sparkSession.sql(
        "SELECT unique_carrier AS airline_code, count(*) AS n FROM {flights} GROUP BY unique_carrier",
        flights=decode_flights(messages),
    )

    def aggregate_by_airline(counts: DataFrame) -> DataFrame:
        joined = lookup_join(counts, airlines, ["airline_code"])
        return joined.groupBy("alliance", "airline_name").agg(
            F.sum("n").alias("num_flights")
        )

    return publish_aggregates(carrier_counts, run, prepare=aggregate_by_airline)


def flight_stream_airline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the flight queue and return the final message counts per alliance and airline."""
    run = StreamRun("flights_per_airline", make_unique_path(spark, "flights"))
    airlines = read_table(spark, data_dir, "airline_codes")
    await_termination(
        start_airline_counts(stream_queue(spark, data_dir, "flights"), airlines, run)
    )
    return spark.table(run.name)
