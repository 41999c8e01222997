"""CLI commands. Each takes a SparkSession followed by its own arguments."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablework import versioned
from tablework.jobs import find_queries
from tablework.jobs.activity import landing, layers
from tablework.jobs.flights import delay_models
from tablework.jobs.flights import loads as flights
from tablework.jobs.invoices import loads as invoices
from tablework.jobs.people import cleaning
from tablework.jobs.retail import catalog, orders
from tablework.jobs.tables import READING_SCHEMA, SCHEMAS, register_views
from tablework.jobs.warehouse import run_log
from tablework.ml.trees import Boosting
from tablework.operators.merge import Merge
from tablework.operators.profile import profile_columns
from tablework.streaming.control import StreamRun, await_termination
from tablework.streaming.queues import stream_capture
from tablework.streaming.sources import stream_files
from tablework.versioned import VersionedTable

_PREVIEW_ROWS = 20


def run(
    spark: SparkSession, query: str, data_dir: str, output: str | None = None
) -> None:
    """Run a query against the tables in a data directory."""
    _write_or_show(find_queries()[query](spark, data_dir), output)


def sql(
    spark: SparkSession, statement: str, data_dir: str, output: str | None = None
) -> None:
    """Run a Spark SQL statement against the tables in a data directory."""
    register_views(spark, data_dir)
    _write_or_show(spark.sql(statement), output)


def profile(spark: SparkSession, source: str, output: str | None = None) -> None:
    """Profile every column of a Parquet dataset."""
    _write_or_show(profile_columns(spark.read.parquet(source)), output)


def load_catalog(spark: SparkSession, source: str, table: str, path: str) -> None:
    """Overwrite a named product table from quoted CSV files."""
    print(
        f"{catalog.load_catalog(spark, source, table, path).count()} products in {table}"
    )


def load_flights(spark: SparkSession, pattern: str, table: str, path: str) -> None:
    """Overwrite a named flight table from CSV files matching a pattern, inferring the schema."""
    print(
        f"{flights.load_flights(spark, pattern, table, path).count()} flights in {table}"
    )


def load_invoices(spark: SparkSession, path: str, sources: Sequence[str]) -> None:
    """Overwrite a versioned invoice table from the first CSV source, then append the remaining sources."""
    table = VersionedTable(spark, path)
    invoices.load_invoices(table, sources[0], sources[1:])
    _print_table_summary(table)


def export_flights(spark: SparkSession, source: str, target: str) -> None:
    """Build the warehouse extract from a directory of flight CSV files."""
    print(
        f"{flights.export_for_warehouse(spark, source, target).count()} flights in {target}"
    )


def dedup_people(spark: SparkSession, source: str, target: str) -> None:
    """Deduplicate person records from colon-delimited files and write them as Parquet."""
    print(
        f"{cleaning.dedup_people_files(spark, source, target).count()} persons in {target}"
    )


def log_run(
    spark: SparkSession, log: str, ran_by: str = run_log.DEFAULT_CALLER
) -> None:
    """Append this run to a log and print the log's path."""
    print(run_log.record_run(spark, log, ran_by))


def land_readings(
    spark: SparkSession, inbox: str, home: str, every: str | None = None
) -> None:
    """Ingest new JSON readings from an input directory into Parquet."""
    _await_queries(
        landing.start_ingestion(spark, inbox, StreamRun("landed_readings", home, every))
    )


def refine_readings(
    spark: SparkSession, inbox: str, countries: str, home: str, every: str | None = None
) -> None:
    """Process new JSON readings from an input directory through the bronze, silver and gold tables."""
    raw_df = stream_files(spark, inbox, "json", READING_SCHEMA)
    pipeline = layers.ActivityMedallionPipeline(
        raw_df, spark.read.parquet(countries), StreamRun("activity", home, every)
    )
    if every:
        _await_queries(
            pipeline.start_bronze(), pipeline.start_silver(), pipeline.start_gold()
        )
    else:
        pipeline.catch_up()
    _print_table_summary(pipeline.gold)


def upsert_orders(
    spark: SparkSession,
    capture: str,
    products: str,
    path: str,
    home: str,
    every: str | None = None,
) -> None:
    """Upsert new order messages from a queue capture into the versioned table of enriched orders."""
    table = VersionedTable(spark, path)
    stream_run = StreamRun("order_upserts", home, every)
    table.create(orders.ENRICHED_ORDER_SCHEMA)
    _await_queries(
        orders.start_order_upserts(
            stream_capture(spark, capture),
            spark.read.parquet(products),
            table,
            stream_run,
        )
    )


def train_delay_model(
    spark: SparkSession, source: str, model: str, iterations: int = Boosting.iterations
) -> None:
    """Train and save a boosted-tree delay model from a Parquet dataset of flights."""
    labelled_df = delay_models.label_flights(spark.read.parquet(source))
    delay_models.train_delay_model(labelled_df, Boosting(iterations), model)


def score_flights(
    spark: SparkSession, inbox: str, model: str, home: str, every: str | None = None
) -> None:
    """Score new flights from a Parquet input directory with a saved delay model."""
    flights_df = stream_files(spark, inbox, "parquet", SCHEMAS["flights"])
    _await_queries(
        delay_models.start_delay_scoring(
            flights_df, model, StreamRun("scored_flights", home, every)
        )
    )


def table_read(
    spark: SparkSession,
    path: str,
    version: int | None = None,
    as_of: str | None = None,
    output: str | None = None,
) -> None:
    """Read a versioned table at its latest version, a given version, or a UTC timestamp like 2024-03-01T12:00."""
    if as_of and version is not None:
        raise ValueError("give either a version or a time")
    table = VersionedTable(spark, path)
    _write_or_show(
        (
            table.read_as_of(datetime.fromisoformat(as_of))
            if as_of
            else table.read(version)
        ),
        output,
    )


def table_history(spark: SparkSession, path: str, output: str | None = None) -> None:
    """List the versions of a versioned table, newest first."""
    _write_or_show(
        VersionedTable(spark, path).history().orderBy(F.desc("table_version")), output
    )


def table_detail(spark: SparkSession, path: str, output: str | None = None) -> None:
    """List the row count, file count and size in bytes of each partition of a versioned table."""
    _write_or_show(VersionedTable(spark, path).detail(), output)


def table_merge(
    spark: SparkSession,
    path: str,
    source: str,
    keys: Sequence[str],
    rejects: str | None = None,
) -> None:
    """Upsert a Parquet dataset into a versioned table."""
    table = VersionedTable(spark, path)
    versioned.merge_into(
        table, spark.read.parquet(source), Merge(keys), rejects=rejects
    )
    _print_table_summary(table)


def table_delete(spark: SparkSession, path: str, condition: str) -> None:
    """Delete rows matching a SQL condition, creating a new table version."""
    table = VersionedTable(spark, path)
    versioned.delete_rows(table, F.expr(condition))
    _print_table_summary(table)


def table_compact(spark: SparkSession, path: str, order_by: Sequence[str] = ()) -> None:
    """Compact a versioned table's small files, or rewrite all of its files sorted by the given columns."""
    table = VersionedTable(spark, path)
    versioned.compact(table, order_by)
    _print_table_summary(table)


def table_zorder(spark: SparkSession, path: str, by: Sequence[str]) -> None:
    """Z-order a versioned table to speed up filters on any of the given columns."""
    table = VersionedTable(spark, path)
    versioned.zorder(table, by)
    _print_table_summary(table)


def table_unneeded_files(
    spark: SparkSession, path: str, output: str | None = None
) -> None:
    """List files that a versioned table stopped referencing more than a week ago."""
    _write_or_show(versioned.unneeded_files(VersionedTable(spark, path)), output)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(_PREVIEW_ROWS, truncate=80)


def _await_queries(*queries: StreamingQuery) -> None:
    for query, n_rows in zip(
        queries, await_termination(*queries, time_limit=float("inf"))
    ):
        print(f"{query.name} read {n_rows} new rows")


def _print_table_summary(table: VersionedTable) -> None:
    version = table.version()
    print(
        f"version {version.number} of {table.path} has {version.n_rows} rows in {version.n_files} files"
    )
