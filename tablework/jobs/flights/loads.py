"""Load raw flight files into a typed table and export a data warehouse extract."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.jobs.tables import SCHEMAS, read_table
from tablework.sources.catalog import describe_table, save_table, qualify_table_name
from tablework.sources.delimited import (
    CSV_NA_DIALECT,
    Dialect,
    read_delimited,
    write_delimited,
)
from tablework.sources.parquet import export
from tablework.workspace import make_unique_path

logger = logging.getLogger(__name__)


def load_flights(
    spark: SparkSession,
    pattern: str,
    table_name: str,
    table_path: str,
    schema: str | None = None,
    dialect: Dialect = CSV_NA_DIALECT,
) -> DataFrame:
    """Overwrite the table at `table_path` with the CSV files matching `pattern`, reading NA as null by default.

    Without a schema, column names come from the header and types are inferred, which reads the files twice.
    """
    flights = save_table(
        read_delimited(spark, pattern, dialect, schema), table_name, table_path
    )
    logger.info("loaded %s: %s", table_name, describe_table(spark, table_name))
    return flights


def flight_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the flights through CSV into a catalog table. Empty strings and 'NA' become null."""
    base_dir = make_unique_path(spark, "flights")
    write_delimited(
        read_table(spark, data_dir, "flights"),
        f"{base_dir}/csv",
        CSV_NA_DIALECT,
        min_files=4,
    )
    table_name = qualify_table_name(spark, "flights")
    return load_flights(
        spark,
        f"{base_dir}/csv/*.csv",
        table_name,
        f"{base_dir}/flights",
        SCHEMAS["flights"],
    )


def build_warehouse_extract(flights: DataFrame) -> DataFrame:
    """Select the 14 warehouse columns for non-diverted flights with a non-null arrival delay and cancellation flag.

    Cancelled flights are flagged as delayed.
    """
    is_cancelled = F.col("cancelled") != 0
    valid_flights = flights.dropna(subset=["arr_delay", "cancelled", "diverted"])
    return valid_flights.filter(F.col("diverted") == 0).select(
        "flight_year",
        "flight_month",
        "day_of_month",
        "day_of_week",
        "unique_carrier",
        "origin",
        "dest",
        "crs_dep_time",
        "crs_arr_time",
        "dep_delay",
        "arr_delay",
        is_cancelled.alias("cancelled_flag"),
        F.col("diverted").cast("boolean").alias("diverted_flag"),
        (is_cancelled | (F.col("arr_delay") >= 15)).alias("arr_delay15_flag"),
    )


def export_for_warehouse(
    spark: SparkSession, source: str, target: str, dialect: Dialect = CSV_NA_DIALECT
) -> DataFrame:
    """Build the extract from the CSV files in directory `source` and overwrite the Parquet directory `target`."""
    flights = read_delimited(spark, f"{source}/*.csv", dialect, SCHEMAS["flights"])
    return export(build_warehouse_extract(flights), target)


def flight_warehouse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the flights as CSV, export the warehouse extract and read it back."""
    base_dir = make_unique_path(spark, "flights")
    write_delimited(
        read_table(spark, data_dir, "flights"), f"{base_dir}/csv", CSV_NA_DIALECT
    )
    return export_for_warehouse(spark, f"{base_dir}/csv", f"{base_dir}/extract")
