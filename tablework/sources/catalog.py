"""Manage tables in the session catalog."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablework.functions.names import quote_identifier
from tablework.plans.arranging import repartition_for_write
from tablework.workspace import make_unique_path


@dataclass(frozen=True)
class TableDescription:
    """A table's columns as (name, type) pairs and its storage location."""

    columns: list[tuple[str, str]]
    location: str


def ensure_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist. The location defaults to the session's warehouse directory."""
    statement = f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}"
    if location is None:
        spark.sql(statement)
    else:
        spark.sql(f"{statement} LOCATION :location", {"location": location})


def qualify_table_name(spark: SparkSession, table: str) -> str:
    """Return the qualified name of `table` in the `tablework` database, creating the database if needed."""
    ensure_database(spark, "tablework", make_unique_path(spark, "database"))
    return f"tablework.{table}"


def save_table(
    df: DataFrame, table: str, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet catalog table and return a DataFrame that reads from it.

    With a `path` the table is external, so dropping it keeps its files; otherwise it is a managed table.
    If `table` is qualified with a database, that database is created if needed.
    """
    spark = df.sparkSession
    database = table.rpartition(".")[0]
    if database and not spark.catalog.databaseExists(database):
        ensure_database(spark, database)
    repartitioned_df = repartition_for_write(df, *partition_by)
    writer = (
        repartitioned_df.write.option("path", path) if path else repartitioned_df.write
    )
    writer.saveAsTable(
        table,
        format="parquet",
        mode="overwrite",
        partitionBy=list(partition_by) or None,
    )
    return spark.table(table)


def register_external_table(
    spark: SparkSession, table: str, path: str, schema: StructType | None = None
) -> DataFrame:
    """Register a Parquet directory as an external table without copying data. It may be empty if `schema` is given.

    Columns and partitions are discovered from the directory's contents at registration time.
    """
    spark.catalog.createTable(table, path, "parquet", schema)
    if any(column.isPartition for column in spark.catalog.listColumns(table)):
        spark.catalog.recoverPartitions(table)
    return spark.table(table)


def drop_external_table(spark: SparkSession, table: str) -> None:
    """Drop an external table if it exists, keeping its files. Raise `ValueError` if the table is not external."""
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} is not an external table")
        spark.sql("DROP TABLE IDENTIFIER(:table)", {"table": table})


def describe_table(spark: SparkSession, table: str) -> TableDescription:
    """Return a table's columns, types and location from the catalog."""
    details_df = spark.sql("DESCRIBE EXTENDED IDENTIFIER(:table)", {"table": table})
    # Take the last match: table metadata is listed after the columns, one of which could also be named Location.
    location = details_df.filter(F.col("col_name") == "Location").collect()[-1][
        "data_type"
    ]
    return TableDescription(spark.table(table).dtypes, location)
