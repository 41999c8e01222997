"""Invoice table maintenance: history, time travel, file layout and vacuuming."""

from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.text import empty_to_null
from tablework.jobs.invoices.loads import Deliveries, new_invoice_table, upsert_invoices
from tablework.sources.local import create_local_dataframe
from tablework.versioned import (
    RetentionTooShort,
    VersionedTable,
    VersionUnavailable,
    compact,
    vacuum,
)
from tablework.versioned.vacuuming import MIN_RETENTION_HOURS
from tablework.workspace import make_unique_path


def invoice_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four deliveries in order, compact the table and return its commit history."""
    deliveries = Deliveries(spark, data_dir)
    table = new_invoice_table(spark)
    table.overwrite(deliveries.of("initial"))
    table.append(deliveries.of("append"))
    upsert_invoices(table, deliveries.of("upsert"), make_unique_path(spark, "rejects"))
    table.append(deliveries.of("increment"))
    compact(table)
    return table.history().select(
        "table_version", "operation", "rows_inserted", "total_rows", "committed_at"
    )


def get_totals_as_of(table: VersionedTable, timestamp: datetime) -> DataFrame:
    """Return one row with the version, row count and total quantity as of `timestamp`.

    All values are null if no version is available at that time.
    """
    try:
        version = table.version_at(timestamp)
    except VersionUnavailable:
        return create_local_dataframe(
            table.spark,
            [[None] * 3],
            "table_version bigint, n_rows bigint, total_quantity bigint",
        )
    return table.read(version.number).agg(
        F.lit(version.number).cast("long").alias("table_version"),
        F.count("*").alias("n_rows"),
        F.sum("quantity").alias("total_quantity"),
    )


def invoice_read_as_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a three-version table's totals before and at its first commit, before its last commit, and now."""
    deliveries = Deliveries(spark, data_dir)
    table = new_invoice_table(spark)
    first_version = table.overwrite(deliveries.of("initial"))
    table.append(deliveries.of("append"))
    last_version = table.append(deliveries.all_but("initial", "append"))
    one_microsecond = timedelta(microseconds=1)
    timestamps = {
        "before_first": first_version.committed_at - one_microsecond,
        "at_first": first_version.committed_at,
        "before_last": last_version.committed_at - one_microsecond,
        "now": datetime.now(UTC),
    }
    totals_dfs = [
        get_totals_as_of(table, ts).select(F.lit(name).alias("probe"), "*")
        for name, ts in timestamps.items()
    ]
    return reduce(DataFrame.union, totals_dfs)


def invoice_table_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, file and byte counts per country after two commits. Empty countries are grouped under null."""
    deliveries = Deliveries(spark, data_dir)
    table = new_invoice_table(spark)
    table.overwrite(deliveries.of("initial"), partition_by="country")
    table.append(deliveries.all_but("initial"))
    agg_exprs = [
        F.sum(metric).alias(metric) for metric in ("n_rows", "n_files", "size_bytes")
    ]
    return (
        table.detail()
        .groupBy(empty_to_null(F.col("country")).alias("country"))
        .agg(*agg_exprs)
    )


def invoice_stock_code_layout(
    spark: SparkSession, data_dir: str, stock_code: str = "22301"
) -> DataFrame:
    """Sort each country partition by stock code, then return the invoice lines for `stock_code`."""
    table = new_invoice_table(spark)
    table.overwrite(Deliveries(spark, data_dir).all(), partition_by="country")
    compact(table, ["stock_code"])
    return table.read().filter(F.col("stock_code") == stock_code)


def invoice_table_vacuum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the results of vacuuming a newly compacted table with default, zero and forced zero retention."""
    deliveries = Deliveries(spark, data_dir)
    table = new_invoice_table(spark)
    table.overwrite(deliveries.of("initial"))
    table.append(deliveries.all_but("initial"))
    compact(table, all_files=True)

    results = []
    for attempt, (retention_hours, enforce_floor) in enumerate(
        [(MIN_RETENTION_HOURS, True), (0, True), (0, False)], start=1
    ):
        try:
            refused, files_removed = (
                False,
                vacuum(
                    table, retention_hours, enforce_floor=enforce_floor
                ).files_removed,
            )
        except RetentionTooShort:
            refused, files_removed = True, 0
        results.append(
            (
                attempt,
                retention_hours,
                refused,
                files_removed,
                table.read().count(),
                _is_readable(table, 0),
            )
        )
    return create_local_dataframe(
        spark,
        results,
        "attempt int, retention_hours int, refused boolean, files_removed bigint, latest_rows bigint, "
        "first_version_readable boolean",
    )


def _is_readable(table: VersionedTable, version: int) -> bool:
    try:
        table.read(version)
    except VersionUnavailable:
        return False
    return True
