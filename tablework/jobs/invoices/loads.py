"""Batch loads, upserts and deletes for the invoice table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.jobs.tables import INVOICE_SCHEMA, read_table
from tablework.operators.merge import Merge
from tablework.plans.parallel import run_concurrently
from tablework.sources.delimited import (
    CSV_DIALECT,
    Dialect,
    read_delimited,
    write_delimited,
)
from tablework.sources.json_lines import read_json_lines, write_json_lines
from tablework.versioned import Version, VersionedTable, delete_rows, merge_into
from tablework.workspace import make_unique_path

INVOICE_KEY = ("invoice_no", "stock_code")


class Deliveries:
    """Selects rows of `invoice_lines` by ingestion batch (`load_name`)."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._lines = read_table(spark, data_dir, "invoice_lines")

    def of(self, *load_names: str) -> DataFrame:
        return self._lines.filter(F.col("load_name").isin(*load_names)).drop(
            "load_name"
        )

    def all_but(self, *load_names: str) -> DataFrame:
        return self._lines.filter(~F.col("load_name").isin(*load_names)).drop(
            "load_name"
        )

    def all(self) -> DataFrame:
        return self._lines.drop("load_name")


def new_invoice_table(spark: SparkSession, name: str | None = None) -> VersionedTable:
    """Return a handle to a new table in the shared workspace, without writing any data."""
    return VersionedTable(spark, make_unique_path(spark, "invoices"), name)


def load_invoices(
    table: VersionedTable,
    initial_path: str,
    append_paths: Sequence[str] = (),
    dialect: Dialect = CSV_DIALECT,
) -> None:
    """Overwrite the table with the CSV files at `initial_path`, partitioned by country, then append `append_paths`."""
    table.overwrite(
        read_delimited(table.spark, initial_path, dialect, INVOICE_SCHEMA),
        partition_by="country",
    )
    for path in append_paths:
        table.append(read_delimited(table.spark, path, dialect, INVOICE_SCHEMA))


def invoice_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three CSV batches into the `invoices` table and return it. Empty strings become null."""
    batches = Deliveries(spark, data_dir)
    input_dir = make_unique_path(spark, "invoice-inbox")
    names = ["initial", "append", "increment"]
    run_concurrently(
        spark,
        lambda name: write_delimited(
            batches.of(name), f"{input_dir}/{name}", CSV_DIALECT
        ),
        names,
    )
    initial_path, *append_paths = (f"{input_dir}/{name}" for name in names)
    load_invoices(new_invoice_table(spark, "invoices"), initial_path, append_paths)
    return spark.table("invoices")


def upsert_invoices(
    table: VersionedTable, updates: DataFrame, rejects_path: str
) -> Version:
    """Upsert invoice lines into the table. Conflicting updates are written to `rejects_path` instead."""
    return merge_into(table, updates, Merge(INVOICE_KEY), rejects=rejects_path)


def invoice_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the 'upsert' batch into the invoice table from JSON files and return the result."""
    batches = Deliveries(spark, data_dir)
    table = new_invoice_table(spark)
    base_dir = make_unique_path(spark, "upsert")
    table.overwrite(batches.all_but("upsert"), partition_by="country")
    write_json_lines(batches.of("upsert"), f"{base_dir}/inbox")
    upsert_invoices(
        table,
        read_json_lines(spark, f"{base_dir}/inbox", INVOICE_SCHEMA),
        f"{base_dir}/rejects",
    )
    return table.read()


def invoice_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows removed or added by merging the 'upsert' batch, with occurrence counts before and after."""
    batches = Deliveries(spark, data_dir)
    table = new_invoice_table(spark)
    old_version = table.overwrite(batches.all_but("upsert"))
    new_version = upsert_invoices(
        table, batches.of("upsert"), make_unique_path(spark, "rejects")
    )
    return table.changes(old_version.number, new_version.number)


def invoice_delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete invoice lines with a negative quantity and return the remaining rows."""
    table = new_invoice_table(spark)
    table.overwrite(Deliveries(spark, data_dir).all())
    delete_rows(table, F.col("quantity") < 0)
    return table.read()
