"""Order counts per customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.jobs.invoices.loads import Deliveries, new_invoice_table
from tablework.operators.checks import expect_count
from tablework.operators.merge import Merge
from tablework.operators.ordering import with_rank
from tablework.versioned import Version, VersionedTable, merge_into
from tablework.workspace import make_unique_path

_COUNT_KEY = ("customer_id", "country")


def count_orders(lines: DataFrame) -> DataFrame:
    """Count invoice lines per customer and country as `total_orders`."""
    return lines.groupBy(*_COUNT_KEY).agg(F.count("*").alias("total_orders"))


def merge_order_counts(counts: VersionedTable, lines: DataFrame) -> Version:
    """Add a batch's order counts to the stored totals.

    Null merge keys never match, so each batch inserts new rows for guest customers and lines without a country.
    """
    return merge_into(
        counts, count_orders(lines), Merge.adding(_COUNT_KEY, "total_orders")
    )


def ingest_delivery(
    invoices: VersionedTable, counts: VersionedTable, lines: DataFrame
) -> None:
    """Load a batch into both tables without rescanning existing invoice lines, then reconcile their totals."""
    merge_order_counts(counts, lines)
    n_lines = invoices.append(lines).n_rows
    total_orders = counts.read().agg(F.sum("total_orders")).first()[0] or 0
    expect_count(f"orders counted in {counts.path}", total_orders, n_lines)


def customer_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build `customer_counts` from the earlier batches, merge in the 'increment' batch and return the result."""
    batches = Deliveries(spark, data_dir)
    invoices = new_invoice_table(spark)
    counts = VersionedTable(
        spark, make_unique_path(spark, "customer-counts"), "customer_counts"
    )
    invoices.overwrite(batches.of("initial", "append"))
    counts.overwrite(count_orders(invoices.read()), partition_by="country")
    ingest_delivery(invoices, counts, batches.of("increment"))
    return counts.read()


def customer_counts_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use time travel to count the orders added per country between the first two versions of the counts table."""
    batches = Deliveries(spark, data_dir)
    counts = VersionedTable(spark, make_unique_path(spark, "customer-counts"))
    first_version = counts.overwrite(count_orders(batches.of("initial", "append")))
    merge_order_counts(counts, batches.of("increment"))
    previous = counts.read(first_version.number).selectExpr(
        "country", "total_orders AS orders_then", "0 AS orders_now"
    )
    current = counts.read().selectExpr(
        "country", "0 AS orders_then", "total_orders AS orders_now"
    )
    return (
        previous.union(current)
        .groupBy("country")
        .agg(
            F.sum("orders_then").alias("orders_then"),
            F.sum("orders_now").alias("orders_now"),
        )
        .withColumn("new_entries", F.col("orders_now") - F.col("orders_then"))
    )


def customer_order_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by invoice line count and report their distinct country count, excluding the 'upsert' batch."""
    totals = (
        count_orders(Deliveries(spark, data_dir).all_but("upsert"))
        .groupBy("customer_id")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            F.count("country").alias("num_countries"),
        )
    )
    return with_rank(totals, "total_orders", "order_rank")
