"""Enrich order lines with product details: historical orders in batch, new orders streamed from a queue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablework.functions.numbers import finite, is_finite, line_amount
from tablework.functions.times import parse_time
from tablework.jobs.tables import read_queue, read_table, stream_queue
from tablework.operators.checks import CheckFailed, expect_schema
from tablework.operators.joins import lookup_join
from tablework.operators.merge import Merge
from tablework.streaming.control import StreamRun, await_termination
from tablework.streaming.queues import (
    append_to_capture,
    decode_messages,
    stream_capture,
)
from tablework.streaming.sinks import apply_batches, output_table, upsert_latest
from tablework.streaming.windows import aggregate_by_window, compute_trailing_sums
from tablework.versioned import BatchMark, VersionedTable, compact, merge_into
from tablework.workspace import make_unique_path

# Schema of an order message's body.
ORDER_MESSAGE_SCHEMA = "SalesOrderID bigint, ProductID bigint, rowguid string, OrderQty int, UnitPriceDiscount float, ModifiedDate string"
ENRICHED_ORDER_SCHEMA = (
    "rowguid string, modified_date timestamp_ntz, brand string, category string, model string, price double, "
    "order_qty int, unit_price_discount float, total_line_item_amt double"
)


def brand_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each brand's order lines and sum their finite amounts at list price, net of discount."""
    lines = read_table(spark, data_dir, "lineitem").select(
        "l_partkey", "l_quantity", "l_discount"
    )
    parts = read_table(spark, data_dir, "part").selectExpr(
        "p_partkey AS l_partkey", "p_brand", "p_retailprice"
    )
    amount = line_amount(
        F.col("l_quantity"), F.col("l_discount"), F.col("p_retailprice")
    )
    return (
        lookup_join(lines, parts, ["l_partkey"])
        .groupBy("p_brand")
        .agg(F.count("*").alias("n_lines"), F.sum(finite(amount)).alias("total_amount"))
    )


def enrich_orders(
    order_lines: DataFrame, products: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Inner join order lines to products, returning `ENRICHED_ORDER_SCHEMA` columns and then `passthrough_cols`."""
    product_cols = ["brand", "category", "model", "price"]
    amount = line_amount(
        F.col("order_qty"), F.col("unit_price_discount"), F.col("price")
    )
    enriched = lookup_join(
        order_lines, products.select("product_id", *product_cols), ["product_id"]
    ).select(
        "rowguid",
        "modified_date",
        *product_cols,
        "order_qty",
        "unit_price_discount",
        amount.alias("total_line_item_amt"),
        *passthrough_cols,
    )
    expect_schema(enriched.drop(*passthrough_cols), ENRICHED_ORDER_SCHEMA)
    return enriched


def publish_orders(
    order_lines: DataFrame, products: DataFrame, table: VersionedTable
) -> None:
    """Overwrite the table with the enriched order lines, sorted for lookups by `rowguid`."""
    table.overwrite(enrich_orders(order_lines, products))
    if compact(table, ["rowguid"]).n_rows == 0:
        raise CheckFailed(f"{table.path} is empty: no order line has a known product")


def order_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish historical order lines with product details and amounts as the versioned table `enriched_orders`."""
    table = VersionedTable(spark, make_unique_path(spark, "orders"), "enriched_orders")
    publish_orders(
        read_table(spark, data_dir, "order_history"),
        read_table(spark, data_dir, "products"),
        table,
    )
    return table.read()


def decode_orders(messages: DataFrame) -> DataFrame:
    """Decode order messages into order lines, keeping their `sequence_number`."""
    decoded = expect_schema(
        decode_messages(messages, ORDER_MESSAGE_SCHEMA),
        f"sequence_number bigint, {ORDER_MESSAGE_SCHEMA}",
    )
    return decoded.select(
        "sequence_number",
        "rowguid",
        F.col("ProductID").alias("product_id"),
        F.col("OrderQty").alias("order_qty"),
        F.col("UnitPriceDiscount").alias("unit_price_discount"),
        parse_time(F.col("ModifiedDate")).alias("modified_date"),
    )


def start_order_upserts(
    messages: DataFrame, products: DataFrame, table: VersionedTable, run: StreamRun
) -> StreamingQuery:
    """Start a streaming query that upserts order messages into the enriched order table by `rowguid`."""

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        return enrich_orders(batch_df, products, "sequence_number")

    return upsert_latest(
        decode_orders(messages),
        table,
        ["rowguid"],
        "sequence_number",
        run,
        enrich_batch,
    )


def order_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all captured order messages into the enriched order history and return the result."""
    run = StreamRun("current_orders", make_unique_path(spark, "orders"))
    table = output_table(spark, run)
    products = read_table(spark, data_dir, "products")
    table.overwrite(
        enrich_orders(read_table(spark, data_dir, "order_history"), products)
    )
    append_to_capture(read_queue(spark, data_dir, "orders"), f"{run.home}/capture")
    await_termination(
        start_order_upserts(
            stream_capture(spark, f"{run.home}/capture"), products, table, run
        )
    )
    return table.read().drop("sequence_number")


def start_hourly_sales(
    messages: DataFrame, products: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Start a streaming query that maintains `sales` per `hour_start` in `output_table(run)`.

    Each micro-batch's totals are added to the stored totals, so the query is stateless and late-arriving
    sales always update their hour.
    """
    table = output_table(messages.sparkSession, run)
    table.create("hour_start timestamp_ntz, sales double")

    def merge_batch(batch_df: DataFrame, batch_mark: BatchMark) -> None:
        sales = enrich_orders(batch_df, products).filter(
            is_finite(F.col("total_line_item_amt"))
        )
        hourly = aggregate_by_window(
            sales,
            "modified_date",
            "1 hour",
            [],
            F.sum("total_line_item_amt").alias("sales"),
        )
        batch_totals = hourly.select(F.col("window_start").alias("hour_start"), "sales")
        merge_into(
            table, batch_totals, Merge.adding(["hour_start"], "sales"), batch=batch_mark
        )

    return apply_batches(decode_orders(messages), table, merge_batch, run)


def compute_sales_trends(hourly_sales: DataFrame) -> DataFrame:
    """For each hour with a sale, compare trailing 1-hour and 24-hour sales with the preceding periods."""
    periods = {
        "sales_1h": range(1),
        "previous_1h": range(1, 2),
        "sales_24h": range(24),
        "previous_24h": range(24, 48),
    }

    def build_trend_columns(period: str) -> list[Column]:
        current = F.col(f"sales_{period}")
        previous = F.col(f"previous_{period}")
        trend = (
            F.when(current - previous >= 0.01, "up")
            .when(previous - current >= 0.01, "down")
            .otherwise("flat")
        )
        return [current, previous, trend.alias(f"trend_{period}")]

    trailing_sums = compute_trailing_sums(
        hourly_sales, "hour_start", "sales", "HOUR", periods
    )
    return trailing_sums.select(
        "hour_start", *build_trend_columns("1h"), *build_trend_columns("24h")
    )


def sales_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order queue and report hourly sales trends as up, down or flat."""
    run = StreamRun("hourly_sales", make_unique_path(spark, "sales"))
    await_termination(
        start_hourly_sales(
            stream_queue(spark, data_dir, "orders"),
            read_table(spark, data_dir, "products"),
            run,
        )
    )
    return compute_sales_trends(output_table(spark, run).read())
