import json
from datetime import datetime

import pytest

from tablework.jobs.retail.catalog import product_inferred_types
from tablework.jobs.retail.orders import (
    publish_orders,
    compute_sales_trends,
    start_hourly_sales,
)
from tablework.jobs.tables import SCHEMAS, read_table
from tablework.operators.checks import CheckFailed, SchemaMismatch
from tablework.streaming.control import await_termination
from tablework.streaming.queues import (
    ENVELOPE_SCHEMA,
    append_to_capture,
    stream_capture,
)
from tablework.versioned import VersionedTable
from tests.comparing import assert_same_rows
from tests.streaming.crashes import delete_last_checkpoint_commit


def test_price_is_inferred_as_double(spark, data_dir):
    types = {
        row.column_name: row.inferred_type
        for row in product_inferred_types(spark, data_dir).collect()
    }
    assert (len(types), types["price"], types["model"]) == (8, "double", "string")


def test_publish_orders_raises_on_schema_mismatch_or_empty_result(
    spark, data_dir, tmp_path
):
    order_lines_df = read_table(spark, data_dir, "order_history")
    products_df = read_table(spark, data_dir, "products")
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(
        SchemaMismatch, match="expected price double, found price float"
    ):
        publish_orders(
            order_lines_df,
            products_df.withColumn("price", products_df.price.cast("float")),
            table,
        )
    assert not table.exists()
    with pytest.raises(CheckFailed, match="empty"):
        publish_orders(order_lines_df, products_df.limit(0), table)


def test_late_arriving_sale_updates_hourly_total_and_trend(spark, frame, run, tmp_path):
    products_df = frame(
        SCHEMAS["products"], [(1, None, None, None, 10.0, None, None, None)]
    )

    def ingest_and_compute_trends(*sales: tuple[int, int]):
        orders = [
            {
                "ProductID": 1,
                "OrderQty": quantity,
                "UnitPriceDiscount": 0.5,
                "ModifiedDate": f"2024-03-01 {hour:02}:30:00",
            }
            for hour, quantity in sales
        ]
        messages = [
            (0, "orders", datetime(2024, 3, 2), json.dumps(order).encode())
            for order in orders
        ]
        append_to_capture(frame(ENVELOPE_SCHEMA, messages), f"{tmp_path}/capture")
        await_termination(
            start_hourly_sales(
                stream_capture(spark, f"{tmp_path}/capture"), products_df, run
            )
        )
        delete_last_checkpoint_commit(run)
        return compute_sales_trends(spark.table(run.name)).selectExpr(
            "hour(hour_start)", "sales_1h", "trend_1h", "sales_24h"
        )

    assert_same_rows(
        ingest_and_compute_trends((8, 1), (9, 3)),
        [(8, 5.0, "up", 5.0), (9, 15.0, "up", 20.0)],
    )
    assert_same_rows(
        ingest_and_compute_trends((8, 2)),
        [(8, 15.0, "up", 15.0), (9, 15.0, "flat", 30.0)],
    )
