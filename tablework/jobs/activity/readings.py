"""Batch reports on stored sensor readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.jobs.tables import read_table
from tablework.operators.dedup import get_latest_per_key
from tablework.operators.distributions import estimate_box_plot
from tablework.sources.json_lines import CORRUPT_RECORD_COLUMN, read_json_recursive


def latest_reading_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each user and device."""
    keys = ["user_name", "device"]
    order_by = ["creation_time", "arrival_time", "reading_id", "gt"]
    return get_latest_per_key(
        read_table(spark, data_dir, "activity_events").select(*keys, *order_by),
        keys,
        order_by,
    )


def reading_box_plot_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of x-axis acceleration per activity, using approximate quartiles."""
    stats = estimate_box_plot(
        read_table(spark, data_dir, "activity_events"), ["gt"], "x"
    )
    return stats.toDF("gt", "n_values", "min_x", "q1", "median_x", "q3", "max_x")


def count_device_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read JSON files recursively and count records per device, with a separate row for corrupt records."""
    records = read_json_recursive(spark, pattern, required="device string")
    is_corrupt = F.col(CORRUPT_RECORD_COLUMN).isNotNull()
    grouped = records.groupBy(
        is_corrupt.alias("is_corrupt"),
        F.when(~is_corrupt, F.col("device")).alias("device"),
    )
    return grouped.agg(F.count("*").alias("n_lines"))
