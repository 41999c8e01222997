"""Reports on the flight table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.numbers import pack_flags
from tablework.functions.times import date_key
from tablework.jobs.tables import read_table
from tablework.operators.distributions import compute_histogram
from tablework.operators.profile import profile_columns
from tablework.operators.reshape import strip_column_affixes, pivot_counts


def carrier_daily_traffic(
    spark: SparkSession, data_dir: str, threshold: int = 100
) -> DataFrame:
    """Return flight count and total miles per carrier and day, where the count exceeds `threshold`."""
    flight_date_key = date_key(
        F.col("flight_year"), F.col("flight_month"), F.col("day_of_month")
    )
    return (
        read_table(spark, data_dir, "flights")
        .groupBy(flight_date_key.alias("date_key"), "unique_carrier")
        .agg(
            F.count("*").alias("flight_count"),
            F.sum("distance_miles").alias("total_distance"),
        )
        .filter(F.col("flight_count") > threshold)
    )


def carrier_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each carrier's flight counts by day of week into columns `day_1` (Monday) to `day_7`."""
    day_cols = {day: f"day_{day}" for day in range(1, 8)}
    return pivot_counts(
        read_table(spark, data_dir, "flights"),
        ["unique_carrier"],
        "day_of_week",
        day_cols,
    )


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of arrival delays per carrier, using 15-minute bins."""
    histogram = compute_histogram(
        read_table(spark, data_dir, "flights"), ["unique_carrier"], "arr_delay", 15
    )
    return histogram.withColumnRenamed("n_values", "n_flights")


def flight_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the flight table: null count, distinct count, range and mean."""
    return profile_columns(read_table(spark, data_dir, "flights"))


def flight_column_reshape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's origin weather and a `status_bits` bitmask (1 = cancelled, 2 = diverted, 4 = delayed)."""
    flights = read_table(spark, data_dir, "flights")
    status = pack_flags(
        [F.col(flag) == 1 for flag in ("cancelled", "diverted", "arr_del15")]
    )
    return flights.select(
        "flight_id",
        *strip_column_affixes(flights, suffix="_origin"),
        status.alias("status_bits"),
    )
