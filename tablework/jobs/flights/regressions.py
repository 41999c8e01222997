"""Linear regression models for flight delays and durations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.jobs.tables import read_table
from tablework.ml.regression import fit_linear_model, fit_simple_regression

KILOMETRES_PER_MILE = 1.609344


def arrival_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress arrival delay on departure delay and add the prediction for a 20-minute departure delay."""
    regression = fit_simple_regression(
        read_table(spark, data_dir, "flights"), x="dep_delay", y="arr_delay"
    )
    return regression.withColumn(
        "prediction_at_20", F.col("slope") * 20 + F.col("intercept")
    )


def get_distances_and_durations(flights: DataFrame) -> DataFrame:
    """Return `flight_id` with non-null `distance_km` and `actual_elapsed_time`, using pandas-on-Spark and SQL.

    `flight_id` is used as the index so that pandas-on-Spark does not have to generate a default index first.
    """
    # Import lazily: this package is slow to load and modifies the process environment.
    import pyspark.pandas

    psdf = flights.pandas_api(index_col="flight_id").dropna(subset="distance_miles")
    psdf["distance_km"] = psdf["distance_miles"].astype("float64") * KILOMETRES_PER_MILE
    query = "SELECT flight_id, distance_km, actual_elapsed_time FROM {frame} WHERE actual_elapsed_time IS NOT NULL"
    with pyspark.pandas.option_context("compute.default_index_type", "distributed"):
        return pyspark.pandas.sql(
            query, index_col="flight_id", frame=psdf.reset_index()
        ).to_spark("flight_id")


def flight_time_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress duration on distance across all flights and return each flight's actual and predicted duration."""
    flights = get_distances_and_durations(read_table(spark, data_dir, "flights"))
    model = fit_linear_model(flights, ["distance_km"], "actual_elapsed_time")
    return model.transform(flights).select(
        *flights.columns, F.col("prediction").alias("expected_time")
    )
