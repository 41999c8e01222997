"""An append-only log of scheduled runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.times import current_utc_second

DEFAULT_CALLER = "notebook"


def record_run(spark: SparkSession, log_path: str, ran_by: str = DEFAULT_CALLER) -> str:
    """Append this run's UTC timestamp and caller to the Parquet directory `log_path` and return the path."""
    entry = spark.range(0, 1, numPartitions=1).select(
        current_utc_second().alias("run_time"), F.lit(ran_by).alias("ran_by")
    )
    entry.write.parquet(log_path, "append")
    return log_path


def read_run_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Read the log, which has one row per recorded run."""
    return spark.read.schema("run_time timestamp_ntz, ran_by string").parquet(log_path)
