"""Stage warehouse customers with generated alternate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.jobs.tables import read_table
from tablework.sources.catalog import save_table, qualify_table_name
from tablework.workspace import make_unique_path


def stage_with_new_keys(
    customers: DataFrame, table: str, path: str | None = None
) -> DataFrame:
    """Assign each customer a new `alternate_key`, overwrite the staging table and read it back."""
    return save_table(customers.withColumn("alternate_key", F.uuid()), table, path)


def customer_key_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer with a new UUID. The keys are persisted, so they are stable across reads."""
    table = qualify_table_name(spark, "customer_staging")
    return stage_with_new_keys(
        read_table(spark, data_dir, "customer"),
        table,
        make_unique_path(spark, "customer-staging"),
    )
