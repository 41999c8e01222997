"""Reports on stored events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.messages import decode_body
from tablework.jobs.tables import read_table


def event_property_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type and JSON property `k`. Events with malformed properties are grouped under null."""
    props_counts = (
        read_table(spark, data_dir, "events").groupBy("event_type", "props").count()
    )
    k = decode_body(F.col("props"), "k bigint")["k"].alias("k")
    return props_counts.groupBy("event_type", k).agg(F.sum("count").alias("n_events"))
