"""Event table maintenance: small-file compaction and z-ordering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablework.jobs.tables import read_table
from tablework.operators.zorder import Z_VALUE, ZOrder, bucket_column_name
from tablework.sources.json_lines import read_json_lines
from tablework.sources.parquet import file_number
from tablework.versioned import VersionedTable, compact, zorder
from tablework.versioned.layout import (
    MAX_FILE_BYTES,
    compute_file_stats,
    choose_target_file_bytes,
)
from tablework.versioned.manifest import file_uri
from tablework.workspace import make_unique_path


def load_events_by_date(
    table: VersionedTable, source_path: str, schema: StructType | str
) -> None:
    """Overwrite the table with the JSON events at `source_path`, partitioned by `event_date`.

    Skipping the shuffle makes the load fast, but every task writes a small file to each date partition.
    """
    events = read_json_lines(table.spark, source_path, schema).withColumn(
        "event_date", F.to_date("ts")
    )
    table.overwrite(events, partition_by="event_date", rebalance=False)


def compact_for_user_lookups(table: VersionedTable) -> DataFrame:
    """Compact each date partition into 1 GB files sorted by user; return its row, user and before/after file counts."""
    before = table.scan(table.version(), file_uri()).selectExpr(
        "event_date", "_file AS file_before"
    )
    after = table.scan(compact(table, ["user_id"], MAX_FILE_BYTES), file_uri())
    combined = before.unionByName(
        after.select("event_date", "user_id", "_file"), allowMissingColumns=True
    )
    return (
        combined.groupBy(combined.columns)
        .count()
        .groupBy("event_date")
        .agg(
            F.sum(F.when(F.col("_file").isNotNull(), F.col("count"))).alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            F.count("file_before").alias("files_before"),
            F.size(F.collect_set("_file")).cast("long").alias("files_after"),
        )
    )


def zorder_events(table: VersionedTable) -> ZOrder:
    """Z-order the table to speed up filters on event type, timestamp or both."""
    # Write at least one file per core so that data skipping also works on small tables.
    return zorder(
        table, ["event_type", "ts"], choose_target_file_bytes(table, at_least=1)
    )


def event_file_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-file type and timestamp ranges before and after z-ordering, to show the effect on data skipping."""
    table = VersionedTable(spark, make_unique_path(spark, "events"))
    table.overwrite(read_table(spark, data_dir, "events"))
    before = compute_file_stats(table, ["event_type", "ts"]).select(
        F.lit("loaded").alias("layout"), "*"
    )
    zorder_events(table)
    return before.union(
        compute_file_stats(table, ["event_type", "ts"]).select(F.lit("z_ordered"), "*")
    ).drop("file")


def event_zorder_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-order the table by type and timestamp, and return each event's buckets, z-value and file number."""
    table = VersionedTable(spark, make_unique_path(spark, "events"))
    table.overwrite(read_table(spark, data_dir, "events"))
    zorder_spec = zorder_events(table)
    zordered = table.scan(table.version(), file_number().alias("file_no"))
    return zorder_spec.with_keys(zordered).select(
        "event_id",
        "event_type",
        "ts",
        F.col(bucket_column_name("event_type")).alias("type_bucket"),
        F.col(bucket_column_name("ts")).alias("time_bucket"),
        F.col(Z_VALUE).cast("int"),
        "file_no",
    )
