"""Read and write pageview files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.hashing import file_position
from tablework.functions.times import parse_time
from tablework.jobs.tables import SCHEMAS, read_table
from tablework.operators.profile import count_rows_per_partition
from tablework.sources.catalog import save_table, qualify_table_name
from tablework.sources.delimited import (
    TSV_DIALECT,
    Dialect,
    read_validated,
    write_delimited,
)
from tablework.sources.parquet import (
    export_round_robin,
    export_sorted,
    file_number,
    with_position,
)
from tablework.workspace import make_unique_path


def read_page_traffic(
    spark: SparkSession, input_path: str, dialect: Dialect = TSV_DIALECT
) -> DataFrame:
    """Read pageview files with or without a header, mapping columns by position.

    Raises `SchemaMismatch` if the files do not match the expected schema.
    """
    return read_validated(spark, input_path, dialect, SCHEMAS["pagecounts"])


def pagecounts_tsv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pageviews through TSV files. Empty strings are read back as null."""
    tsv_path = make_unique_path(spark, "pagecounts")
    write_delimited(read_table(spark, data_dir, "pagecounts"), tsv_path, TSV_DIALECT)
    return read_page_traffic(spark, tsv_path)


def pagecounts_rebalance(
    spark: SparkSession, data_dir: str, n_files: int = 8
) -> DataFrame:
    """Rewrite pageviews evenly across `n_files` files and return the row count per file."""
    exported_df = export_round_robin(
        read_table(spark, data_dir, "pagecounts"),
        make_unique_path(spark, "pagecounts"),
        n_files,
    )
    row_counts = F.array(
        [F.count_if(F.col("file_no") == file_no) for file_no in range(n_files)]
    )
    counts_df = exported_df.select(file_number().alias("file_no")).agg(
        row_counts.alias("sizes"), F.count("*").alias("total_rows")
    )
    return counts_df.select(
        F.posexplode("sizes").alias("file_no", "n_rows"), "total_rows"
    )


def pagecounts_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export pageviews in descending order of requests and return each row with its position in the export."""
    order_by = [
        F.desc_nulls_last("requests"),
        F.asc_nulls_last("project"),
        F.asc_nulls_last("article"),
    ]
    pageviews_df = read_table(spark, data_dir, "pagecounts").select(
        "project", "article", "requests"
    )
    return with_position(
        export_sorted(
            pageviews_df,
            make_unique_path(spark, "pagecounts"),
            order_by,
            file_position(),
        ),
        "sort_position",
    )


def archive_by_day(
    pageviews_df: DataFrame, table_name: str, table_path: str
) -> DataFrame:
    """Overwrite `table_name` at `table_path` with pageviews partitioned by `capture_date`."""
    with_date_df = pageviews_df.withColumn(
        "capture_date", F.to_date(parse_time(F.col("captured_at"), "T"))
    )
    return save_table(
        with_date_df, table_name, table_path, partition_by=["capture_date"]
    )


def pageview_daily_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive pageviews and return the row count and total requests per date partition.

    Rows with unparseable timestamps go to the null partition.
    """
    pageviews_df = read_table(spark, data_dir, "pagecounts")
    archive_df = archive_by_day(
        pageviews_df,
        qualify_table_name(spark, "page_traffic"),
        make_unique_path(spark, "page-traffic"),
    )
    return archive_df.groupBy("capture_date").agg(
        F.count("*").alias("n_rows"), F.sum("requests").alias("total_requests")
    )


def pagecounts_partition_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per input partition to check whether the pageview files need rebalancing."""
    return count_rows_per_partition(read_table(spark, data_dir, "pagecounts"))
