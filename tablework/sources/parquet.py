"""Parquet exports with control over file layout. Each overwrites its directory and returns the data read back."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.names import columns
from tablework.operators.joins import lookup_join, materialize_lookup
from tablework.operators.ordering import with_running_total
from tablework.sources.storage import Folder


def export(df: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Write the DataFrame with its current partitioning, without a shuffle."""
    df.write.parquet(path, mode="overwrite", compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_round_robin(df: DataFrame, path: str, n_files: int) -> DataFrame:
    """Write exactly `n_files` files using round-robin partitioning, which is unaffected by data skew."""
    spark = df.sparkSession
    df.repartition(n_files).write.option("maxRecordsPerFile", 0).parquet(
        path, "overwrite", compression="snappy"
    )
    # Pad with empty files, since empty partitions write nothing. This happens only with very few rows per file.
    for _ in range(n_files - len(Folder(spark, path).matching("*.parquet"))):
        df.limit(0).write.parquet(path, "append", compression="snappy")
    return spark.read.schema(df.schema).parquet(path)


def export_sorted(
    df: DataFrame, path: str, order_by: Sequence[Column], tiebreaker: Column
) -> DataFrame:
    """Write files that are globally sorted when read in file order.

    `tiebreaker` must be unique among rows with equal `order_by` values; it lets a skewed sort key span files.
    """
    sorted_df = (
        df.withColumn("_tiebreak", tiebreaker)
        .orderBy(*order_by, "_tiebreak")
        .drop("_tiebreak")
    )
    sorted_df.write.option("maxRecordsPerFile", 0).parquet(path, "overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_number() -> Column:
    """Return the index of the task that wrote each row's file, which is the file's position in a sorted export."""
    return F.substring_index(
        F.substring_index("_metadata.file_name", "-", 2), "-", -1
    ).cast("int")


def has_file_metadata(df: DataFrame) -> bool:
    """Return whether file metadata is available, as it is after a file scan followed by projections and filters."""
    return df._jdf.queryExecution().analyzed().metadataOutput().size() == 1


def with_position(exported_df: DataFrame, column_name: str) -> DataFrame:
    """Add a 1-based row number to an export in file order, without sorting or shuffling the rows again.

    The row number is the file's starting offset, based on the row counts of earlier files, plus the row's index.
    """
    indexed_df = exported_df.withColumns(
        {"_file": F.col("_metadata.file_path"), "_index": F.col("_metadata.row_index")}
    )
    row_counts_df = indexed_df.groupBy("_file").agg(
        (F.max("_index") + 1).alias("_rows")
    )
    # Sort by name length first, because task numbers can exceed their five-digit padding.
    offsets_df = with_running_total(
        row_counts_df, [F.length("_file"), F.col("_file")], F.col("_rows")
    )
    joined_df = lookup_join(
        indexed_df,
        materialize_lookup(offsets_df.selectExpr("_file", "preceding + 1 AS _start")),
        ["_file"],
    )
    return joined_df.select(
        (F.col("_start") + F.col("_index")).alias(column_name),
        *columns(exported_df.columns)
    )


def list_files(spark: SparkSession, path: str, pattern: str = "*.parquet") -> DataFrame:
    """Recursively list the `path`, `size_bytes` and `modified_at` of matching files without opening them."""
    files_df = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return files_df.selectExpr(
        "path", "length AS size_bytes", "modificationTime AS modified_at"
    )
