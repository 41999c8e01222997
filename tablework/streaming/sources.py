"""Streaming file sources. A directory of captured messages substitutes for a message queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Session config key for the maximum files per micro-batch, used by file streams that set no limit of their own.
FILES_PER_BATCH_SETTING = "spark.tablework.filesPerBatch"

_BATCH_BYTES_PER_CORE = 1 << 30
# By default, Spark silently skips files modified more than a week before the newest file it has seen.
_MAX_FILE_AGE = "36500000d"


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Recursively stream the files in a directory, oldest first, with no limit on file age.

    By default, a micro-batch reads up to 1 GB per core. This commits a large backlog incrementally
    while avoiding a separate commit for each small file.
    """
    if files_per_batch := files_per_batch or spark.conf.get(
        FILES_PER_BATCH_SETTING, None
    ):
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
    else:
        rate_limit = {
            "maxBytesPerTrigger": _BATCH_BYTES_PER_CORE
            * spark.sparkContext.defaultParallelism
        }
    return spark.readStream.load(
        path,
        file_format,
        schema,
        recursiveFileLookup=True,
        maxFileAge=_MAX_FILE_AGE,
        **rate_limit,
    )


def infer_file_schema(spark: SparkSession, path: str, file_format: str) -> StructType:
    """Infer the schema for a file stream from the existing files under its directory."""
    return spark.read.load(path, file_format, recursiveFileLookup=True).schema
