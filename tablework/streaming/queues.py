"""Streams of queue messages, each consisting of an envelope and a binary JSON body.

A capture is an archive of a queue's messages, stored as Avro files partitioned by year, month and day.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.messages import decode_body
from tablework.operators.reshape import with_struct_fields
from tablework.plans.arranging import repartition_for_write
from tablework.sources.storage import Folder
from tablework.streaming.sources import infer_file_schema, stream_files

ENVELOPE_SCHEMA = (
    "sequence_number bigint, hub string, enqueued_time timestamp_ntz, body binary"
)

# Spark ships this format, but the short name 'avro' is registered only by an external package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def append_to_capture(messages_df: DataFrame, capture_path: str) -> None:
    """Append messages to a capture, partitioned by the date of `enqueued_time`."""
    partition_columns = {
        "year": F.year("enqueued_time"),
        "month": F.month("enqueued_time"),
        "day": F.day("enqueued_time"),
    }
    repartition_for_write(
        messages_df.withColumns(partition_columns), *partition_columns
    ).write.save(
        capture_path, AVRO_FORMAT, "append", partitionBy=list(partition_columns)
    )


def read_capture(spark: SparkSession, capture_path: str) -> DataFrame:
    """Read all messages currently in a capture as a batch DataFrame."""
    return spark.read.load(
        capture_path,
        AVRO_FORMAT,
        _infer_envelope_schema(spark, capture_path),
        recursiveFileLookup=True,
    )


def stream_capture(
    spark: SparkSession, capture_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a capture as a stream, starting from its earliest message."""
    return stream_files(
        spark,
        capture_path,
        AVRO_FORMAT,
        _infer_envelope_schema(spark, capture_path),
        files_per_batch,
    )


def decode_messages(messages_df: DataFrame, body_schema: str) -> DataFrame:
    """Return each message's `sequence_number` and body fields. The fields are all null if the body cannot be parsed."""
    bodies_df = messages_df.select("sequence_number", F.col("body").alias("_body"))
    return with_struct_fields(bodies_df, decode_body(F.col("_body"), body_schema)).drop(
        "_body"
    )


def _infer_envelope_schema(spark: SparkSession, capture_path: str) -> str:
    """Infer the schema from existing files, falling back to `ENVELOPE_SCHEMA` if there are none."""
    has_files = Folder(spark, capture_path).matching("*/*/*")
    return (
        infer_file_schema(spark, capture_path, AVRO_FORMAT).toDDL()
        if has_files
        else ENVELOPE_SCHEMA
    )
