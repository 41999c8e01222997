"""Convert sensor readings to and from queue messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablework.functions.messages import encode_body
from tablework.functions.times import from_epoch_nanos, second_of_epoch_millis
from tablework.jobs.tables import stream_queue, stream_table
from tablework.streaming.control import StreamRun, await_termination
from tablework.streaming.queues import decode_messages
from tablework.streaming.sinks import (
    append_to_files,
    append_to_table,
    read_output_files,
    output_table,
)
from tablework.versioned import VersionedTable
from tablework.workspace import make_unique_path

# Body schema for incoming activity messages.
ACTIVITY_MESSAGE_SCHEMA = (
    "Arrival_Time bigint, Creation_Time bigint, Device string, Index bigint, Model string, User string, gt string, "
    "x double, y double, z double, id string, "
    "geolocation struct<PostalCode:string,StateProvince:string,city:string,country:string>"
)

# Maps each outgoing message field to its source column.
OUTGOING_FIELDS = {
    "Arrival_Time": "arrival_time",
    "Creation_Time": "creation_time",
    "Device": "device",
    "Index": "sample_index",
    "Model": "model",
    "User": "user_name",
    "geolocation": "geolocation",
    "gt": "gt",
    "id": "reading_id",
    "x": "x",
    "y": "y",
    "z": "z",
}


def start_encoding(
    readings_df: DataFrame, outbox: VersionedTable, run: StreamRun
) -> StreamingQuery:
    """Append each reading's ID and JSON `body` to the outbox table."""
    body = encode_body(
        {field: F.col(col_name) for field, col_name in OUTGOING_FIELDS.items()}
    )
    return append_to_table(
        readings_df.select("reading_id", body.alias("body")), outbox, run
    )


def activity_message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one message per reading through an outbox table to the output directory and return the messages."""
    run = StreamRun("outgoing_activity", make_unique_path(spark, "activity"))
    outbox = output_table(spark, run.branch("outbox"))
    await_termination(
        start_encoding(
            stream_table(spark, data_dir, "activity_events"),
            outbox,
            run.branch("outbox"),
        )
    )
    await_termination(append_to_files(outbox.read_stream(), run))
    return read_output_files(spark, run)


def flatten_messages(messages_df: DataFrame) -> DataFrame:
    """Decode each activity message into a flat, typed row. An unparseable body yields null payload columns."""
    return decode_messages(messages_df, ACTIVITY_MESSAGE_SCHEMA).select(
        "sequence_number",
        second_of_epoch_millis(F.col("Arrival_Time")).alias("arrival_time"),
        from_epoch_nanos(F.col("Creation_Time")).alias("creation_time"),
        F.col("Device").alias("device"),
        F.col("Index").alias("sample_index"),
        F.col("Model").alias("model"),
        F.col("User").alias("user_name"),
        "gt",
        "x",
        "y",
        "z",
        F.col("id").alias("reading_id"),
        "geolocation.country",
        "geolocation.city",
        F.col("geolocation.PostalCode").alias("postal_code"),
        F.col("geolocation.StateProvince").alias("state_province"),
    )


def activity_message_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the activity queue and return its messages decoded into flat columns."""
    run = StreamRun("activity_messages", make_unique_path(spark, "activity"))
    await_termination(
        append_to_files(
            flatten_messages(stream_queue(spark, data_dir, "activity")), run
        )
    )
    return read_output_files(spark, run)
