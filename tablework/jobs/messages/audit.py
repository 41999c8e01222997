"""Validate message bodies and quarantine the invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablework.functions.messages import READABLE, body_status
from tablework.jobs.tables import stream_table
from tablework.operators.merge import Merge
from tablework.plans.caching import cached
from tablework.streaming.control import StreamRun, await_termination
from tablework.streaming.sinks import apply_batches, output_table
from tablework.versioned import BatchMark, merge_into
from tablework.workspace import make_unique_path

_COUNTS_MERGE = Merge(
    ["hub", "status"],
    assign=lambda target, source: {
        "n_messages": target["n_messages"] + source["n_messages"],
        "first_sequence_number": F.least(
            target["first_sequence_number"], source["first_sequence_number"]
        ),
    },
)


def start_audit(messages_df: DataFrame, run: StreamRun) -> StreamingQuery:
    """Stream counts per queue and status to `run.name`, and invalid messages to `<run.name>_quarantine`.

    A single query writes both tables, so each body is parsed only once.
    """
    spark = messages_df.sparkSession
    is_invalid = F.col("status") != READABLE
    classified_df = messages_df.withColumn("status", body_status(F.col("body")))
    classified_df = classified_df.withColumn("body", F.when(is_invalid, F.col("body")))
    counts_table = output_table(spark, run)
    quarantine_table = output_table(spark, run.branch("quarantine"))
    counts_table.create(
        "hub string, status string, n_messages bigint, first_sequence_number bigint"
    )
    quarantine_table.create(classified_df.schema)

    def write_batch(batch_df: DataFrame, batch_mark: BatchMark) -> None:
        with cached(batch_df) as cached_df:
            if not quarantine_table.has_applied(batch_mark):
                quarantine_table.append(
                    cached_df.filter(is_invalid).hint("rebalance"), batch=batch_mark
                )
            batch_counts_df = cached_df.groupBy("hub", "status").agg(
                F.count("*").alias("n_messages"),
                F.min("sequence_number").alias("first_sequence_number"),
            )
            merge_into(counts_table, batch_counts_df, _COUNTS_MERGE, batch=batch_mark)

    return apply_batches(classified_df, counts_table, write_batch, run)


def message_decode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count and first sequence number per queue and status (readable, empty or corrupt)."""
    run = StreamRun("message_audit", make_unique_path(spark, "messages"))
    await_termination(start_audit(stream_table(spark, data_dir, "hub_messages"), run))
    return spark.table(run.name)
