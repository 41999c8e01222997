"""Sentiment analysis for a stream of short posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablework.functions.sentiment import sentiment
from tablework.functions.times import parse_time
from tablework.jobs.tables import read_queue, read_table, stream_queue
from tablework.operators.lexicon import score_sentiment, normalize_lexicon
from tablework.streaming.control import StreamRun, await_termination
from tablework.streaming.queues import decode_messages
from tablework.streaming.sinks import (
    append_to_files,
    append_to_table,
    output_table,
    upsert_aggregates,
)
from tablework.streaming.windows import aggregate_by_window
from tablework.versioned import VersionedTable
from tablework.workspace import make_unique_path

# Schema of a post's message body.
POST_MESSAGE_SCHEMA = "created_at string, timestamp string, text string"

POSITIVE_THRESHOLD = 0.1

# A mean this close to zero is floating-point error from scores that cancel out.
_ROUNDING_TOLERANCE = 1e-12


def score_posts(messages_df: DataFrame) -> DataFrame:
    """Decode and score posts, returning one row per message with its timestamp, text, `sentiment` and `is_positive`."""
    posts_df = decode_messages(messages_df, POST_MESSAGE_SCHEMA).select(
        "sequence_number",
        "created_at",
        parse_time(F.col("timestamp")).alias("posted_at"),
        F.col("text").alias("post_text"),
        sentiment(F.col("text")).alias("sentiment"),
    )
    return posts_df.withColumn(
        "is_positive", (F.col("sentiment") > POSITIVE_THRESHOLD).eqNullSafe(True)
    )


def stream_positive_posts(scored_table: VersionedTable) -> DataFrame:
    """Return a stream of positive posts, reading from the scored table to avoid scoring them twice."""
    return scored_table.read_stream().filter("is_positive")


def post_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all scored posts to the `scored_posts` table and return them. Positive posts also go to a file sink."""
    run = StreamRun("scored_posts", make_unique_path(spark, "posts"))
    scored_table = output_table(spark, run)
    await_termination(
        append_to_table(
            score_posts(stream_queue(spark, data_dir, "posts")), scored_table, run
        )
    )
    await_termination(
        append_to_files(stream_positive_posts(scored_table), run.branch("positive"))
    )
    return scored_table.read()


def start_sentiment_windows(
    messages_df: DataFrame,
    run: StreamRun,
    window_duration: str,
    slide: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the scored post count and mean sentiment per window into `run.name`."""
    avg_sentiment = F.avg("sentiment")
    windowed_df = aggregate_by_window(
        score_posts(messages_df).select("posted_at", "sentiment"),
        "posted_at",
        window_duration,
        [],
        F.count("sentiment").alias("n_posts"),
        F.when(F.abs(avg_sentiment) <= _ROUNDING_TOLERANCE, 0.0)
        .otherwise(avg_sentiment)
        .alias("avg_sentiment"),
        slide=slide,
    )
    return upsert_aggregates(windowed_df, ["window_start"], run)


def post_sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean sentiment of streamed posts in one-minute tumbling windows."""
    run = StreamRun("sentiment_per_minute", make_unique_path(spark, "posts"))
    await_termination(
        start_sentiment_windows(stream_queue(spark, data_dir, "posts"), run, "1 minute")
    )
    return spark.table(run.name)


def post_sentiment_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean sentiment of streamed posts in two-minute windows that slide every minute."""
    run = StreamRun("sliding_sentiment", make_unique_path(spark, "posts"))
    await_termination(
        start_sentiment_windows(
            stream_queue(spark, data_dir, "posts"), run, "2 minutes", slide="1 minute"
        )
    )
    return spark.table(run.name)


def aggregate_daily_sentiment(
    messages_df: DataFrame, lexicon_df: DataFrame
) -> DataFrame:
    """Rescore stored posts using a lexicon with `word` and `weight` columns, and aggregate by post date."""
    posts_df = decode_messages(messages_df, POST_MESSAGE_SCHEMA).filter(
        F.col("text").isNotNull()
    )
    with_date_df = posts_df.withColumn(
        "post_date", F.to_date(parse_time(F.col("timestamp")))
    )
    return (
        score_sentiment(
            with_date_df, ["sequence_number", "post_date"], "text", lexicon_df
        )
        .groupBy("post_date")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_if(
                F.col("sentiment") > POSITIVE_THRESHOLD + _ROUNDING_TOLERANCE
            ).alias("n_positive"),
            F.avg("sentiment").alias("avg_sentiment"),
        )
    )


def post_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count, positive post count and mean sentiment per day.

    Posts with missing or unparseable timestamps are grouped under a null date.
    """
    lexicon_df = normalize_lexicon(read_table(spark, data_dir, "sentiment_lexicon"))
    return aggregate_daily_sentiment(read_queue(spark, data_dir, "posts"), lexicon_df)
