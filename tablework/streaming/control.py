"""Start, find, await and stop streaming queries. Every wait has a timeout."""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

TIMEOUT_SECONDS = 24 * 3600

_POLL_SECONDS = 2


@dataclass(frozen=True)
class StreamRun:
    """Streaming query configuration. A query with the same `name` and `home` resumes from its checkpoint.

    `every` sets a processing-time trigger, such as '3 seconds' ('0 seconds' for no pause). If unset, the query
    processes all available input, in as many micro-batches as the source's rate limit requires, and then terminates.

    `state_partitions` is the number of state store partitions for an aggregation, by default the session's shuffle
    partitions. Each partition writes one file per micro-batch, and the count is fixed when the query first starts.
    """

    name: str
    home: str
    every: str | None = None
    state_partitions: int | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.home}/checkpoints/{self.name}"

    @property
    def output(self) -> str:
        """The output path for this query."""
        return f"{self.home}/{self.name}"

    def branch(self, suffix: str) -> "StreamRun":
        """Return the configuration for another query in the same job, with its own name, checkpoint and output."""
        return replace(self, name=f"{self.name}_{suffix}")

    def writer(self, stream_df: DataFrame, output_mode: str) -> DataStreamWriter:
        writer = stream_df.writeStream.queryName(self.name).outputMode(output_mode)
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return writer.option("checkpointLocation", self.checkpoint).trigger(**trigger)


@contextmanager
def running(*queries: StreamingQuery) -> Iterator[None]:
    """Stop the queries when the `with` block exits, even on error."""
    try:
        yield
    finally:
        for query in queries:
            query.stop()


def await_termination(
    *queries: StreamingQuery, time_limit: float = TIMEOUT_SECONDS
) -> list[int]:
    """Wait for the queries to terminate and return the input row count reported by each.

    On a query failure or timeout, stop all queries and raise the error.
    """
    deadline = time.monotonic() + time_limit
    row_counts_by_query: list[dict[int, int]] = [{} for _ in queries]
    with running(*queries):
        while True:
            # `recentProgress` retains only the latest micro-batches, so collect their metrics on every poll.
            terminated = [query.awaitTermination(_POLL_SECONDS) for query in queries]
            for query, batch_row_counts in zip(queries, row_counts_by_query):
                batch_row_counts.update(
                    (p.batchId, p.numInputRows)
                    for p in query.recentProgress
                    if p.numInputRows
                )
            if all(terminated):
                return [
                    sum(batch_row_counts.values())
                    for batch_row_counts in row_counts_by_query
                ]
            if time.monotonic() > deadline:
                active_names = ", ".join(
                    str(query.name) for query in queries if query.isActive
                )
                raise TimeoutError(
                    f"still running after {time_limit} seconds: {active_names}"
                )


def wait_until_idle(query: StreamingQuery, time_limit: float = TIMEOUT_SECONDS) -> None:
    """Wait for a query with a processing-time trigger to process all available input. Stop it only on timeout."""
    timeout_timer = threading.Timer(time_limit, query.stop)
    timeout_timer.start()
    try:
        query.processAllAvailable()
    finally:
        timeout_timer.cancel()
    if not query.isActive:
        raise TimeoutError(
            f"{query.name} was stopped, or still had input after {time_limit} seconds"
        )


def wait_until_ready(query: StreamingQuery, time_limit: float = 600) -> None:
    """Wait until a query has completed its first micro-batch, so that its output can be read."""
    deadline = time.monotonic() + time_limit
    while query.lastProgress is None and not query.awaitTermination(0.1):
        if time.monotonic() > deadline:
            raise TimeoutError(
                f"{query.name} completed no batch within {time_limit} seconds"
            )


def find_stream(spark: SparkSession, name: str) -> StreamingQuery | None:
    """Return the session's active query with the given name, or None."""
    return next((query for query in spark.streams.active if query.name == name), None)


def stop_stream(spark: SparkSession, name: str) -> bool:
    """Stop a query by name and return whether it was active."""
    query = find_stream(spark, name)
    if query:
        query.stop()
    return query is not None
