"""Replay historical data by writing it to the input directory of a streaming job."""

import time
import uuid

from pyspark.sql import DataFrame

from tablework.functions.names import column
from tablework.plans.parallel import run_concurrently
from tablework.sources.json_lines import write_json_lines
from tablework.sources.storage import Folder


def deliver_json(df: DataFrame, input_dir: str) -> None:
    """Write JSON files to a new subdirectory of `input_dir`, making them visible to a running stream atomically."""
    name = uuid.uuid4().hex
    write_json_lines(df, f"{input_dir}/_{name}")
    Folder(df.sparkSession, input_dir).publish(f"_{name}", name)


def deliver_in_order(df: DataFrame, input_dir: str, sequence_column: str) -> None:
    """Write Parquet files to a new input directory so that a stream reads them in the order of an integer column.

    The file source orders files by modification time, so their timestamps are set one second apart.
    """
    sequenced_df = df.withColumn("delivery", column(sequence_column))
    sequenced_df.hint("rebalance", "delivery").write.partitionBy("delivery").parquet(
        input_dir
    )
    folder = Folder(df.sparkSession, input_dir)
    file_names = sorted(
        folder.matching("delivery=*/*.parquet"), key=_parse_delivery_number
    )
    start_seconds = int(time.time()) - len(file_names)
    mtime_millis = {
        name: 1000 * epoch_seconds
        for epoch_seconds, name in enumerate(file_names, start=start_seconds)
    }
    run_concurrently(
        df.sparkSession,
        lambda name: folder.set_modified(name, mtime_millis[name]),
        file_names,
    )


def _parse_delivery_number(name: str) -> int:
    return int(name.partition("/")[0].removeprefix("delivery="))
