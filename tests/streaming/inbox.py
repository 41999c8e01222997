"""A JSON file source for streaming tests."""

import json
import os
import time
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tablework.functions.names import as_schema
from tablework.streaming.sources import stream_files


class FileStreamSource:
    """Test source that writes one file per `deliver` call and streams one file per micro-batch, in write order."""

    def __init__(self, spark: SparkSession, input_dir: Path, schema: str):
        self._spark = spark
        self._folder = input_dir
        self._schema = as_schema(schema)
        self._next_stamp = int(time.time()) - 1000
        input_dir.mkdir()

    def deliver(self, *rows: tuple, days_old: int = 0) -> None:
        self._next_stamp += 1
        temp_file = self._folder / "_draft"
        temp_file.write_text(
            "".join(
                json.dumps(dict(zip(self._schema.names, row)), default=str) + "\n"
                for row in rows
            )
        )
        os.utime(temp_file, (self._next_stamp, self._next_stamp - days_old * 24 * 3600))
        temp_file.rename(self._folder / f"{self._next_stamp}.json")

    def stream(self) -> DataFrame:
        return stream_files(
            self._spark, str(self._folder), "json", self._schema, files_per_batch=1
        )
