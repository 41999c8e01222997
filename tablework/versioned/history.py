"""Commit metadata for each table version: the operation, commit timestamp and schema.

Each commit record is self-contained. The version's data files are listed next to it in a Parquet manifest.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql.types import StructType

from tablework.sources.storage import Folder

RECORD_NAME = "version.json"


class VersionUnavailable(LookupError):
    """The version does not exist, has been vacuumed, or has been closed to time travel."""


class ConcurrentCommit(RuntimeError):
    """Another writer committed first. That commit is unaffected, and the failed operation can be retried."""


class BatchMark(NamedTuple):
    """Identifies a streaming micro-batch. Committed atomically with its rows to make writes idempotent."""

    stream_id: str
    batch_id: int


class PendingUpserts(NamedTuple):
    """Merge-on-read changes stored from version `since` onward. Reads apply the latest change per key by `sequence`."""

    keys: list[str]
    sequence: str
    since: int


@dataclass(frozen=True)
class Version:
    """The state of a table after one commit. `committed_at` is in UTC, and `n_rows` includes pending upserts."""

    operation: str
    schema: StructType
    partition_by: str | None = None
    order_by: Sequence[str] = ()
    pending: PendingUpserts | None = None
    last_batches: Mapping[str, int] = field(default_factory=dict)
    number: int = -1
    committed_at: datetime = datetime.min
    n_rows: int = 0
    n_files: int = 0
    size_bytes: int = 0
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_deleted: int = 0

    def includes(self, batch: BatchMark) -> bool:
        return batch.batch_id <= self.last_batches.get(batch.stream_id, -1)

    def to_json(self) -> str:
        timestamp = self.committed_at.isoformat(timespec="microseconds")
        return json.dumps(
            {**vars(self), "committed_at": timestamp, "schema": self.schema.jsonValue()}
        )

    @classmethod
    def from_json(cls, text: str) -> "Version":
        record = json.loads(text)
        record["committed_at"] = datetime.fromisoformat(record["committed_at"])
        record["schema"] = StructType.fromJson(record["schema"])
        record["pending"] = record["pending"] and PendingUpserts(*record["pending"])
        return cls(**record)


def version_folder(number: int | str) -> str:
    """Return the table-relative directory holding a version's commit record, manifest and new data files."""
    return f"_version={number}"


class History:
    """Reads a table's commit log. Versions are numbered consecutively from 0 and have increasing timestamps."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._newest: Version | None = None

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if the table does not exist yet."""
        cached_number = self._newest.number if self._newest else -1
        step = 1
        while self._has(cached_number + step):
            step *= 2
        number = cached_number + bisect_left(
            range(cached_number + 1, cached_number + step),
            True,
            key=lambda n: not self._has(n),
        )
        if number > cached_number:
            self._newest = self.version(number)
        return self._newest

    def version(self, number: int) -> Version:
        if not self._has(number):
            raise VersionUnavailable(f"{self._folder.path} has no version {number}")
        return Version.from_json(
            self._folder.read_text(f"{version_folder(number)}/{RECORD_NAME}")
        )

    def number_at(self, timestamp: datetime) -> int:
        """Return the number of the latest version committed at or before a UTC timestamp."""
        latest = self.latest()
        numbers = range(latest.number + 1 if latest else 0)
        count = bisect_right(
            numbers, timestamp, key=lambda n: self.version(n).committed_at
        )
        if count == 0:
            raise VersionUnavailable(
                f"{self._folder.path} had no version at {timestamp} UTC"
            )
        return count - 1

    def withdraw(self, numbers: range, reason: str) -> None:
        """Mark a range of versions as unreadable. `reason` must be a single word, such as 'cleared'."""
        self._folder.write_text(
            f"_withdrawn/{reason}-{numbers.start}-{numbers.stop}", ""
        )

    def why_withdrawn(self, number: int) -> str | None:
        markers = (
            name.removeprefix("_withdrawn/").split("-")
            for name in self._folder.matching("_withdrawn/*-*-*")
        )
        return next(
            (
                reason
                for reason, start, stop in markers
                if int(start) <= number < int(stop)
            ),
            None,
        )

    def _has(self, number: int) -> bool:
        return self._folder.exists(f"{version_folder(number)}/{RECORD_NAME}")
