"""A Parquet table in which every change commits a new version.

    <table>/_version=3/version.json
    <table>/_version=3/manifest/part-....parquet
    <table>/_version=3/_kind=added/_partition=Norway/part-....parquet

A commit writes only new files and shares the rest with the previous version. It is staged in a hidden
directory and published with a single rename, so readers never see a partial commit. This requires
storage that supports atomic directory renames.
"""

import uuid
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablework.functions.names import as_schema, column, columns
from tablework.operators.compare import diff_rows
from tablework.operators.merge import upsert_changes
from tablework.plans.arranging import repartition_for_write
from tablework.sources.storage import Folder
from tablework.streaming.sources import stream_files
from tablework.versioned.files import PARTITION_COLUMN, read_files, write_files
from tablework.versioned.history import (
    RECORD_NAME,
    BatchMark,
    ConcurrentCommit,
    History,
    PendingUpserts,
    Version,
    VersionUnavailable,
    version_folder,
)
from tablework.versioned.manifest import (
    build_manifest_entries,
    file_uri,
    read_manifests,
    write_manifest,
)
from tablework.versioned.schemas import conform_to_schema, resolve_write_schema

# Part of the error message raised when a streaming read reaches a version that modifies existing rows.
ROWS_CHANGED = "overwrote, changed or deleted rows"

_HISTORY_FIELDS = (
    "number bigint, operation string, committed_at timestamp_ntz, "
    "rows_inserted bigint, rows_updated bigint, rows_deleted bigint, n_rows bigint"
)
_ADDED = "_kind=added"
_REWRITTEN = "_kind=rewritten"
# Marker file that lets streaming readers detect a version that updates or deletes rows.
_CHANGE_NOTICE = "rows-changed"


class VersionedTable:
    """A handle to the table at `path`. If `name` is given, the latest version is also registered as a temp view."""

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.spark = spark
        self.name = name
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.records = History(self.folder)
        self.own_versions: set[int] = set()
        if name and self.exists():
            self.register()

    def exists(self) -> bool:
        return self.records.latest() is not None

    def register(self) -> None:
        """Point the temp view at the latest version. Commits through this handle do so automatically."""
        self.read().createOrReplaceTempView(self.name)

    def version(self, number: int | None = None) -> Version:
        """Return the metadata of a readable version, by default the latest."""
        if number is None:
            latest = self.records.latest()
            if latest is None:
                raise VersionUnavailable(f"{self.path} has no version yet")
            return latest
        if reason := self.records.why_withdrawn(number):
            raise VersionUnavailable(
                f"version {number} of {self.path} has been {reason}"
            )
        return self.records.version(number)

    def version_at(self, timestamp: datetime) -> Version:
        """Return the latest version committed at or before `timestamp`. Naive timestamps are treated as UTC."""
        if timestamp.tzinfo:
            timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
        return self.version(self.records.number_at(timestamp))

    def has_applied(self, batch: BatchMark) -> bool:
        latest = self.records.latest()
        return latest is not None and latest.includes(batch)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the table, by default the latest version. Later commits do not affect the result."""
        snapshot = self.version(version)
        if snapshot.pending:
            keys, sequence_column, start_version = snapshot.pending
            files = self.files(snapshot)
            is_change = F.col("added_by") >= start_version
            base_df, changes_df = (
                self.scan(snapshot, files=files.filter(condition))
                for condition in (~is_change, is_change)
            )
            return upsert_changes(base_df, changes_df, keys, sequence_column)
        return (
            self.scan(snapshot).orderBy(columns(snapshot.order_by))
            if snapshot.order_by
            else self.scan(snapshot)
        )

    def read_as_of(self, timestamp: datetime) -> DataFrame:
        """Read the table as of `timestamp`."""
        return self.read(self.version_at(timestamp).number)

    def read_stream(
        self, files_per_batch: int | None = None, *, skip_changes: bool = False
    ) -> DataFrame:
        """Stream each appended row once, starting from the first version. Compactions emit no rows.

        The stream fails on a version that overwrites, updates or deletes rows, since its output would no longer
        match the table. `skip_changes` skips such versions entirely, and can also be used to resume after that failure.
        """
        source_glob = f"{self.path}/{version_folder('*')}/{{{_ADDED},{_CHANGE_NOTICE}}}"
        stream_df = stream_files(
            self.spark, source_glob, "parquet", self.version().schema, files_per_batch
        )
        number = F.regexp_extract("_metadata.file_path", r".*/_version=(\d+)/", 1)
        error_suffix = (
            f" of {self.path} {ROWS_CHANGED}; read with skip_changes to pass over it"
        )
        on_marker = (
            F.lit(False)
            if skip_changes
            else F.raise_error(F.concat(F.lit("version "), number, F.lit(error_suffix)))
        )
        # Spark evaluates file name filters while listing a batch, before a downstream filter could hide the marker.
        return stream_df.filter(
            F.when(F.col("_metadata.file_name") == _CHANGE_NOTICE, on_marker).otherwise(
                True
            )
        )

    def history(self) -> DataFrame:
        """Return each `table_version` with its `operation`, `committed_at`, `rows_inserted`, `rows_updated`,
        `rows_deleted` and `total_rows`. Pending upserts count as inserted rows until they are merged.
        """
        commits_df = self.spark.read.json(
            f"{self.path}/{version_folder('*')}/{RECORD_NAME}", _HISTORY_FIELDS
        )
        return commits_df.withColumnsRenamed(
            {"number": "table_version", "n_rows": "total_rows"}
        )

    def version_before_last(self, operation: str) -> int:
        """Return the version number preceding the most recent commit of type `operation`."""
        [number] = (
            self.history()
            .filter(F.col("operation") == operation)
            .agg(F.max("table_version"))
            .first()
        )
        if not number:
            raise VersionUnavailable(
                f"{self.path} has no version before a commit of kind {operation!r}"
            )
        return number - 1

    def changes(self, from_version: int, to_version: int) -> DataFrame:
        """Return the rows that differ between two versions, in the format of `diff_rows`. Shared files are not read."""
        old = self.version(from_version)
        new = self.version(to_version)
        if old.pending or new.pending:
            return diff_rows(self.read(from_version), self.read(to_version))
        unshared_files = [
            self.files(a).join(self.files(b), "path", "left_anti")
            for a, b in ((old, new), (new, old))
        ]
        return diff_rows(
            self.scan(old, files=unshared_files[0]),
            self.scan(new, files=unshared_files[1]),
        )

    def detail(self, version: int | None = None) -> DataFrame:
        """Return `n_rows`, `n_files` and `size_bytes` for each partition of a version, using the Parquet footers."""
        snapshot = self.version(version)
        partition_columns = (
            [column(snapshot.partition_by)] if snapshot.partition_by else []
        )
        df = self.scan(
            snapshot, file_uri(), F.col("_metadata.file_size").alias("_size")
        )
        files = df.groupBy(*partition_columns, "_file", "_size").agg(
            F.count("*").alias("_rows")
        )
        return files.groupBy(partition_columns).agg(
            F.sum("_rows").alias("n_rows"),
            F.count("*").alias("n_files"),
            F.sum("_size").alias("size_bytes"),
        )

    def files(self, version: Version) -> DataFrame:
        """Return the manifest entries for a version's active files."""
        version_dirs = [version_folder(version.number)] if version.n_files else []
        return (
            read_manifests(self.spark, self.path, *version_dirs)
            .filter("NOT retired")
            .drop("_version")
        )

    def scan(
        self, version: Version, *extra_columns: Column, files: DataFrame | None = None
    ) -> DataFrame:
        """Scan a version's data files, or only `files`, adding `extra_columns`, which may reference `_metadata`."""
        return read_files(
            self.path,
            version,
            self.files(version) if files is None else files,
            *extra_columns,
        )

    def create(
        self, schema: StructType | str, partition_by: str | None = None
    ) -> Version:
        """Create an empty table with the given schema if it does not already exist."""
        if self.exists():
            return self.version()
        return self._publish(
            Version("create", _to_storage_schema(as_schema(schema)), partition_by), None
        )

    def overwrite(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        *,
        order_by: Sequence[str] = (),
        rebalance: bool = True,
        batch: BatchMark | None = None,
    ) -> Version:
        """Replace the table's data, schema and partitioning. Earlier versions stay readable.

        Reads of this version are sorted by `order_by`. Disabling `rebalance` avoids a shuffle,
        but every task then writes a small file to each partition.
        """
        parent = self.records.latest()
        draft = Version("write", _to_storage_schema(df.schema), partition_by, order_by)
        retired_files = (
            self.files(parent) if parent and parent.operation != "create" else None
        )
        return self._publish(
            draft,
            parent,
            repartition_for_write(df, partition_by) if rebalance else df,
            retired_files,
            batch,
        )

    def append(
        self,
        df: DataFrame,
        *,
        extend_schema: bool = False,
        batch: BatchMark | None = None,
    ) -> Version:
        """Append rows, validating their schema with `resolve_write_schema`. Creates the table if it does not exist.

        If another writer commits first, the write is retried against the new latest version.
        """
        while True:
            try:
                return self._append_once(df, extend_schema, batch)
            except ConcurrentCommit:
                if batch and self.has_applied(batch):
                    raise

    def _append_once(
        self, df: DataFrame, extend_schema: bool, batch: BatchMark | None
    ) -> Version:
        if not self.exists():
            return self._publish(
                Version("append", _to_storage_schema(df.schema)), None, df, batch=batch
            )
        parent = self.settled()
        conformed_df = conform_to_schema(
            df, resolve_write_schema(parent.schema, df.schema, extend_schema)
        )
        return self.replace_files(
            "append",
            parent,
            None,
            repartition_for_write(conformed_df, parent.partition_by),
            batch=batch,
        )

    def upsert(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        sequence_column: str,
        batch: BatchMark | None = None,
    ) -> Version:
        """Write changes without rewriting existing files; they are merged on read by `upsert_changes`.

        New columns are added to the schema. The next compaction or non-upsert write materializes the changes.
        """
        parent = self.version()
        if parent.pending and parent.pending[:2] != (list(keys), sequence_column):
            parent = self.settled()
        schema = _to_storage_schema(
            resolve_write_schema(parent.schema, changes_df.schema, extend=True)
        )
        pending = parent.pending or PendingUpserts(
            list(keys), sequence_column, parent.number + 1
        )
        df = repartition_for_write(
            conform_to_schema(changes_df, schema), parent.partition_by
        )
        return self._publish(
            Version("upsert", schema, parent.partition_by, pending=pending),
            parent,
            df,
            batch=batch,
        )

    def settled(self) -> Version:
        """Return the latest version, first merging any pending upserts into a new version."""
        latest = self.version()
        if not latest.pending:
            return latest
        merged_df = repartition_for_write(
            self.read(latest.number), latest.partition_by, size_bytes=latest.size_bytes
        )
        return self.replace_files("optimize", latest, self.files(latest), merged_df)

    def replace_files(
        self,
        operation: str,
        parent: Version,
        files: DataFrame | None,
        df: DataFrame,
        *,
        rows_updated: int = 0,
        batch: BatchMark | None = None,
    ) -> Version:
        """Commit the version after `parent`, replacing `files` with `df`, which is written without repartitioning."""
        draft = Version(
            operation,
            _to_storage_schema(df.schema),
            parent.partition_by,
            rows_updated=rows_updated,
        )
        return self._publish(draft, parent, df, files, batch)

    def _publish(
        self,
        draft: Version,
        parent: Version | None,
        df: DataFrame | None = None,
        retired_files: DataFrame | None = None,
        batch: BatchMark | None = None,
    ) -> Version:
        staging_dir = f"_drafts/{uuid.uuid4().hex}"
        is_append = retired_files is None and not draft.pending
        if df is not None:
            write_files(
                df,
                draft.partition_by,
                f"{self.path}/{staging_dir}/{_ADDED if is_append else _REWRITTEN}",
            )
        if not is_append and draft.operation != "optimize":
            self.folder.write_text(f"{staging_dir}/{_CHANGE_NOTICE}", draft.operation)
        version = _build_next_version(parent or draft, draft, batch)
        if df is not None:
            version = self._listed(
                version, parent, retired_files, f"{self.path}/{staging_dir}"
            )
        self.folder.write_text(f"{staging_dir}/{RECORD_NAME}", version.to_json())
        if not self.folder.publish(staging_dir, version_folder(version.number)):
            # The commit failed, so clean up its staging directory, deepest paths first.
            for depth_glob in ("/*/*/*", "/*/*", "/*", ""):
                for name in self.folder.matching(staging_dir + depth_glob):
                    self.folder.remove_file(name)
            raise ConcurrentCommit(
                f"another writer made version {version.number} of {self.path}"
            )
        self.own_versions.add(version.number)
        if self.name:
            self.register()
        return version

    def _listed(
        self,
        version: Version,
        parent: Version | None,
        retired_files: DataFrame | None,
        staging_path: str,
    ) -> Version:
        """Write the manifest to `staging_path` and return the version with its metrics populated."""
        entries = build_manifest_entries(self.spark, staging_path, version.number)
        if retired_files is not None:
            # An entry present in both inputs is retired. A single-partition aggregation is cheaper than a join.
            combined_df = (
                self.files(parent)
                .unionByName(retired_files)
                .drop("retired")
                .coalesce(1)
            )
            entries = entries.unionByName(
                combined_df.groupBy(combined_df.columns).agg(
                    (F.count("*") > 1).alias("retired")
                )
            )
        elif parent and parent.n_files:
            entries = entries.unionByName(self.files(parent))
        metrics = write_manifest(entries, staging_path, version.number)
        n_written = metrics.pop("written")
        n_dropped = metrics.pop("dropped")
        n_rewritten = 0 if version.operation == "write" else min(n_written, n_dropped)
        return replace(
            version,
            **metrics,
            rows_inserted=n_written - n_rewritten,
            rows_deleted=n_dropped - n_rewritten,
        )


def _build_next_version(
    parent: Version, draft: Version, batch: BatchMark | None
) -> Version:
    return replace(
        draft,
        number=parent.number + 1,
        committed_at=max(
            datetime.now(UTC).replace(tzinfo=None),
            parent.committed_at + timedelta(milliseconds=1),
        ),
        last_batches={**parent.last_batches, **dict([batch] if batch else [])},
    )


def _to_storage_schema(schema: StructType) -> StructType:
    fields = [
        StructField(field.name, field.dataType)
        for field in schema
        if field.name != PARTITION_COLUMN
    ]
    return StructType(fields).toNullable()
