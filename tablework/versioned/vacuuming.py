"""Reclaim storage used only by old table versions."""

from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions.times import from_instant
from tablework.plans.caching import cached
from tablework.plans.parallel import run_concurrently
from tablework.sources.parquet import list_files
from tablework.versioned.history import version_folder
from tablework.versioned.manifest import read_manifests
from tablework.versioned.table import VersionedTable

MIN_RETENTION_HOURS = 168

_DELETE_BATCH_SIZE = 1000


class RetentionTooShort(ValueError):
    """The retention period is too short to protect files still in use by a running query or a lagging stream."""


@dataclass(frozen=True)
class VacuumResult:
    """Counts of expired files that were deleted, and of those skipped because another run wrote them."""

    files_removed: int
    files_left: int


def unneeded_files(
    table: VersionedTable,
    retention_hours: float = MIN_RETENTION_HOURS,
    *,
    enforce_floor: bool = True,
) -> DataFrame:
    """List files still in storage that were retired at least `retention_hours` ago (a vacuum dry run).

    Returns each file's table-relative `path`, its `size_bytes`, and its `added_by` and `retired_by` versions.
    """
    if retention_hours < 0 or (enforce_floor and retention_hours < MIN_RETENTION_HOURS):
        raise RetentionTooShort(
            f"a retention of {retention_hours} hours is below {MIN_RETENTION_HOURS}"
        )
    cutoff = from_instant(F.current_timestamp()) - F.make_dt_interval(
        secs=F.lit(retention_hours * 3600)
    )
    eligible_versions = (
        table.history()
        .filter(F.col("committed_at") <= cutoff)
        .selectExpr("table_version AS retired_by")
    )
    version_dirs = (
        [version_folder("*")] if table.version().operation != "create" else []
    )
    retired_files = read_manifests(table.spark, table.path, *version_dirs).filter(
        "retired"
    )
    retired_files = retired_files.withColumnRenamed("_version", "retired_by").join(
        eligible_versions, "retired_by", "left_semi"
    )
    existing_files = list_files(table.spark, table.path).select(
        F.substr("path", F.lit(len(table.path) + 2)).alias("path")
    )
    return retired_files.join(existing_files, "path", "left_semi").select(
        "path", "size_bytes", "added_by", "retired_by"
    )


def vacuum(
    table: VersionedTable,
    retention_hours: float = MIN_RETENTION_HOURS,
    *,
    enforce_floor: bool = True,
) -> VacuumResult:
    """Delete expired files written through this table handle. Only versions that reference them become unreadable.

    A path or manifest entry alone never triggers a deletion, so a wrong path or a corrupt manifest cannot cause
    data loss. Files from other runs are still reported by `unneeded_files`. Call `close_versions` before
    letting the storage system's own cleanup delete them.
    """
    with cached(
        unneeded_files(table, retention_hours, enforce_floor=enforce_floor)
    ) as expired_files:
        owned_files = expired_files.filter(
            F.substring_index("path", "/", 1).isin(
                [*map(version_folder, table.own_versions)]
            )
        )
        n_expired, n_removed = expired_files.count(), 0
        for added_by, retired_by in (
            owned_files.groupBy("added_by").agg(F.max("retired_by")).collect()
        ):
            table.records.withdraw(range(added_by, retired_by), "cleared")
        paths = (file["path"] for file in owned_files.toLocalIterator())
        while batch := list(islice(paths, _DELETE_BATCH_SIZE)):
            n_removed += sum(
                run_concurrently(table.spark, table.folder.remove_file, batch)
            )
    return VacuumResult(files_removed=n_removed, files_left=n_expired - n_removed)


def close_versions(table: VersionedTable, before: int) -> None:
    """Disable time travel to versions earlier than `before` for all readers. Data files are left untouched."""
    if not 0 <= before <= table.version().number:
        raise ValueError(f"{table.path} has no version {before} to keep")
    table.records.withdraw(range(before), "closed")
