"""Versioned Parquet tables with append, merge, update, delete, time travel and compaction."""

from tablework.versioned.changes import (
    AmbiguousMerge,
    delete_rows,
    merge_into,
    restore_rows,
    update_rows,
)
from tablework.versioned.history import (
    BatchMark,
    ConcurrentCommit,
    Version,
    VersionUnavailable,
)
from tablework.versioned.layout import compact, zorder
from tablework.versioned.names import TableNames
from tablework.versioned.table import VersionedTable
from tablework.versioned.vacuuming import (
    RetentionTooShort,
    VacuumResult,
    close_versions,
    unneeded_files,
    vacuum,
)

__all__ = [
    "AmbiguousMerge",
    "BatchMark",
    "ConcurrentCommit",
    "RetentionTooShort",
    "TableNames",
    "VacuumResult",
    "Version",
    "VersionUnavailable",
    "VersionedTable",
    "close_versions",
    "compact",
    "delete_rows",
    "merge_into",
    "restore_rows",
    "unneeded_files",
    "update_rows",
    "vacuum",
    "zorder",
]
