"""Row-level operations on a versioned table.

Each operation is copy-on-write: it finds the files containing affected rows, reading only the required
columns, and then rewrites only those files.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.names import columns
from tablework.operators.joins import lookup_join, materialize_lookup
from tablework.operators.merge import (
    N_AMBIGUOUS,
    N_UPDATED,
    Merge,
    build_update_columns,
)
from tablework.plans.arranging import repartition_for_write
from tablework.plans.caching import cached
from tablework.plans.sizing import estimate_size_bytes, fits_broadcast
from tablework.versioned.history import BatchMark, Version
from tablework.versioned.manifest import filter_entries_by_uri, file_uri
from tablework.versioned.schemas import conform_to_schema, resolve_write_schema
from tablework.versioned.table import VersionedTable
from tablework.workspace import checkpointed

logger = logging.getLogger(__name__)


class AmbiguousMerge(ValueError):
    """Raised when multiple source rows match one target row. Nothing is committed; `rows` holds those source rows."""

    def __init__(self, message: str, rows: DataFrame):
        super().__init__(message)
        self.rows = rows


def merge_into(
    table: VersionedTable,
    source_df: DataFrame,
    merge: Merge,
    *,
    rejects: str | None = None,
    extend_schema: bool = False,
    batch: BatchMark | None = None,
) -> Version:
    """Merge `source_df` into the table as a single version.

    Ambiguous source rows raise `AmbiguousMerge`. If `rejects` is set, they are instead appended to that Parquet
    directory and the remaining rows are merged. The source must be deterministic, since its partitions may be
    recomputed; materialize it first if it contains random values.
    """
    parent = table.settled()
    evolved_version = replace(
        parent,
        schema=resolve_write_schema(parent.schema, source_df.schema, extend_schema),
    )
    if merge.insert and not parent.n_files:
        output_df = repartition_for_write(
            conform_to_schema(source_df, evolved_version.schema), parent.partition_by
        )
        return table.replace_files("merge", parent, None, output_df, batch=batch)

    with cached(source_df) as changes_df, cached(
        _matches_by_file(table, evolved_version, changes_df, merge)
    ) as matches_df:
        n_updated, n_ambiguous = matches_df.agg(
            F.sum(N_UPDATED), F.sum(N_AMBIGUOUS)
        ).first()
        if n_ambiguous:
            message = f"{n_ambiguous:,} rows of {table.path} match several source rows"
            _quarantine_rows(merge.ambiguous(changes_df, matches_df), message, rejects)

        unmatched_df = (
            changes_df if n_updated is None else merge.unmatched(changes_df, matches_df)
        )
        touched_files_df, output_df = None, conform_to_schema(
            unmatched_df if merge.insert else changes_df.limit(0),
            evolved_version.schema,
        )
        if n_updated:
            touched_files_df = filter_entries_by_uri(
                table.files(parent),
                matches_df.filter(F.col(N_UPDATED) > 0).select("_file").distinct(),
            )
            output_df = merge.updated(
                table.scan(evolved_version, files=touched_files_df), changes_df
            ).union(output_df)
        output_df = repartition_for_write(
            output_df,
            parent.partition_by,
            size_bytes=estimate_size_bytes(changes_df) + parent.size_bytes,
        )
        return table.replace_files(
            "merge",
            parent,
            touched_files_df,
            output_df,
            rows_updated=n_updated or 0,
            batch=batch,
        )


def update_rows(
    table: VersionedTable, condition: Column, assignments: Mapping[str, Column]
) -> Version:
    """Apply `assignments` to the rows where `condition` is true."""
    parent = table.settled()
    touched_files_df, n_matched = _find_matching_files(table, parent, condition)
    updated_df = table.scan(parent, files=touched_files_df).select(
        build_update_columns(parent.schema, condition, assignments)
    )
    if parent.partition_by in assignments:
        updated_df = repartition_for_write(updated_df, parent.partition_by)
    return table.replace_files(
        "update",
        parent,
        touched_files_df if n_matched else None,
        updated_df,
        rows_updated=n_matched,
    )


def delete_rows(table: VersionedTable, condition: Column) -> Version:
    """Delete the rows where `condition` is true, as a new version. Rows where it is null are retained."""
    parent = table.settled()
    touched_files_df, n_matched = _find_matching_files(table, parent, condition)
    retained_df = table.scan(parent, files=touched_files_df).filter(
        ~condition.eqNullSafe(True)
    )
    return table.replace_files(
        "delete", parent, touched_files_df if n_matched else None, retained_df
    )


def restore_rows(
    table: VersionedTable, version: int, keys: Sequence[str], rejects: str | None = None
) -> Version:
    """Roll back updates by restoring rows to their values in an earlier version, matching on `keys`.

    Rows inserted since are retained, and deleted rows are not restored. Only keys whose rows have changed are
    merged, so unaffected files are not rewritten. A changed key with duplicates in the earlier version is
    ambiguous and is handled as in `merge_into`.
    """
    changed_df = table.changes(version, table.version().number).filter(
        F.col("copies_after") > F.col("copies_before")
    )
    previous_df = lookup_join(
        table.read(version),
        materialize_lookup(changed_df.select(columns(keys)).distinct()),
        keys,
        "left_semi",
    )
    return merge_into(table, previous_df, Merge(keys, insert=False), rejects=rejects)


def _matches_by_file(
    table: VersionedTable, version: Version, source_df: DataFrame, merge: Merge
) -> DataFrame:
    target_df = table.scan(version, file_uri())
    if not fits_broadcast(target_df):
        target_df = target_df.filter(merge.within_reach(source_df))
    return merge.matches(target_df, source_df, "_file")


def _quarantine_rows(
    ambiguous_df: DataFrame, message: str, rejects: str | None
) -> None:
    if rejects is None:
        raise AmbiguousMerge(message, ambiguous_df)
    ambiguous_df.write.parquet(rejects, "append")
    logger.warning("%s, which were not applied and are kept in %s", message, rejects)


def _find_matching_files(
    table: VersionedTable, version: Version, condition: Column
) -> tuple[DataFrame, int]:
    match_counts_df = checkpointed(
        table.scan(version, file_uri()).filter(condition).groupBy("_file").count()
    )
    return (
        filter_entries_by_uri(table.files(version), match_counts_df),
        match_counts_df.agg(F.sum("count")).first()[0] or 0,
    )
