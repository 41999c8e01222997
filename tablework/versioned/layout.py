"""File compaction and clustering, which optimize a table's layout without changing its data."""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.hashing import file_position
from tablework.functions.names import column, columns
from tablework.operators.zorder import Z_VALUE, ZOrder
from tablework.versioned.files import PARTITION_COLUMN, labelled
from tablework.versioned.history import Version
from tablework.versioned.manifest import file_uri
from tablework.versioned.table import VersionedTable

MAX_FILE_BYTES = 1 << 30
_MIN_FILE_BYTES = 1 << 20


def choose_target_file_bytes(
    table: VersionedTable, at_least: int = _MIN_FILE_BYTES
) -> int:
    """Choose a target file size: 1 GB, or less if needed to give every core a file to read or write."""
    bytes_per_core = math.ceil(
        table.version().size_bytes / table.spark.sparkContext.defaultParallelism
    )
    return min(MAX_FILE_BYTES, max(at_least, bytes_per_core))


def compact(
    table: VersionedTable,
    order_by: Sequence[str] = (),
    target_bytes: int | None = None,
    *,
    all_files: bool = False,
) -> Version:
    """Commit a version with files of about `target_bytes`; a partition smaller than that gets one file.

    With `order_by`, each partition is sorted within and across its files, so lookups on those columns
    skip most row groups. Otherwise only small files that can be merged are rewritten, unless `all_files` is set.
    The default target size comes from `choose_target_file_bytes`.
    """
    parent = table.settled()
    target_bytes = target_bytes or choose_target_file_bytes(table)
    _validate_order_columns(parent, order_by)
    files = table.files(parent)
    if not order_by and not all_files:
        small_files = files.filter(F.col("size_bytes") < target_bytes / 2)
        files = small_files.join(
            small_files.groupBy("partition").count().filter("count > 1"),
            "partition",
            "left_semi",
        )
    file_counts = _estimate_file_counts(files, target_bytes)
    if not order_by and len(file_counts) == 1:
        # Files from a single partition can be coalesced without a shuffle.
        coalesced_df = table.scan(parent, files=files).coalesce(
            math.ceil(sum(file_counts.values()))
        )
        return table.replace_files("optimize", parent, files, coalesced_df)
    return _rewrite_files(table, parent, files, file_counts, order_by)


def zorder(
    table: VersionedTable, by: Sequence[str], target_bytes: int | None = None
) -> ZOrder:
    """Commit a Z-ordered version, so that a filter on any of the `by` columns reads few files.

    Returns the fitted `ZOrder`. The default target size comes from `choose_target_file_bytes`.
    """
    parent = table.settled()
    target_bytes = target_bytes or choose_target_file_bytes(table)
    _validate_order_columns(parent, by)
    z_order = ZOrder.fit(table.scan(parent), by)
    files = table.files(parent)
    _rewrite_files(
        table,
        parent,
        files,
        _estimate_file_counts(files, target_bytes),
        [Z_VALUE, *by],
        z_order.with_keys,
    )
    return z_order


def compute_file_stats(
    table: VersionedTable, column_names: Sequence[str], version: int | None = None
) -> DataFrame:
    """Return `n_rows` and the given columns' `min_<name>` and `max_<name>` for each `file` in a version.

    A filter skips files whose min/max range cannot match, so narrower ranges indicate a better layout.
    """
    snapshot = table.version(version)
    bounds = [
        agg(column(name)).alias(f"{agg.__name__}_{name}")
        for name in column_names
        for agg in (F.min, F.max)
    ]
    by_file = table.scan(snapshot, file_uri()).groupBy(F.col("_file").alias("file"))
    return by_file.agg(F.count("*").alias("n_rows"), *bounds)


def _validate_order_columns(version: Version, column_names: Sequence[str]) -> None:
    if version.partition_by in column_names:
        raise ValueError(
            f"cannot order by {version.partition_by}: the table is divided by it"
        )
    if unknown_columns := [
        name for name in column_names if name not in version.schema.names
    ]:
        raise ValueError(
            f"cannot order by unknown columns: {', '.join(unknown_columns)}"
        )


def _estimate_file_counts(files: DataFrame, target_bytes: int) -> dict[str, float]:
    """Estimate the fractional number of target-size files in each partition."""
    return dict(
        files.coalesce(1)
        .groupBy("partition")
        .agg(F.sum("size_bytes") / target_bytes)
        .collect()
    )


def _rewrite_files(
    table: VersionedTable,
    parent: Version,
    files: DataFrame,
    file_counts: dict[str, float],
    sort_columns: Sequence[str],
    add_sort_keys: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Version:
    """Rewrite `files`, sending each single-file partition to one task and range-partitioning larger ones.

    Each row's original position breaks ties in the sort key, so skewed values still produce files of normal size.
    """
    partition_columns = [PARTITION_COLUMN] if parent.partition_by else []
    sort_key = columns([*partition_columns, *sort_columns, "_position"])

    def scan_files(file_filter: Column) -> DataFrame:
        df = table.scan(
            parent, file_position().alias("_position"), files=files.filter(file_filter)
        )
        return labelled(add_sort_keys(df), parent.partition_by)

    split_counts = {
        partition: math.ceil(n_files)
        for partition, n_files in file_counts.items()
        if n_files > 1 or not partition_columns
    }
    unsplit_counts = [
        n_files
        for partition, n_files in file_counts.items()
        if partition not in split_counts
    ]
    needs_split = F.col("partition").isin(list(split_counts))
    dfs = []
    if unsplit_counts:
        n_tasks = max(
            table.spark.sparkContext.defaultParallelism,
            2 * math.ceil(sum(unsplit_counts)),
        )
        dfs.append(
            scan_files(~needs_split).repartition(
                min(len(unsplit_counts), n_tasks), PARTITION_COLUMN
            )
        )
    if split_counts or not unsplit_counts:
        dfs.append(
            scan_files(needs_split).repartitionByRange(
                max(sum(split_counts.values()), 1), *sort_key
            )
        )
    sorted_df = (
        reduce(DataFrame.union, dfs)
        .sortWithinPartitions(sort_key)
        .select(columns([*parent.schema.names, *partition_columns]))
    )
    return table.replace_files("optimize", parent, files, sorted_df)
