import pytest
from pyspark.sql import functions as F

from tablework.versioned import (
    RetentionTooShort,
    VacuumResult,
    VersionUnavailable,
    delete_rows,
    unneeded_files,
    vacuum,
)
from tablework.versioned.vacuuming import close_versions
from tests.comparing import assert_same_rows

RETAINED_ROW = (2, "Peru", 2)


@pytest.fixture(autouse=True)
def one_retired_file(table, lines):
    table.overwrite(
        lines((1, "Bosnia & Herzegovina's", 1), RETAINED_ROW), partition_by="country"
    )
    delete_rows(table, F.col("id") == 1)


def test_vacuum_preserves_files_within_retention_period(table):
    assert vacuum(table) == VacuumResult(files_removed=0, files_left=0)
    for retention_hours, enforce_floor in [(167, True), (-1, False)]:
        with pytest.raises(RetentionTooShort):
            vacuum(table, retention_hours, enforce_floor=enforce_floor)
    assert table.read(0).count() == 2


def test_dry_run_lists_files_without_deleting(table):
    [stale_file] = (
        table.files(table.version(0)).subtract(table.files(table.version())).collect()
    )
    assert_same_rows(
        unneeded_files(table, 0, enforce_floor=False),
        [(stale_file.path, stale_file.size_bytes, 0, 1)],
    )
    assert table.read(0).count() == 2


def test_forced_vacuum_preserves_files_referenced_by_latest_version(
    table, other_writer, tmp_path
):
    assert vacuum(table, 0, enforce_floor=False) == VacuumResult(
        files_removed=1, files_left=0
    )
    assert len(list(tmp_path.rglob("_partition=*/*.parquet"))) == 1
    assert_same_rows(other_writer.read(), [RETAINED_ROW])
    with pytest.raises(VersionUnavailable, match="cleared"):
        other_writer.read(0)


def test_vacuum_skips_files_from_other_runs_and_versions_stay_readable_until_closed(
    other_writer, tmp_path
):
    assert vacuum(other_writer, 0, enforce_floor=False) == VacuumResult(
        files_removed=0, files_left=1
    )
    assert other_writer.read(0).count() == 2
    close_versions(other_writer, before=1)
    with pytest.raises(VersionUnavailable, match="closed"):
        other_writer.read(0)
    assert len(list(tmp_path.rglob("_partition=*/*.parquet"))) == 2


def test_vacuum_invalidates_only_versions_with_deleted_files(other_writer, lines):
    other_writer.append(lines((3, "Chad", 3)))
    other_writer.overwrite(lines(RETAINED_ROW))
    assert vacuum(other_writer, 0, enforce_floor=False) == VacuumResult(
        files_removed=1, files_left=2
    )
    assert [other_writer.read(version).count() for version in (0, 1, 3)] == [2, 1, 1]
    with pytest.raises(VersionUnavailable, match="cleared"):
        other_writer.read(2)
