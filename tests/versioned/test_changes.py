import pytest
from pyspark.sql import functions as F

from tablework.operators.merge import Merge
from tablework.versioned import (
    AmbiguousMerge,
    delete_rows,
    merge_into,
    restore_rows,
    update_rows,
)
from tests.comparing import assert_same_rows

ROWS = [
    (1, "Norway", 1),
    (1, "Norway", -1),
    (2, "Peru", 2),
    (3, "Chad", None),
    (None, "", 4),
]
MERGE_BY_ID = Merge(["id"])


@pytest.fixture(autouse=True)
def first_version(table, lines):
    return table.overwrite(lines(*ROWS), partition_by="country")


def get_rewritten_countries(table) -> set[str]:
    initial_version = table.version(0)
    removed_files_df = table.files(initial_version).subtract(
        table.files(table.version())
    )
    return {
        row.country
        for row in table.scan(initial_version, files=removed_files_df).collect()
    }


def get_last_commit_row_counts(table) -> tuple[int, int, int]:
    last_commit = table.history().orderBy(F.desc("table_version")).first()
    return last_commit.rows_inserted, last_commit.rows_updated, last_commit.rows_deleted


@pytest.mark.usefixtures("either_scale")
def test_merge_rewrites_only_files_with_matching_keys(table, lines):
    inserted_rows = [(None, "", 4), (7, "Peru", 7), (7, "Peru", 7)]
    merge_into(table, lines((1, "Mali", None), *inserted_rows), MERGE_BY_ID)
    assert_same_rows(
        table.read(), [(1, "Mali", None), (1, "Mali", None), *ROWS[2:], *inserted_rows]
    )
    assert_same_rows(table.read(0), ROWS)
    assert (get_rewritten_countries(table), get_last_commit_row_counts(table)) == (
        {"Norway"},
        (3, 2, 0),
    )


@pytest.mark.usefixtures("cluster_like")
def test_merge_prunes_partitions_outside_source_key_range(table, lines, tmp_path):
    for path in tmp_path.rglob("*=Chad/*.parquet"):
        path.write_text("spoiled on purpose")
    merge_into(table, lines((2, "Peru", 7), (9, "Norway", 9)), Merge(["id", "country"]))
    assert_same_rows(
        table.read().filter("country >= 'Norway'"),
        [*ROWS[:2], (2, "Peru", 7), (9, "Norway", 9)],
    )


@pytest.mark.usefixtures("either_scale")
def test_empty_merge_commits_new_version(table, lines):
    assert merge_into(table, lines(), MERGE_BY_ID).number == 1
    assert_same_rows(table.read(), ROWS)


def test_ambiguous_rows_fail_merge_or_are_quarantined(spark, table, lines, tmp_path):
    duplicate_rows = [(2, "Peru", 5), (2, "Peru", 5)]
    source_df = lines(*duplicate_rows, (3, "Chad", 3))
    with pytest.raises(AmbiguousMerge) as exc_info:
        merge_into(table, source_df, MERGE_BY_ID)
    assert_same_rows(exc_info.value.rows, duplicate_rows)
    assert (
        merge_into(table, source_df, MERGE_BY_ID, rejects=f"{tmp_path}/rejects").number
        == 1
    )
    assert_same_rows(table.read(), [*ROWS[:3], (3, "Chad", 3), ROWS[4]])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/rejects"), duplicate_rows)


def test_update_evaluates_assignments_against_original_row(table):
    update_rows(
        table,
        F.col("n") < 0,
        {"id": F.col("n"), "n": F.col("id"), "country": F.lit("Mali")},
    )
    assert_same_rows(table.read(), [ROWS[0], (-1, "Mali", 1), *ROWS[2:]])
    assert (get_rewritten_countries(table), get_last_commit_row_counts(table)) == (
        {"Norway"},
        (0, 1, 0),
    )


def test_delete_keeps_rows_where_predicate_is_null(table):
    for n_deleted in (1, 0):
        delete_rows(table, F.col("n") < 0)
        assert_same_rows(table.read(), [ROWS[0], *ROWS[2:]])
        assert (get_rewritten_countries(table), get_last_commit_row_counts(table)) == (
            {"Norway"},
            (0, 0, n_deleted),
        )


@pytest.mark.usefixtures("either_scale")
def test_restore_reverts_update_and_keeps_later_appends(spark, table, lines, tmp_path):
    update_rows(table, F.col("id") <= 2, {"n": F.lit(99)})
    table.append(lines((8, "Peru", 8)))
    restore_rows(
        table,
        table.version_before_last("update"),
        ["id"],
        rejects=f"{tmp_path}/rejects",
    )
    assert_same_rows(
        table.read(), [(1, "Norway", 99), (1, "Norway", 99), *ROWS[2:], (8, "Peru", 8)]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/rejects"), ROWS[:2])
    assert (get_rewritten_countries(table), get_last_commit_row_counts(table)) == (
        {"Norway", "Peru"},
        (0, 1, 0),
    )
