from tablework.jobs.invoices.upkeep import (
    invoice_table_detail,
    invoice_table_history,
    invoice_table_vacuum,
)
from tests.comparing import as_tuples, assert_matches_sql, assert_same_rows, run_sql

INSERTED_BY_LOAD_SQL = """
SELECT load_name, count(*) FROM invoice_lines AS line
WHERE load_name <> 'upsert' OR NOT EXISTS (
    FROM invoice_lines AS earlier
    WHERE earlier.load_name IN ('initial', 'append')
        AND earlier.invoice_no = line.invoice_no AND earlier.stock_code = line.stock_code
)
GROUP BY ALL
"""


def test_table_history_row_counts_match_loads(spark, any_dir):
    history = invoice_table_history(spark, any_dir).orderBy("table_version").toPandas()
    inserted_by_load = dict(as_tuples(run_sql(INSERTED_BY_LOAD_SQL, any_dir)))
    assert list(history.operation) == ["write", "append", "merge", "append", "optimize"]
    assert list(history.rows_inserted) == [
        *map(inserted_by_load.get, ("initial", "append", "upsert", "increment")),
        0,
    ]
    assert list(history.total_rows) == list(history.rows_inserted.cumsum())
    assert (
        history.committed_at.is_monotonic_increasing and history.committed_at.is_unique
    )


def test_table_detail_has_one_row_per_country(spark, any_dir):
    detail_df = (
        invoice_table_detail(spark, any_dir)
        .where("n_files > 0 AND size_bytes > 0")
        .select("country", "n_rows")
    )
    country_counts_sql = "SELECT nullif(country, '') AS country, count(*) AS n_rows FROM invoice_lines GROUP BY 1"
    assert_matches_sql(detail_df, country_counts_sql, any_dir)


def test_only_forced_vacuum_removes_first_version(spark, any_dir):
    attempts_df = invoice_table_vacuum(spark, any_dir)
    [(n_rows,)] = as_tuples(run_sql("SELECT count(*) FROM invoice_lines", any_dir))
    assert_same_rows(
        attempts_df.withColumn("files_removed", attempts_df.files_removed > 0),
        [
            (1, 168, False, False, n_rows, True),
            (2, 0, True, False, n_rows, True),
            (3, 0, False, True, n_rows, False),
        ],
    )
