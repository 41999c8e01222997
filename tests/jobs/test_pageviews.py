from dataclasses import replace

import pytest

from tablework.jobs.pageviews import files
from tablework.jobs.pageviews.reports import article_distinct_estimate
from tablework.jobs.tables import read_table
from tablework.sources.delimited import TSV_DIALECT, write_delimited
from tests.comparing import as_tuples, assert_same_rows, run_sql


def test_rebalance_distributes_rows_evenly_across_files(spark, any_dir):
    n_rows = read_table(spark, any_dir, "pagecounts").count()
    report_df = files.pagecounts_rebalance(spark, any_dir)
    assert as_tuples(report_df) == [
        (file_index, pytest.approx(n_rows / 8, abs=10), n_rows)
        for file_index in range(8)
    ]
    assert report_df.toPandas().n_rows.sum() == n_rows
    assert (
        files.pagecounts_partition_rows(spark, any_dir).toPandas().n_rows.sum()
        == n_rows
    )


def test_tsv_loads_same_rows_with_or_without_header(spark, odd_dir, tmp_path):
    headerless_dialect = replace(TSV_DIALECT, header=False)
    write_delimited(
        read_table(spark, odd_dir, "pagecounts"), f"{tmp_path}/tsv", headerless_dialect
    )
    headerless_df = files.read_page_traffic(
        spark, f"{tmp_path}/tsv", headerless_dialect
    )
    assert_same_rows(headerless_df, files.pagecounts_tsv_load(spark, odd_dir))


def test_approximate_distinct_counts_are_within_five_percent(spark, any_dir):
    exact = as_tuples(
        run_sql(
            "SELECT project, count(*), count(DISTINCT article) FROM pagecounts GROUP BY 1",
            any_dir,
        )
    )
    estimates = as_tuples(article_distinct_estimate(spark, any_dir))
    assert {row[:2]: row[2] for row in estimates} == pytest.approx(
        {row[:2]: row[2] for row in exact}, rel=0.05, abs=2
    )
