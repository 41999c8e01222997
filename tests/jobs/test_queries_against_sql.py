"""Check that every query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from tablework.jobs import get_reference_sql, find_queries
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in find_queries().items()
    if get_reference_sql(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_standard_tables(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables_without_broadcasts(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), get_reference_sql(query), odd_dir)
