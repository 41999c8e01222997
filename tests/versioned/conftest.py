import pytest

from tablework.versioned import VersionedTable


@pytest.fixture
def lines(frame):
    """Return a factory that builds DataFrames with the test table schema."""
    return lambda *rows: frame("id int, country string, n int", rows)


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, f"{tmp_path}/a table")


@pytest.fixture
def other_writer(table) -> VersionedTable:
    """Return a second handle to `table` to simulate a concurrent job."""
    return VersionedTable(table.spark, table.path)
