import pytest
from pyspark import StorageLevel

from tablework.plans.caching import cached, cached_view
from tablework.plans.sizing import estimate_size_bytes


def test_cached_df_reports_actual_size_and_is_unpersisted_on_error(spark):
    df = spark.range(1_000_000).filter("id < 10")
    with pytest.raises(KeyError), cached(df) as cached_df:
        assert estimate_size_bytes(cached_df) < 1000
        raise KeyError
    assert df.storageLevel == StorageLevel.NONE


def test_already_cached_df_is_not_unpersisted(spark):
    df = spark.range(10)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel != StorageLevel.NONE


def test_cached_view_is_dropped_on_context_exit(spark):
    with cached_view(spark.range(10), "numbers"):
        assert spark.catalog.isCached("numbers")
        assert spark.sql("SELECT sum(id) FROM numbers").first()[0] == 45
    assert not spark.catalog.tableExists("numbers")
