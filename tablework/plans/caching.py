"""Eager caching with guaranteed cleanup. Cached partitions are recomputed if an executor is lost."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Eagerly cache `rows` for the duration of a `with` block, which also gives the optimizer its actual size.

    A DataFrame that the caller has already cached stays cached on exit.
    """
    owns_cache = rows.storageLevel == StorageLevel.NONE
    if owns_cache:
        rows.persist(level)
    try:
        rows.select().write.format("noop").mode("overwrite").save()
        yield rows.select("*")
    finally:
        if owns_cache:
            rows.unpersist()


@contextmanager
def cached_view(
    rows: DataFrame, name: str, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Register `rows` as a cached temporary view for the duration of a `with` block."""
    with cached(rows, level) as cached_df:
        cached_df.createOrReplaceTempView(name)
        try:
            yield cached_df
        finally:
            rows.sparkSession.catalog.dropTempView(name)
