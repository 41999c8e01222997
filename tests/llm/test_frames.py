import pyarrow as pa
from pyspark.sql import functions as F

from tablework.llm.frames import limit_arrow_batch_bytes, with_arrow_columns


def make_near_duplicates(spark, n_rows: int, n_bytes: int):
    return spark.range(n_rows, numPartitions=1).select(
        F.lpad(F.col("id").cast("string"), n_bytes, "x").alias("text")
    )


def rows_per_batch(df) -> list[int]:
    sizes_df = df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    return [row.n for row in sizes_df.collect()]


def test_batch_byte_limit_applies_only_inside_context_manager(spark):
    df = make_near_duplicates(spark, n_rows=1000, n_bytes=10_000)
    with limit_arrow_batch_bytes(spark, 1_000_000):
        limited_sizes = rows_per_batch(df)
        sizes_df = with_arrow_columns(
            df, lambda texts: {"n": [len(texts)] * len(texts)}, "n long", F.col("text")
        )
        assert sizes_df.agg(F.max("n")).first()[0] <= 101
    assert sum(limited_sizes) == 1000 and max(limited_sizes) <= 101
    assert rows_per_batch(df) == [1000]


def test_oversized_row_gets_its_own_batch(spark):
    with limit_arrow_batch_bytes(spark, 1000):
        assert rows_per_batch(make_near_duplicates(spark, n_rows=3, n_bytes=5000)) == [
            1,
            1,
            1,
        ]
