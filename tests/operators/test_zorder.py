import numpy as np
import pytest

from tablework.operators.zorder import ZOrder


@pytest.mark.parametrize("n_rows", [1, 300, 400_000])
def test_buckets_are_assigned_by_rank(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "get(array('a', 'B', 'é', '', 'a'), int(id % 6)) AS kind",
        "if(id % 3 = 0, 5000, nullif(id * id, 1)) AS size",
    )
    pdf = ZOrder.fit(df, ["kind", "size"]).with_keys(df).toPandas()
    assert len(pdf) == n_rows
    for column in ("kind", "size"):
        ranks = pdf[column].rank(method="min", na_option="top") - 1
        buckets = pdf[f"{column}_bucket"]
        assert (buckets == 256 * ranks // n_rows).all()
        assert buckets.groupby(ranks).nunique().max() == 1
        assert buckets[np.argsort(ranks)].is_monotonic_increasing
    interleaved_bits = [
        (pdf.kind_bucket // 2**bit % 2 * 2 + pdf.size_bucket // 2**bit % 2) * 4**bit
        for bit in range(8)
    ]
    assert (pdf.z_value == sum(interleaved_bits)).all()
