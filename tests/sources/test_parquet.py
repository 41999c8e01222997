import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablework.sources.parquet import (
    export,
    export_round_robin,
    export_sorted,
    list_files,
    with_position,
)
from tests.comparing import assert_same_rows


def read_first_column_per_file(directory) -> list[list]:
    return [
        pq.read_table(path).column(0).to_pylist()
        for path in sorted(directory.glob("*.parquet"))
    ]


def test_export_overwrites_previous_output(spark, tmp_path):
    export(spark.range(5), str(tmp_path))
    assert_same_rows(export(spark.range(7, 8), str(tmp_path), "zstd"), [(7,)])
    files_df = list_files(spark, str(tmp_path)).select(
        F.substring_index("path", "/", -1), "size_bytes"
    )
    assert_same_rows(
        files_df,
        [(path.name, path.stat().st_size) for path in tmp_path.glob("*.zstd.parquet")],
    )


@pytest.mark.parametrize("n_rows", [0, 3, 8000])
def test_round_robin_export_balances_identical_rows_across_requested_files(
    spark, tmp_path, n_rows
):
    assert (
        export_round_robin(
            spark.range(n_rows).select(F.lit(1)), str(tmp_path), 8
        ).count()
        == n_rows
    )
    assert [
        len(values) for values in read_first_column_per_file(tmp_path)
    ] == pytest.approx([n_rows / 8] * 8, abs=20)


@pytest.mark.usefixtures("cluster_like")
def test_sorted_export_is_globally_ordered_and_splits_skewed_keys(spark, tmp_path):
    expected = sorted((500 if n % 10 else n for n in range(3000)), reverse=True)
    df = spark.range(3000).selectExpr("if(id % 10 > 0, 500, id) AS n", "id")
    exported_df = export_sorted(df, str(tmp_path), [F.desc("n")], F.col("id"))
    values_per_file = read_first_column_per_file(tmp_path)
    assert sum(values_per_file, []) == expected
    assert max(map(len, values_per_file)) < 1500
    assert_same_rows(
        with_position(exported_df, "position").drop("id"), enumerate(expected, start=1)
    )
