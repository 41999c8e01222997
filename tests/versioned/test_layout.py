from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tablework.operators.compare import have_same_rows
from tablework.versioned import compact, zorder
from tablework.versioned.layout import compute_file_stats


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where 90% of rows share one country and a third share one `x` value."""
    return spark.range(0, 60_000, numPartitions=6).selectExpr(
        "if(id % 10 > 0, 'Norway', get(array('Peru', ''), int(id % 3))) AS country",
        "if(id % 3 = 0, 500, pmod(hash(id), 1000)) AS x",
        "pmod(xxhash64(id), 1000) AS y",
    )


@pytest.mark.parametrize("partition_by, n_partitions", [(None, 1), ("country", 4)])
def test_compact_merges_small_files_into_one_per_partition(
    table, rows, partition_by, n_partitions
):
    assert (
        table.overwrite(rows, partition_by, rebalance=False).n_files == 6 * n_partitions
    )
    compacted_version = compact(table)
    assert compacted_version.n_files == n_partitions
    assert have_same_rows(table.files(compact(table)), table.files(compacted_version))
    assert have_same_rows(table.read(), rows) and have_same_rows(table.read(0), rows)


def test_compact_sorts_large_partition_across_evenly_sized_files(table, rows, tmp_path):
    size_bytes = table.overwrite(rows, "country").size_bytes
    compact(table, ["x"], target_bytes=size_bytes // 8)
    paths = sorted(tmp_path.glob("*/_version=1/*/*=Norway/*.parquet"))
    values_per_file = [
        pq.read_table(path, partitioning=None)["x"].to_pylist() for path in paths
    ]
    assert all(
        previous <= current for previous, current in pairwise(sum(values_per_file, []))
    )
    assert max(map(len, values_per_file)) < 12_000
    assert have_same_rows(table.read(), rows)


def test_zorder_enables_data_skipping_on_either_column(table, rows):
    size_bytes = table.overwrite(rows).size_bytes
    zorder(table, ["x", "y"], target_bytes=size_bytes // 64)
    stats_before_df, stats_after_df = (
        compute_file_stats(table, ["x", "y"], version) for version in (0, 1)
    )
    for column in ("x", "y"):
        predicate = f"100 BETWEEN min_{column} AND max_{column}"
        assert stats_before_df.filter(predicate).count() == stats_before_df.count()
        assert stats_after_df.filter(predicate).count() < stats_after_df.count() / 3
    assert table.read().columns == rows.columns and have_same_rows(table.read(), rows)


@pytest.mark.parametrize("rewrite", [compact, zorder])
def test_sorting_accepts_empty_table_but_rejects_partition_and_unknown_columns(
    table, rows, rewrite
):
    table.create(rows.schema, "country")
    assert rewrite(table, ["x"]) and table.read().isEmpty()
    with pytest.raises(ValueError, match="divided by it"):
        rewrite(table, ["x", "country"])
    with pytest.raises(ValueError, match="unknown columns: z"):
        rewrite(table, ["z"])
