from threading import Barrier

from tablework.plans.parallel import run_concurrently
from tablework.plans.sizing import choose_partition_count


def test_jobs_run_concurrently_and_preserve_result_order(spark):
    start_barrier = Barrier(3, timeout=60)

    def count_rows(n: int) -> int:
        start_barrier.wait()
        return spark.range(n).count()

    assert run_concurrently(spark, count_rows, [3, 1, 2]) == [3, 1, 2]


def test_partition_count_scales_with_row_count(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [
        choose_partition_count(spark, n_rows) for n_rows in (0, cores * 50_000, 10**12)
    ] == [1, cores, 500_000]
