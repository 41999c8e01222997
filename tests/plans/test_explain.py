from tablework.plans.explain import summarize_plan, time_execution
from tablework.sources.parquet import export


def test_plan_summary_reports_scans_filters_and_exchanges(spark, tmp_path):
    df = export(
        spark.range(10).selectExpr("id", "id % 2 AS kind", "'x' AS unused"),
        str(tmp_path),
    )
    summary = summarize_plan(df.filter("id > 3").groupBy("kind").count())
    assert summary.read_schemas == ["struct<id:bigint,kind:bigint>"]
    assert "GreaterThan(id,3)" in summary.pushed_filters[0]
    assert (summary.shuffles, summary.broadcasts, summary.has_cross_join) == (
        1,
        0,
        False,
    )


def test_timing_reports_row_count_and_duration(spark):
    timing = time_execution(spark.range(1000).filter("id % 4 = 0"))
    assert timing.n_rows == 250
    assert timing.seconds > 0
