from uuid import UUID

from tablework.jobs.warehouse.customers import customer_key_refresh
from tablework.jobs.warehouse.run_log import read_run_log, record_run
from tests.comparing import as_tuples, assert_matches_sql, assert_same_rows


def test_each_customer_gets_unique_persisted_uuid(spark, any_dir):
    staged_df = customer_key_refresh(spark, any_dir)
    assert_matches_sql(staged_df.drop("alternate_key"), "FROM customer", any_dir)
    rows = staged_df.collect()
    assert len(
        {
            row.alternate_key
            for row in rows
            if str(UUID(row.alternate_key)) == row.alternate_key
        }
    ) == len(rows)
    assert_same_rows(spark.table("tablework.customer_staging"), rows)


def test_run_log_is_append_only(spark, tmp_path):
    log = record_run(spark, f"{tmp_path}/log")
    [first_run] = as_tuples(read_run_log(spark, log))
    for caller in ("nightly", "nightly", " Ünï'; "):
        record_run(spark, log, caller)
    runs_df = read_run_log(spark, log).filter("run_time IS NOT NULL")
    assert first_run in as_tuples(runs_df)
    assert_same_rows(
        runs_df.select("ran_by"),
        [("notebook",), ("nightly",), ("nightly",), (" Ünï'; ",)],
    )
