from tablework.jobs.events.live_counts import event_minute_counts
from tablework.jobs.events.upkeep import event_file_ranges, event_zorder_layout
from tablework.jobs.tables import read_table
from tests.comparing import assert_matches_sql


def test_events_with_null_timestamp_appear_only_in_raw_output(spark, odd_dir):
    n_counted = event_minute_counts(spark, odd_dir).groupBy().sum("n_events").first()[0]
    raw_df = spark.table("live_events_raw")
    assert_matches_sql(
        raw_df.drop("ts"), "SELECT event_id, event_type FROM events", odd_dir
    )
    assert n_counted == raw_df.where("ts IS NOT NULL").count() < raw_df.count()
    assert not spark.streams.active


def test_zorder_preserves_rows_and_clusters_files_by_rank_bucket(spark, any_dir):
    zordered = event_zorder_layout(spark, any_dir).toArrow()
    assert_matches_sql(
        zordered.select([0, 1, 2]),
        "SELECT event_id, event_type, ts FROM events",
        any_dir,
    )
    events = zordered.to_pandas()
    for column, bucket_column in (("event_type", "type_bucket"), ("ts", "time_bucket")):
        ranks = events[column].rank(method="min", na_option="top") - 1
        assert (events[bucket_column] - 256 * ranks // len(events)).abs().max() <= 3
    assert events.sort_values(["file_no", "z_value"]).z_value.is_monotonic_increasing
    assert set(events.file_no) == set(range(events.file_no.nunique()))


def test_zorder_narrows_timestamp_range_per_file(spark, data_dir):
    file_stats = event_file_ranges(spark, data_dir).toPandas()
    assert set(file_stats.groupby("layout").n_rows.sum()) == {
        read_table(spark, data_dir, "events").count()
    }
    mean_ranges = (
        (file_stats.max_ts - file_stats.min_ts).groupby(file_stats.layout).mean()
    )
    assert mean_ranges["z_ordered"] < mean_ranges["loaded"]
