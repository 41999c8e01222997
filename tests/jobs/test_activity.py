import json
from collections import Counter
from dataclasses import replace

import numpy as np

from tablework.jobs.activity.layers import ActivityMedallionPipeline
from tablework.jobs.activity.live_counts import activity_watermarked_counts
from tablework.jobs.activity.messages import OUTGOING_FIELDS, activity_message_publish
from tablework.jobs.activity.readings import reading_box_plot_estimate
from tablework.jobs.tables import READING_SCHEMA, SCHEMAS
from tablework.streaming.control import await_termination, running, wait_until_idle
from tests.comparing import as_tuples, assert_same_rows, run_sql
from tests.streaming.crashes import delete_last_checkpoint_commit
from tests.streaming.inbox import FileStreamSource

CLOSED_HOURS_SQL = """
WITH timed AS (
    SELECT file_no, gt, make_timestamp((creation_time // 1000) - (creation_time % 1000 < 0)::INT) AS created
    FROM activity_events WHERE feed = 'stream' AND creation_time IS NOT NULL
), seen AS (
    SELECT *, max(created) OVER (ORDER BY file_no) AS newest_so_far, max(created) OVER () AS newest FROM timed
)
SELECT date_trunc('hour', created) AS window_start, gt,
    count(*) FILTER (created > newest_so_far - INTERVAL 2 HOUR) AS n_on_time, count(*) AS n_rows
FROM seen WHERE window_start + INTERVAL 3 HOUR <= newest
GROUP BY ALL
"""


def test_closed_hours_count_at_least_the_rows_that_were_on_time(spark, any_dir):
    rows = as_tuples(activity_watermarked_counts(spark, any_dir))
    counts = {(hour, gt): n_events for hour, gt, n_events in rows}
    assert len(counts) == len(rows) > 0
    for hour, gt, n_on_time, n_rows in as_tuples(run_sql(CLOSED_HOURS_SQL, any_dir)):
        assert n_on_time <= counts.pop((hour, gt), 0) <= n_rows
    assert not counts


def test_published_bodies_parse_back_to_their_rows(spark, any_dir):
    def parse_message(reading_id: int, body: str) -> str:
        fields = json.loads(body)
        assert (
            "\n" not in body
            and None not in fields.values()
            and fields.get("id") == reading_id
        )
        fields |= {axis: float(fields[axis]) for axis in "xyz" if axis in fields}
        if "geolocation" in fields:
            fields["geolocation"] = {"city": None, "country": None} | fields[
                "geolocation"
            ]
        return repr(tuple(fields.get(name) for name in OUTGOING_FIELDS))

    expected = run_sql(
        f"SELECT {', '.join(OUTGOING_FIELDS.values())} FROM activity_events", any_dir
    )
    published = as_tuples(activity_message_publish(spark, any_dir))
    assert Counter(parse_message(*message) for message in published) == Counter(
        map(repr, as_tuples(expected))
    )


def test_approx_quartiles_are_within_rank_error_tolerance(spark, any_dir):
    values_by_activity = dict(
        as_tuples(
            run_sql(
                "SELECT gt, list(x) FROM activity_events WHERE isfinite(x) GROUP BY gt",
                any_dir,
            )
        )
    )
    for gt, n_values, minimum, *quartiles, maximum in reading_box_plot_estimate(
        spark, any_dir
    ).collect():
        sorted_values = np.sort(values_by_activity.pop(gt))
        assert (n_values, minimum, maximum) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        for probability, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (
                np.abs(
                    np.flatnonzero(sorted_values == estimate)
                    + 1
                    - probability * n_values
                ).min()
                <= n_values / 1000 + 1
            )
    assert not values_by_activity


def make_reading(hour: int) -> tuple:
    return (
        1,
        hour * 3_600_000,
        0,
        "phone",
        0,
        "model",
        "user",
        {"country": "Norway"},
        "walk",
    )


def test_running_pipeline_propagates_each_new_file_to_gold(spark, frame, run, tmp_path):
    live_source = FileStreamSource(spark, tmp_path / "live", READING_SCHEMA)
    pipeline = ActivityMedallionPipeline(
        live_source.stream(),
        frame(SCHEMAS["country_codes"]),
        replace(run, every="200 milliseconds"),
    )
    queries = pipeline.start_bronze(), pipeline.start_silver(), pipeline.start_gold()
    with running(*queries):
        for expected_count in (1, 2):
            live_source.deliver(make_reading(5))
            for query in queries:
                wait_until_idle(query)
            assert_same_rows(
                spark.table(f"{run.name}_gold").select("country_code3", "n_events"),
                [(None, expected_count)],
            )


def test_all_layers_recover_from_crash_and_process_only_new_rows(
    spark, frame, run, tmp_path
):
    live_source, history_source = (
        FileStreamSource(spark, tmp_path / name, READING_SCHEMA)
        for name in ("live", "history")
    )
    pipeline = ActivityMedallionPipeline(
        live_source.stream(),
        frame(SCHEMAS["country_codes"], [("Norway", "NO", "NOR")]),
        run,
    )
    live_source.deliver(make_reading(5), make_reading(5), make_reading(9))
    pipeline.catch_up()
    for layer in ("bronze", "silver", "gold"):
        delete_last_checkpoint_commit(run.branch(layer))
    pipeline.catch_up()

    history_source.deliver(make_reading(1), make_reading(5))
    pipeline.backfill(str(tmp_path / "history"))
    stages = pipeline.start_bronze, pipeline.start_silver, pipeline.start_gold
    assert [await_termination(start()) for start in stages] == [[0], [2], [2]]
    gold_df = spark.table(f"{run.name}_gold").select(
        "hour_of_day", "country_code3", "n_events"
    )
    assert_same_rows(gold_df, [(1, "NOR", 1), (5, "NOR", 3), (9, "NOR", 1)])
