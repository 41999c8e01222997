"""These tests use few boosting iterations because Spark launches one job per tree level, regardless of table size."""

import math
from dataclasses import replace

import pytest

from tablework.jobs.flights import delay_models
from tablework.jobs.flights.best_run import TREE_GRID, flight_best_run_scoring
from tablework.jobs.tables import WEATHER_COLUMNS
from tests.comparing import assert_same_rows
from tests.ml.brute_force import weighted_precision_and_f1
from tests.ml.stages import count_max_tree_stage_tasks


def validation_flights(spark, data_dir):
    flights_df = delay_models.with_split(
        delay_models.flight_delay_training_set(spark, data_dir), "validation"
    )
    return flights_df.where("split_name = 'validation'")


def assert_beats_majority_baseline(scored_pdf) -> None:
    assert (
        weighted_precision_and_f1(scored_pdf.label, scored_pdf.prediction)[1]
        > weighted_precision_and_f1(scored_pdf.label, scored_pdf.label.mode()[0])[1]
    )


def test_reloaded_tree_predictions_match_fitted_model(spark, any_dir):
    scored_pdf = delay_models.flight_delay_tree_reload(spark, any_dir).toPandas()
    assert scored_pdf.prediction.equals(scored_pdf.reloaded_prediction)
    assert_beats_majority_baseline(scored_pdf[scored_pdf.split_name == "test"])


def test_a_stream_is_scored_like_a_batch(spark, any_dir):
    scored_table = delay_models.flight_delay_stream_scoring(spark, any_dir).toArrow()
    labelled_df = delay_models.flight_delay_training_set(spark, any_dir)
    assert_same_rows(
        scored_table.select(["flight_id", "label"]),
        labelled_df.select("flight_id", "label"),
    )
    assert scored_table["prediction"] == scored_table["batch_prediction"]
    assert_beats_majority_baseline(scored_table.to_pandas())


def test_scoring_uses_first_run_with_highest_precision(spark, data_dir):
    scored_pdf = flight_best_run_scoring(spark, data_dir).toPandas()
    first_row = scored_pdf.iloc[0]
    validation_pdf = scored_pdf[scored_pdf.split_name == "validation"]
    best_params = TREE_GRID[first_row.run_precisions.argmax()]
    assert (len(first_row.run_precisions), first_row.max_depth, first_row.max_bins) == (
        8,
        best_params.max_depth,
        best_params.max_bins,
    )
    assert first_row.best_precision == first_row.run_precisions.max()
    assert first_row.best_precision == pytest.approx(
        weighted_precision_and_f1(validation_pdf.label, validation_pdf.prediction)[0]
    )
    assert (
        len(scored_pdf)
        == delay_models.flight_delay_training_set(spark, data_dir).count()
    )
    assert_beats_majority_baseline(validation_pdf)


def test_grid_search_splits_cores_across_tree_models(spark, tmp_path):
    numeric_columns = delay_models.DELAY_FEATURES.numbers
    spark.range(50_000).selectExpr(
        "id AS flight_id",
        "0 AS cancelled",
        "0 AS diverted",
        "int(id % 2) AS arr_del15",
        *[
            f"string(id % 2) AS {name}"
            for name in delay_models.DELAY_FEATURES.categories
        ],
        *[
            f"{'double' if name in WEATHER_COLUMNS else 'int'}(id % 7) AS {name}"
            for name in numeric_columns
        ],
    ).write.parquet(f"{tmp_path}/flights.parquet")
    n_tasks = count_max_tree_stage_tasks(
        spark, lambda: flight_best_run_scoring(spark, str(tmp_path))
    )
    assert n_tasks <= max(
        2, math.ceil(spark.sparkContext.defaultParallelism / len(TREE_GRID))
    )
