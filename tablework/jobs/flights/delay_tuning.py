"""Hyperparameter tuning for the boosted delay model."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.jobs.flights.delay_models import (
    DELAY_FEATURES,
    flight_delay_training_set,
    train_delay_model,
    with_split,
)
from tablework.ml.tracking import Run, RunStore
from tablework.ml.trees import Boosting, with_prediction
from tablework.ml.tuning import Trial, build_boosting_grid, validate_boosting
from tablework.sources.catalog import save_table, qualify_table_name
from tablework.sources.local import create_local_dataframe
from tablework.workspace import make_unique_path

F1_GRID = tuple(
    build_boosting_grid(
        iterations=100, learning_rates=(0.1, 0.3, 0.5), max_leaves=(100, 150, 200)
    )
)
PRECISION_GRID = tuple(
    build_boosting_grid(
        iterations=150, learning_rates=(0.1, 0.3, 0.5, 0.7), max_leaves=(100, 200)
    )
)


def run_grid_search(labelled: DataFrame, grid: Sequence[Boosting]) -> list[Trial]:
    """Fit and evaluate every hyperparameter combination on the same 80/20 train/validation split."""
    flights = with_split(labelled, "validation")
    train_df = flights.filter("split_name = 'train'")
    validation_df = flights.filter("split_name = 'validation'")
    return validate_boosting(train_df, validation_df, DELAY_FEATURES, grid)


def flight_delay_tuning(
    spark: SparkSession, data_dir: str, grid: Sequence[Boosting] = F1_GRID
) -> DataFrame:
    """Run a grid search and return each trial's weighted F1 on the validation split.

    The best model is refit on all flights and its predictions are saved as `tablework.delay_predictions`.
    """
    labelled = flight_delay_training_set(spark, data_dir)
    base_dir = make_unique_path(spark, "delay-tuning")
    trials = run_grid_search(labelled, grid)
    best = max(trials, key=lambda trial: trial.quality.weighted_f1 or 0)
    scored = with_prediction(
        labelled, train_delay_model(labelled, best.settings, f"{base_dir}/model")
    )
    table_name = qualify_table_name(spark, "delay_predictions")
    n_rows = save_table(
        scored.select("flight_id", "label", "prediction"),
        table_name,
        f"{base_dir}/predictions",
    ).count()
    report = create_local_dataframe(
        spark,
        [
            (
                trial.settings.learning_rate,
                trial.settings.max_leaves,
                n_rows,
                trial.quality.weighted_f1,
                trial is best,
            )
            for trial in trials
        ],
        "learning_rate double, max_leaves int, n_rows bigint, validation_f1 double, is_best boolean",
    )
    return report.withColumn(
        "learning_rate", F.col("learning_rate").cast("decimal(2,1)")
    )


def tune_for_precision(
    labelled: DataFrame, grid: Sequence[Boosting], run_store: RunStore
) -> Run:
    """Run a grid search and log each trial under a parent run that stores the best precision and model."""
    trials = run_grid_search(labelled, grid)
    best = max(trials, key=lambda trial: trial.quality.weighted_precision or 0)
    parent_run = Run(
        "delay_search",
        settings={"n_rows": labelled.count(), **asdict(best.settings)},
        metrics={"best_precision": best.quality.weighted_precision},
        model_path=run_store.new_model_path(),
    )
    best.model.save(parent_run.model_path)
    child_runs = [
        Run(
            "delay_trial",
            asdict(trial.settings),
            trial.quality.asDict(),
            parent_run_id=parent_run.run_id,
        )
        for trial in trials
    ]
    run_store.add(parent_run, *child_runs)
    return parent_run


def flight_delay_tracked_tuning(
    spark: SparkSession, data_dir: str, grid: Sequence[Boosting] = PRECISION_GRID
) -> DataFrame:
    """Tune the delay model for weighted precision and return the trials logged in the run store."""
    run_store = RunStore(spark, make_unique_path(spark, "delay-runs"))
    parent_run = tune_for_precision(
        flight_delay_training_set(spark, data_dir), grid, run_store
    )
    params = F.col("settings")
    metrics = F.col("metrics")
    parent_df = run_store.runs().filter(F.col("run_id") == parent_run.run_id)
    return (
        run_store.runs()
        .filter(F.col("parent_run_id") == parent_run.run_id)
        .select(
            params["learning_rate"].cast("decimal(2,1)").alias("learning_rate"),
            params["max_leaves"].cast("int").alias("max_leaves"),
            parent_df.select(params["n_rows"].cast("long")).scalar().alias("n_rows"),
            metrics["weighted_precision"].alias("weighted_precision"),
            parent_df.select(metrics["best_precision"])
            .scalar()
            .alias("best_precision"),
        )
    )
