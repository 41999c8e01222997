"""Train decision trees for delay prediction in tracked runs, then score flights with the best run's model."""

from collections.abc import Sequence
from dataclasses import asdict
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.jobs.flights.delay_models import (
    DELAY_FEATURES,
    flight_delay_training_set,
    with_split,
)
from tablework.ml.quality import evaluate_classification
from tablework.ml.tracking import Run, RunStore
from tablework.ml.trees import SingleTree, TrainingSet, with_prediction
from tablework.plans.parallel import run_concurrently
from tablework.workspace import make_unique_path

TREE_GRID = tuple(
    SingleTree(depth, bins) for depth, bins in product((5, 10, 15, 20), (251, 300))
)

_RUN_TAGS = {"model": "delay_tree"}


def run_tree_trial(
    training_set: TrainingSet,
    validation_df: DataFrame,
    params: SingleTree,
    model_path: str,
) -> Run:
    """Fit and save a decision tree, and return a run with its hyperparameters and validation metrics."""
    model = training_set.fit(params)
    model.save(model_path)
    metrics = evaluate_classification(with_prediction(validation_df, model)).first()
    return Run(
        "delay_tree", {**_RUN_TAGS, **asdict(params)}, metrics.asDict(), model_path
    )


def score_with_best_tree(flights: DataFrame, run_store: RunStore) -> DataFrame:
    """Add the highest-precision tracked tree's `prediction`, `max_depth`, `max_bins` and `best_precision`."""
    best_run = run_store.search("weighted_precision", _RUN_TAGS).first()
    if best_run is None:
        raise LookupError(
            f"{run_store.path} has no delay tree that was judged on any flight"
        )
    param_cols = {
        name: F.lit(int(best_run["settings"][name]))
        for name in ("max_depth", "max_bins")
    }
    scored = with_prediction(
        flights, PipelineModel.load(run_store.model_path(best_run["run_id"]))
    )
    return scored.withColumns(
        {
            **param_cols,
            "best_precision": F.lit(best_run["metrics"]["weighted_precision"]),
        }
    )


def flight_best_run_scoring(
    spark: SparkSession, data_dir: str, grid: Sequence[SingleTree] = TREE_GRID
) -> DataFrame:
    """Score all flights with the best run of a grid search, and include every run's precision in logging order."""
    flights = with_split(flight_delay_training_set(spark, data_dir), "validation")
    runs_dir = make_unique_path(spark, "tree-runs")
    training_set = TrainingSet(
        flights.filter("split_name = 'train'"), DELAY_FEATURES, n_fits=len(grid)
    )

    def run_trial(params: SingleTree) -> Run:
        validation_df = flights.filter("split_name = 'validation'")
        return run_tree_trial(
            training_set,
            validation_df,
            params,
            RunStore(spark, runs_dir).new_model_path(),
        )

    for run in run_concurrently(spark, run_trial, grid, training_set.fits_at_a_time):
        RunStore(spark, runs_dir).add(run)

    run_store = RunStore(spark, runs_dir)
    timestamped_precision = F.struct(
        "recorded_at", F.col("metrics")["weighted_precision"].alias("precision")
    )
    precisions = run_store.runs().agg(
        F.sort_array(F.collect_list(timestamped_precision))["precision"]
    )
    output_cols = (
        "flight_id",
        "label",
        "split_name",
        "prediction",
        "max_depth",
        "max_bins",
        "best_precision",
    )
    return score_with_best_tree(flights, run_store).select(
        *output_cols, precisions.scalar().alias("run_precisions")
    )
