"""Hyperparameter tuning with holdout validation and cross-validation."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, product
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tablework.ml.factors import FactorSettings, fit_factors_jointly
from tablework.ml.quality import evaluate_classification, rmse
from tablework.ml.trees import (
    SAMPLE_ROWS,
    Boosting,
    Features,
    TrainingSet,
    with_prediction,
)
from tablework.operators.sampling import with_random_split
from tablework.plans.parallel import run_concurrently
from tablework.workspace import materialize, make_unique_path

_MAX_CONCURRENT_FOLDS = 4


@dataclass(frozen=True)
class Trial:
    """A hyperparameter configuration, its fitted model, and its validation metrics from `evaluate_classification`."""

    settings: Boosting
    model: PipelineModel
    quality: Row


class FoldError(NamedTuple):
    """The error on one fold of an ALS model trained on the other folds. `rmse` is None if no row could be predicted."""

    settings: FactorSettings
    fold: int
    n_rows: int
    rmse: float | None


def build_boosting_grid(
    iterations: int, learning_rates: Sequence[float], max_leaves: Sequence[int]
) -> list[Boosting]:
    """Build a parameter grid with every combination of learning rate and maximum leaf count."""
    return [
        Boosting(iterations, rate, leaves)
        for rate, leaves in product(learning_rates, max_leaves)
    ]


def validate_boosting(
    train_df: DataFrame,
    validation_df: DataFrame,
    features: Features,
    grid: Sequence[Boosting],
    sample_rows: int = SAMPLE_ROWS,
) -> list[Trial]:
    """Fit each configuration on up to about `sample_rows` rows of `train_df` and evaluate on all of `validation_df`."""
    training_set = TrainingSet(train_df, features, sample_rows, n_fits=len(grid))

    def run_trial(settings: Boosting) -> Trial:
        model = training_set.fit(settings)
        return Trial(
            settings,
            model,
            evaluate_classification(with_prediction(validation_df, model)).first(),
        )

    return run_concurrently(
        train_df.sparkSession, run_trial, grid, training_set.fits_at_a_time
    )


def cross_validate_factors(
    ratings: DataFrame, grid: Sequence[FactorSettings], n_folds: int = 3, seed: int = 1
) -> list[FoldError]:
    """Return the RMSE of each configuration on each fold. All configurations use the same folds, numbered from 1.

    Configurations with the same iteration count are fitted and evaluated in shared passes over a fold's ratings.
    """
    spark = ratings.sparkSession
    folds = range(1, n_folds + 1)
    folds_df = materialize(
        with_random_split(ratings, "fold", dict.fromkeys(folds, 1), seed), "folds"
    )
    tasks = list(product({settings.iterations for settings in grid}, folds))
    concurrent_fits = min(max(len(tasks), 1), _MAX_CONCURRENT_FOLDS)

    def evaluate_fold(task: tuple[int, int]) -> list[FoldError]:
        iterations, fold = task
        subgrid = [settings for settings in grid if settings.iterations == iterations]
        model = fit_factors_jointly(
            folds_df.filter(F.col("fold") != fold), subgrid, concurrent_fits
        )
        ranks = {f"prediction_{i}": settings.rank for i, settings in enumerate(subgrid)}
        scored_df = model.save(make_unique_path(spark, "fold-model")).predict(
            folds_df.filter(F.col("fold") == fold), ranks
        )
        n_rows, *errors = scored_df.agg(
            F.count("*"), *[rmse(F.col("rating"), F.col(name)) for name in ranks]
        ).first()
        return [
            FoldError(settings, fold, n_rows, error)
            for settings, error in zip(subgrid, errors)
        ]

    errors_by_trial = {
        (error.settings, error.fold): error
        for error in chain(
            *run_concurrently(spark, evaluate_fold, tasks, concurrent_fits)
        )
    }
    return [errors_by_trial[trial] for trial in product(grid, folds)]
