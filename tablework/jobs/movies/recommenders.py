"""Train and evaluate recommender models."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.numbers import is_finite
from tablework.jobs.movies.ratings import SPLIT_SEED, THREE_WAY_SPLIT
from tablework.jobs.tables import read_table
from tablework.ml.factors import FactorSettings, fit_factors
from tablework.ml.quality import rmse
from tablework.ml.tracking import Run, RunStore
from tablework.ml.tuning import cross_validate_factors
from tablework.operators.sampling import with_random_split
from tablework.sources.local import create_local_dataframe
from tablework.workspace import materialize, make_unique_path

MOVIE_FACTOR_SETTINGS = FactorSettings(rank=10, iterations=5, regularisation=0.01)
PRODUCT_FACTOR_SETTINGS = FactorSettings(
    rank=2, iterations=5, regularisation=0.1, seed=SPLIT_SEED
)
FACTOR_GRID = tuple(
    FactorSettings(rank, 5, regularisation)
    for rank in (2, 10)
    for regularisation in (0.01, 0.1)
)


def select_valid_ratings(ratings_df: DataFrame) -> DataFrame:
    """Filter to finite movie ratings and select `user_id`, `item_id` and `rating`."""
    valid_df = ratings_df.filter(is_finite(F.col("rating")))
    return valid_df.select("user_id", F.col("movie_id").alias("item_id"), "rating")


def train_and_evaluate(
    ratings_df: DataFrame,
    split_weights: Mapping[str, float],
    settings: FactorSettings,
    model_path: str,
) -> tuple[DataFrame, float | None]:
    """Fit a factor model on the 'train' split and save it. Return all ratings with predictions, and the test RMSE.

    Ratings whose user or item was not seen in training (cold start) have no prediction and are excluded from the RMSE.
    """
    split_df = materialize(
        with_random_split(ratings_df, "split_name", split_weights, settings.seed),
        "split-ratings",
    )
    scored_df = (
        fit_factors(split_df.filter("split_name = 'train'"), settings)
        .save(model_path)
        .predict(split_df)
    )
    [test_rmse] = (
        scored_df.filter("split_name = 'test'")
        .agg(rmse(F.col("rating"), F.col("prediction")))
        .first()
    )
    return scored_df.withColumn("test_rmse", F.lit(test_rmse).cast("double")), test_rmse


def movie_recommender_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a recommender on an 80/20 train/test split. Return all finite ratings with predictions and test RMSE."""
    ratings_df = select_valid_ratings(read_table(spark, data_dir, "movie_ratings"))
    scored_df, _ = train_and_evaluate(
        ratings_df,
        {"train": 0.8, "test": 0.2},
        MOVIE_FACTOR_SETTINGS,
        make_unique_path(spark, "recommender"),
    )
    return scored_df.withColumnRenamed("item_id", "movie_id")


def train_product_recommender(
    stored_df: DataFrame,
    manual_df: DataFrame,
    run_store: RunStore,
    settings: FactorSettings = PRODUCT_FACTOR_SETTINGS,
) -> DataFrame:
    """Train a recommender on stored and manually entered ratings, and log the run with its test RMSE and model path.

    Both inputs have `product_id`, `user_id` and `rating`. Returns every finite rating with its prediction.
    """
    ratings_df = stored_df.unionByName(manual_df).filter(is_finite(F.col("rating")))
    ratings_df = ratings_df.select(
        F.col("product_id").alias("item_id"), "user_id", "rating"
    )
    model_path = run_store.new_model_path()
    scored_df, test_rmse = train_and_evaluate(
        ratings_df, THREE_WAY_SPLIT, settings, model_path
    )
    run_store.add(
        Run(
            "product_recommender",
            asdict(settings),
            {"test_rmse": test_rmse},
            model_path,
        )
    )
    return scored_df.withColumnRenamed("item_id", "product_id")


def recommender_cross_validation(
    spark: SparkSession,
    data_dir: str,
    param_grid: Sequence[FactorSettings] = FACTOR_GRID,
) -> DataFrame:
    """Run three-fold cross-validation over a grid of rank and regularisation settings.

    Returns the RMSE per setting and fold, and flags the setting with the lowest mean RMSE.
    """
    fold_results = cross_validate_factors(
        select_valid_ratings(read_table(spark, data_dir, "movie_ratings")), param_grid
    )
    rmses_by_settings = defaultdict(list)
    for result in fold_results:
        if result.rmse is not None:
            rmses_by_settings[result.settings].append(result.rmse)
    mean_rmses = {
        settings: fmean(values) for settings, values in rmses_by_settings.items()
    }
    best_settings = min(mean_rmses, key=mean_rmses.get, default=param_grid[0])
    report_df = create_local_dataframe(
        spark,
        [
            (
                settings.rank,
                settings.regularisation,
                fold,
                n_rows,
                fold_rmse,
                mean_rmses.get(settings),
                settings == best_settings,
            )
            for settings, fold, n_rows, fold_rmse in fold_results
        ],
        "factor_rank int, regularisation double, fold int, fold_rows bigint, rmse double, mean_rmse double, "
        "is_best boolean",
    )
    return report_df.withColumn(
        "regularisation", F.col("regularisation").cast("decimal(3,2)")
    )
