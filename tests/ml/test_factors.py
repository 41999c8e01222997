import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablework.ml.factors import (
    FactorModel,
    FactorSettings,
    fit_factors,
    fit_factors_jointly,
)
from tablework.ml.quality import rmse
from tablework.ml.tuning import cross_validate_factors
from tablework.plans.explain import summarize_plan, get_plan_text
from tablework.session import session_settings
from tests.comparing import assert_same_rows
from tests.odd_tables import LONG_MAX

SCHEMA = "user_id bigint, item_id bigint, rating double"
SETTINGS = FactorSettings(rank=2, iterations=10, regularisation=0.01)

# All user IDs share the same lower 32 bits.
USERS = [LONG_MAX - (n << 32) for n in range(40)]
ITEMS = list(range(-10, 10))


@pytest.fixture
def ratings(frame):
    """Noise-free ratings from two latent factors, skewed so the first user has a third of the rows."""
    rng = np.random.default_rng(1)
    rating_matrix = rng.uniform(0.5, 1.5, (len(USERS), 2)) @ rng.uniform(
        0.5, 1.5, (2, len(ITEMS))
    )
    rows = [
        (user, item, rating_matrix[u, i])
        for u, user in enumerate(USERS)
        for i, item in enumerate(ITEMS)
    ]
    return frame(SCHEMA, rows + rows[: len(ITEMS)] * 19)


@pytest.mark.parametrize("pairs_per_task", [1, 1_000_000])
def test_fits_one_factor_per_64_bit_id_with_low_rmse(ratings, tmp_path, pairs_per_task):
    model = fit_factors(ratings, replace(SETTINGS, pairs_per_task=pairs_per_task)).save(
        f"{tmp_path}/model"
    )
    assert_same_rows(
        model.users.select("id", F.size("features")), [(user, 2) for user in USERS]
    )
    assert_same_rows(
        model.items.select("id", F.size("features")), [(item, 2) for item in ITEMS]
    )
    error, stddev = (
        model.predict(ratings)
        .agg(rmse(F.col("rating"), F.col("prediction")), F.stddev("rating"))
        .first()
    )
    assert error < stddev / 3


@pytest.mark.usefixtures("either_scale")
def test_prediction_is_null_for_unseen_user_or_item(frame):
    users, items = (
        frame("id bigint, features array<float>", [(1, features)])
        for features in ([1, 2], [3, 0.5])
    )
    predictions_df = FactorModel(users, items, rank=2).predict(
        frame("user_id long, item_id long", [(1, 1), (1, 9), (9, 1)])
    )
    assert_same_rows(predictions_df, [(1, 1, 4.0), (1, 9, None), (9, 1, None)])


@pytest.mark.usefixtures("either_scale")
def test_skewed_id_is_split_and_solved_exactly(frame):
    rng = np.random.default_rng(2)
    users = rng.integers(1, 60, 3000)
    items = rng.integers(1, 900, 3000)
    scores = rng.uniform(1, 5, 3000)
    users[::3] = 0
    df = frame(SCHEMA, zip(users.tolist(), items.tolist(), scores))
    settings = FactorSettings(3, 2, 0.1)
    split_model = fit_factors(df, replace(settings, pairs_per_task=10))
    unsplit_model = fit_factors(df, settings)
    assert (
        summarize_plan(split_model.users).shuffles
        > summarize_plan(unsplit_model.users).shuffles
    )
    item_factors = dict(split_model.items.collect())
    unsplit_user_factors = dict(unsplit_model.users.collect())
    for user, features in split_model.users.collect():
        rated_factors = np.array([item_factors[item] for item in items[users == user]])
        lhs = rated_factors.T @ rated_factors + 0.1 * len(rated_factors) * np.eye(3)
        assert features == pytest.approx(
            np.linalg.solve(lhs, rated_factors.T @ scores[users == user]), abs=1e-6
        )
        assert features == pytest.approx(unsplit_user_factors[user], abs=1e-5)


def test_partial_sums_accumulate_across_arrow_batches(spark, ratings):
    expected = dict(
        fit_factors(ratings, replace(SETTINGS, iterations=1)).users.collect()
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 8}):
        actual = dict(
            fit_factors(ratings, replace(SETTINGS, iterations=1)).users.collect()
        )
    assert actual == {
        user: pytest.approx(features, abs=1e-5) for user, features in expected.items()
    }


@pytest.mark.usefixtures("cluster_like")
def test_factors_are_not_shuffled_per_rating(ratings):
    plan = get_plan_text(fit_factors(ratings, replace(SETTINGS, iterations=1)).users)
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\nInput (.*)", plan, re.MULTILINE)
    assert shuffle_inputs and not any(
        "total#" in columns and "features#" in columns for columns in shuffle_inputs
    )


def test_routing_only_required_factors_to_blocks_gives_same_fit(spark):
    ratings_df = spark.range(1200).selectExpr(
        "if(id % 3 = 0, 0, pmod(hash(id), 400)) AS user_id",
        "pmod(hash(id, 1), 400) AS item_id",
        "1d + id % 5 AS rating",
    )
    settings = FactorSettings(2, 2, 0.1)
    baseline_df = fit_factors(ratings_df, settings).users
    routed_df = fit_factors(
        ratings_df, replace(settings, pairs_per_task=10, factor_bytes_per_task=4000)
    ).users
    assert "Join" in get_plan_text(routed_df) and "Join" not in get_plan_text(
        baseline_df
    )
    assert dict(routed_df.collect()) == {
        user: pytest.approx(features, abs=1e-5)
        for user, features in baseline_df.collect()
    }


def test_joint_fit_predictions_match_separate_fits(ratings):
    grid = {
        "short": FactorSettings(1, 2, 0.5),
        "long": FactorSettings(3, 2, 0.01, seed=7),
    }
    ranks = {name: settings.rank for name, settings in grid.items()}
    joint_predictions_df = fit_factors_jointly(ratings, list(grid.values())).predict(
        ratings, ranks
    )
    for name, settings in grid.items():
        pdf = fit_factors(ratings, settings).predict(joint_predictions_df).toPandas()
        assert len(pdf) == ratings.count() and np.allclose(
            pdf[name], pdf.prediction, rtol=0, atol=1e-6
        )
    with pytest.raises(ValueError, match="same number of iterations"):
        fit_factors_jointly(ratings, [SETTINGS, *grid.values()])


def test_empty_ratings_produce_no_factors(frame):
    assert fit_factors(frame(SCHEMA)).users.isEmpty()


def test_cross_validation_evaluates_all_settings_on_same_folds(ratings):
    errors = cross_validate_factors(
        ratings, [SETTINGS, replace(SETTINGS, regularisation=5)], n_folds=2
    )
    baseline, underfit = errors[:2], errors[2:]
    assert [(error.fold, error.n_rows) for error in baseline] == [
        (error.fold, error.n_rows) for error in underfit
    ]
    assert sum(error.n_rows for error in baseline) == ratings.count()
    assert max(error.rmse for error in baseline) < min(error.rmse for error in underfit)
