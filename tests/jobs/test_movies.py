import numpy as np
import pandas as pd
import pytest

from tablework.jobs.movies import tastes
from tablework.jobs.movies.ratings import (
    export_sample,
    ratings_sample_export,
    ratings_split,
)
from tablework.jobs.movies.recommenders import (
    movie_recommender_evaluation,
    recommender_cross_validation,
)
from tablework.jobs.tables import read_table
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql
from tests.ml.brute_force import pairwise_silhouettes

FINITE_RATINGS_SQL = (
    "SELECT user_id, movie_id, rating FROM movie_ratings WHERE isfinite(rating)"
)


def load_saved_factors(spark, entity_type: str) -> pd.DataFrame:
    """Load the latent factors saved by the most recent job as a matrix indexed by ID."""
    factors = spark.table(f"tablework.{entity_type}_factors").toPandas()
    return pd.DataFrame(
        np.stack(factors.features), index=factors.id, dtype=float
    ).sort_index()


def assert_top_ten(
    recs: pd.DataFrame, query_factors: pd.DataFrame, candidate_factors: pd.DataFrame
) -> None:
    """Assert that `recs` (query ID, rank, candidate ID, score) matches the top ten from scoring all pairs."""
    recs = recs.set_axis(["owner", "place", "candidate", "score"], axis=1).sort_values(
        ["owner", "place"]
    )
    assert list(zip(recs.owner, recs.place)) == [
        (query_id, n + 1) for query_id in query_factors.index for n in range(10)
    ]
    assert not recs.duplicated(["owner", "candidate"]).any()
    pair_scores = (
        query_factors.loc[recs.owner].values
        * candidate_factors.loc[recs.candidate].values
    ).sum(axis=1)
    top_scores = -np.sort(-query_factors.values @ candidate_factors.values.T)[:, :10]
    assert np.allclose(recs.score, pair_scores) and np.allclose(
        recs.score, top_scores.ravel()
    )


def assert_evaluated_on_held_out_ratings(
    scored: pd.DataFrame, item_column: str
) -> None:
    train, test = (scored[scored.split_name == name] for name in ("train", "test"))
    assert scored.prediction.notna().equals(
        scored.user_id.isin(train.user_id)
        & scored[item_column].isin(train[item_column])
    )
    [test_rmse] = scored.test_rmse.unique()
    assert test_rmse == pytest.approx(
        ((test.rating - test.prediction) ** 2).mean() ** 0.5
    )
    assert test_rmse < ((test.rating - train.rating.mean()) ** 2).mean() ** 0.5


def test_split_preserves_all_ratings_in_expected_proportions(spark, any_dir):
    split_df = ratings_split(spark, any_dir)
    assert_matches_sql(split_df.drop("split_name"), "FROM movie_ratings", any_dir)
    split_names = split_df.toPandas().split_name
    expected_fractions = pytest.approx(
        {"train": 0.6, "validation": 0.2, "test": 0.2}, abs=2 / len(split_names) ** 0.5
    )
    assert split_names.value_counts(normalize=True).to_dict() == expected_fractions


@pytest.mark.parametrize("seed", [1, 2])
def test_sample_size_is_unaffected_by_heavily_duplicated_row(spark, tmp_path, seed):
    skewed_df = spark.range(300_000).selectExpr("if(id % 3 = 0, 0, id) AS id")
    n_exported = (
        export_sample(skewed_df, str(tmp_path), chance=0.005, seed=seed)
        .where("exported")
        .count()
    )
    assert n_exported == pytest.approx(1500, abs=5 * 1500**0.5 + 2)


def test_sampling_flags_rows_without_dropping_any(spark, any_dir):
    flagged_df = ratings_sample_export(spark, any_dir)
    assert_matches_sql(flagged_df.drop("exported"), "FROM movie_ratings", any_dir)
    assert flagged_df.where("exported").count() < 10


def test_export_overwrites_previous_sample(spark, any_dir, tmp_path):
    ratings_df = read_table(spark, any_dir, "movie_ratings")
    export_sample(ratings_df, str(tmp_path), chance=1, seed=1)
    sample_df = (
        export_sample(ratings_df, str(tmp_path), chance=0.05, seed=1)
        .where("exported")
        .drop("exported")
    )
    assert_same_rows(spark.read.json(str(tmp_path), ratings_df.schema), sample_df)


def test_recommender_beats_mean_baseline_on_held_out_ratings(spark, data_dir):
    scored = movie_recommender_evaluation(spark, data_dir).toArrow()
    assert_matches_sql(scored.select([0, 1, 2]), FINITE_RATINGS_SQL, data_dir)
    assert_evaluated_on_held_out_ratings(scored.to_pandas(), "movie_id")


def test_cross_validation_selects_lowest_mean_rmse(spark, data_dir):
    folds = recommender_cross_validation(spark, data_dir).toPandas()
    ratings = run_sql(FINITE_RATINGS_SQL, data_dir)
    folds_by_params = folds.groupby(["factor_rank", "regularisation"])
    assert list(folds_by_params.fold_rows.sum()) == [len(ratings)] * 4
    assert np.allclose(folds.mean_rmse, folds_by_params.rmse.transform("mean"))
    assert list(folds.mean_rmse[folds.is_best]) == [folds.mean_rmse.min()] * 3
    assert folds.mean_rmse.min() < np.std(ratings["rating"])


def test_factors_reconstruct_ratings_better_than_mean_baseline(spark, any_dir):
    factors = (
        tastes.movie_factor_tables(spark, any_dir)
        .toPandas()
        .set_index(["kind", "entity_id"])
        .features
    )
    ratings = run_sql(FINITE_RATINGS_SQL, any_dir).to_pandas()
    assert len(factors) == ratings.user_id.nunique() + ratings.movie_id.nunique()
    user_factors, movie_factors = (
        np.stack(factors[entity_type][ratings[f"{entity_type}_id"]])
        for entity_type in ("user", "movie")
    )
    assert user_factors.shape[1] == 10
    assert (
        ((user_factors * movie_factors).sum(axis=1) - ratings.rating.values) ** 2
    ).mean() < ratings.rating.var()


@pytest.mark.parametrize(
    "query, owner, candidate",
    [
        (tastes.user_top_movies, "user", "movie"),
        (tastes.movie_top_users, "movie", "user"),
    ],
)
def test_top_recommendations_match_brute_force(spark, any_dir, query, owner, candidate):
    assert_top_ten(
        query(spark, any_dir).toPandas(),
        load_saved_factors(spark, owner),
        load_saved_factors(spark, candidate),
    )


def test_subset_recommendations_consider_all_candidates(spark, any_dir):
    recs = tastes.chosen_recommendations(spark, any_dir).toPandas().set_index("kind")
    user_factors = load_saved_factors(spark, "user")
    movie_factors = load_saved_factors(spark, "movie")
    assert_top_ten(recs.loc["user"], user_factors.head(3), movie_factors)
    assert_top_ten(recs.loc["movie"], movie_factors.head(3), user_factors)


def test_each_user_is_assigned_to_nearest_of_six_centroids(spark, any_dir):
    users = tastes.user_taste_clusters(spark, any_dir).toPandas()
    assert sorted(users.user_id) == list(load_saved_factors(spark, "user").index)
    features = np.stack(users.features)
    centroids = np.stack(users.groupby("cluster_id").centre.first())
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 6 and list(squared_distances.argmin(axis=1)) == list(
        users.cluster_id
    )
    assert squared_distances.min(axis=1).mean() < features.var(axis=0).sum()


def test_each_cluster_count_is_evaluated_on_all_users(spark, data_dir):
    results = tastes.cluster_count_search(spark, data_dir, counts=(2, 3, 10)).toPandas()
    for n_clusters, users in results.groupby("n_clusters"):
        labels, points = users.cluster_id.values, np.stack(users.features).astype(float)
        assert (
            sorted(users.user_id) == list(load_saved_factors(spark, "user").index)
            and labels.max() < n_clusters
        )
        cost = sum(
            (labels == label).sum() * points[labels == label].var(axis=0).sum()
            for label in set(labels)
        )
        silhouette = sum(
            size * mean for _, size, mean in pairwise_silhouettes(labels, points)
        ) / len(users)
        assert np.allclose(users.within_cost, cost) and np.allclose(
            users.silhouette, silhouette
        )
    assert results.is_best.equals(results.silhouette == results.silhouette.max())
    assert results.groupby("n_clusters").within_cost.first().is_monotonic_decreasing


def test_movies_are_counted_by_cluster_and_year(spark, any_dir):
    movies = tastes.movie_clusters_by_year(spark, any_dir).toPandas()
    assert sorted(movies.movie_id) == list(load_saved_factors(spark, "movie").index)
    assert set(movies.cluster_id) == set(range(6))
    groups = movies.groupby(["cluster_id", "movie_year"], dropna=False)
    assert list(movies.cluster_year_movies) == list(groups.movie_id.transform("size"))
