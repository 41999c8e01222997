"""Top-k recommendations and clustering based on user and movie latent factors."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.jobs.movies.recommenders import (
    MOVIE_FACTOR_SETTINGS,
    select_valid_ratings,
)
from tablework.jobs.movies.reports import movie_year
from tablework.jobs.tables import read_table
from tablework.ml.clusters import evaluate_clustering, with_clusters
from tablework.ml.factors import FactorModel, fit_factors
from tablework.ml.matching import with_top_k_matches, with_top_k_matches_by_scan
from tablework.operators.joins import lookup_join, with_group_aggregates
from tablework.plans.parallel import run_concurrently
from tablework.sources.catalog import save_table, qualify_table_name
from tablework.workspace import materialize, make_unique_path

TOP_K = 10


def _save_working_table(df: DataFrame, table_name: str) -> DataFrame:
    spark = df.sparkSession
    return save_table(
        df, qualify_table_name(spark, table_name), make_unique_path(spark, table_name)
    )


def fit_and_save_factors(spark: SparkSession, data_dir: str) -> FactorModel:
    """Fit latent factors on all finite ratings and overwrite `tablework.user_factors` and `tablework.movie_factors`."""
    model = fit_factors(
        select_valid_ratings(read_table(spark, data_dir, "movie_ratings")),
        MOVIE_FACTOR_SETTINGS,
    )
    tables = {"user_factors": model.users, "movie_factors": model.items}
    return FactorModel(
        *run_concurrently(
            spark, lambda name: _save_working_table(tables[name], name), tables
        ),
        model.rank,
    )


def movie_factor_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latent factor vector of every user and movie, read back from the saved tables."""
    model = fit_and_save_factors(spark, data_dir)
    return _union_with_kind(model.users, model.items).withColumnRenamed(
        "id", "entity_id"
    )


def recommend_top_k(
    query_df: DataFrame, candidates_df: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return each `id` in `query_df` with its top `k` candidates as `matches`. Both inputs are factor tables."""
    return with_top_k_matches(query_df, candidates_df, k).drop("features")


def explode_recommendations(
    recommendations_df: DataFrame, query_id_col: str, match_id_col: str
) -> DataFrame:
    """Explode `matches` into one row per recommendation: query ID, 1-based rank (`place`), match ID and `score`."""
    exploded_df = recommendations_df.select(
        "id", F.posexplode("matches").alias("index", "entry")
    )
    return exploded_df.select(
        F.col("id").alias(query_id_col),
        (F.col("index") + 1).alias("place"),
        F.col("entry.id").alias(match_id_col),
        "entry.score",
    )


def user_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring movies per user and save them to `tablework.user_top_movies`."""
    model = fit_and_save_factors(spark, data_dir)
    return explode_recommendations(
        _save_working_table(
            recommend_top_k(model.users, model.items), "user_top_movies"
        ),
        "user_id",
        "movie_id",
    )


def movie_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring users per movie and save them to `tablework.movie_top_users`."""
    model = fit_and_save_factors(spark, data_dir)
    return explode_recommendations(
        _save_working_table(
            recommend_top_k(model.items, model.users), "movie_top_users"
        ),
        "movie_id",
        "user_id",
    )


def recommend_for(
    model: FactorModel, user_ids_df: DataFrame, movie_ids_df: DataFrame
) -> DataFrame:
    """Return top-k recommendations for a subset of users and movies, scanning each set of candidates once.

    Both DataFrames must have an `id` column.
    """

    def recommend_for_subset(
        factors_df: DataFrame, ids_df: DataFrame, candidates_df: DataFrame
    ) -> DataFrame:
        matches_df = with_top_k_matches_by_scan(
            lookup_join(factors_df, ids_df, ["id"], "left_semi"), candidates_df, TOP_K
        )
        return explode_recommendations(matches_df, "chosen_id", "recommended_id")

    return _union_with_kind(
        recommend_for_subset(model.users, user_ids_df, model.items),
        recommend_for_subset(model.items, movie_ids_df, model.users),
    )


def chosen_recommendations(
    spark: SparkSession, data_dir: str, subset_size: int = 3
) -> DataFrame:
    """Return top-k recommendations for the users and movies with the lowest IDs, ranked across all candidates."""
    model = fit_and_save_factors(spark, data_dir)
    user_ids_df, movie_ids_df = (
        df.select("id").orderBy("id").limit(subset_size)
        for df in (model.users, model.items)
    )
    return recommend_for(model, user_ids_df, movie_ids_df)


def user_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user's factor vector to the nearest of six cluster centroids."""
    return with_clusters(fit_and_save_factors(spark, data_dir).users).withColumnRenamed(
        "id", "user_id"
    )


def cluster_count_search(
    spark: SparkSession, data_dir: str, counts: Sequence[int] = range(2, 11)
) -> DataFrame:
    """Return user cluster assignments for each cluster count, with the cost and silhouette score over all users.

    The count with the highest silhouette score is flagged as best. Ties go to the lowest count.
    """
    user_factors_df = fit_and_save_factors(spark, data_dir).users

    def fit_and_evaluate(
        n_clusters: int,
    ) -> tuple[DataFrame, float | None, float | None]:
        clustered_df = with_clusters(user_factors_df, n_clusters).selectExpr(
            "id AS user_id", "features", "cluster_id"
        )
        return clustered_df, *evaluate_clustering(
            clustered_df, "cluster_id", "features"
        )

    results = dict(
        zip(counts, run_concurrently(spark, fit_and_evaluate, counts, len(counts)))
    )
    silhouettes = {
        n: silhouette
        for n, (_, _, silhouette) in sorted(results.items())
        if silhouette is not None
    }
    best_n_clusters = max(silhouettes, key=silhouettes.get, default=min(counts))
    report_dfs = [
        clustered_df.select(
            F.lit(n_clusters).alias("n_clusters"),
            "*",
            F.lit(cost).cast("double").alias("within_cost"),
            F.lit(silhouette).cast("double").alias("silhouette"),
            F.lit(n_clusters == best_n_clusters).alias("is_best"),
        )
        for n_clusters, (clustered_df, cost, silhouette) in results.items()
    ]
    return reduce(DataFrame.union, report_dfs)


def movie_clusters_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie's factor vector, cluster and release year, with the movie count per cluster and year."""
    clustered_df = with_clusters(
        fit_and_save_factors(spark, data_dir).items
    ).withColumnRenamed("id", "movie_id")
    years_df = read_table(spark, data_dir, "movies").select("movie_id", movie_year())
    with_year_df = clustered_df.join(years_df, "movie_id", "left").select(
        "movie_id", "movie_year", "features", "cluster_id"
    )
    n_movies = F.count("*").alias("cluster_year_movies")
    materialized_df = materialize(with_year_df, "movie-clusters")
    return with_group_aggregates(
        materialized_df, ["cluster_id", "movie_year"], n_movies, nulls_match=True
    )


def _union_with_kind(users_df: DataFrame, movies_df: DataFrame) -> DataFrame:
    return users_df.select(F.lit("user").alias("kind"), "*").union(
        movies_df.select(F.lit("movie"), "*")
    )
