"""Reports on movies and their ratings.

Ratings are pre-aggregated per movie before joining the movies table, so popular movies do not skew the join.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.numbers import finite, round_down
from tablework.functions.text import pieces, title_year
from tablework.jobs.tables import read_table
from tablework.operators.ordering import top_rows_per_group

# A movie needs more than this many ratings for its average to be meaningful.
RATING_COUNT_THRESHOLD = 30


def explode_genres() -> Column:
    """Explode the pipe-delimited `genres` column into one row per `genre`."""
    return F.explode(pieces(F.col("genres"), "|")).alias("genre")


def movie_year() -> Column:
    """Extract the release year from the end of a movie's title."""
    return title_year(F.col("title")).alias("movie_year")


def _read_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    finite_rating = finite(F.col("rating"))
    totals_df = (
        read_table(spark, data_dir, "movie_ratings")
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count(finite_rating).alias("total_ratings"),
            F.sum(finite_rating).alias("total_stars"),
        )
    )
    return totals_df.join(read_table(spark, data_dir, "movies"), "movie_id")


def _summarize_ratings(rated_movies_df: DataFrame, group_col: str) -> DataFrame:
    return rated_movies_df.groupBy(group_col).agg(
        F.sum("total_ratings").alias("total_ratings"),
        F.try_divide(F.sum("total_stars"), F.sum("total_ratings")).alias(
            "average_rating"
        ),
    )


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and average rating per genre."""
    return _summarize_ratings(
        _read_rated_movies(spark, data_dir).select("*", explode_genres()), "genre"
    )


def title_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and average rating for titles above the rating count threshold.

    Movies with the same title are aggregated together.
    """
    return _summarize_ratings(_read_rated_movies(spark, data_dir), "title").filter(
        F.col("total_ratings") > RATING_COUNT_THRESHOLD
    )


def year_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per release year and genre."""
    exploded_df = (
        _read_rated_movies(spark, data_dir)
        .select(movie_year(), "genres", "n_rows")
        .select("*", explode_genres())
    )
    return exploded_df.groupBy("movie_year", "genre").agg(
        F.sum("n_rows").alias("n_ratings")
    )


def movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per release year. Titles without a year are grouped under null."""
    return (
        read_table(spark, data_dir, "movies")
        .groupBy(movie_year())
        .agg(F.count("*").alias("n_movies"))
    )


def best_movies_per_decade(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the `k` highest-rated movies per decade, among those above the rating count threshold."""
    eligible_df = (
        _read_rated_movies(spark, data_dir)
        .filter(F.col("total_ratings") > RATING_COUNT_THRESHOLD)
        .withColumn("release_decade", round_down(movie_year(), 10))
        .withColumn("average_rating", F.col("total_stars") / F.col("total_ratings"))
        .filter(F.col("release_decade").isNotNull())
    )
    order_by = [F.desc("average_rating"), F.desc("total_ratings"), F.asc("movie_id")]
    top_movies_df = top_rows_per_group(eligible_df, ["release_decade"], order_by, k)
    return top_movies_df.select(
        "release_decade",
        "place",
        "movie_id",
        "title",
        "total_ratings",
        "average_rating",
    )
