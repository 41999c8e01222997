"""Load, denormalize, split and sample movie ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.times import from_epoch_seconds
from tablework.jobs.movies.reports import explode_genres, movie_year
from tablework.jobs.tables import SCHEMAS, read_table
from tablework.operators.checks import CheckFailed
from tablework.operators.compare import have_same_rows
from tablework.operators.joins import lookup_join
from tablework.operators.sampling import with_random_split
from tablework.plans.caching import cached
from tablework.sources.catalog import save_table, qualify_table_name
from tablework.sources.delimited import (
    CSV_DIALECT,
    Dialect,
    read_delimited,
    write_delimited,
)
from tablework.sources.json_lines import read_json_lines, write_json_lines
from tablework.workspace import make_unique_path

THREE_WAY_SPLIT = {"train": 0.6, "validation": 0.2, "test": 0.2}
SPLIT_SEED = 1800009193


def load_ratings(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    table_name: str,
    table_path: str,
) -> DataFrame:
    """Load ratings and movies from CSV and return one row per rating and genre.

    Overwrites `table_name` at `table_path` with the ratings. Registers both inputs and the result as the
    temporary views `dated_ratings`, `dated_movies` and `ratings_by_genre`.
    """
    review_date = F.to_date(from_epoch_seconds(F.col("rated_at")))
    ratings_df = read_delimited(
        spark, ratings_path, Dialect(multiline=False), SCHEMAS["movie_ratings"]
    )
    ratings_df = save_table(
        ratings_df.withColumn("review_date", review_date).drop("rated_at"),
        table_name,
        table_path,
    )
    movies_df = read_delimited(
        spark, movies_path, CSV_DIALECT, SCHEMAS["movies"]
    ).select("*", movie_year())
    denormalized_df = lookup_join(ratings_df, movies_df, ["movie_id"]).select(
        "movie_id",
        "user_id",
        "rating",
        "review_date",
        "title",
        "movie_year",
        explode_genres(),
    )
    for view_name, df in {
        "dated_ratings": ratings_df,
        "dated_movies": movies_df,
        "ratings_by_genre": denormalized_df,
    }.items():
        df.createOrReplaceTempView(view_name)
    return denormalized_df


def movie_ratings_denormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the inputs as CSV and load them into one row per rating and genre, with review date and release year."""
    base_dir = make_unique_path(spark, "ratings")
    for name in ("movie_ratings", "movies"):
        write_delimited(
            read_table(spark, data_dir, name), f"{base_dir}/{name}", CSV_DIALECT
        )
    table_name = qualify_table_name(spark, "ratings")
    return load_ratings(
        spark,
        f"{base_dir}/movie_ratings",
        f"{base_dir}/movies",
        table_name,
        f"{base_dir}/table",
    )


def ratings_split(
    spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED
) -> DataFrame:
    """Assign each rating a random `split_name`. Duplicates are assigned independently to preserve the split ratios."""
    return with_random_split(
        read_table(spark, data_dir, "movie_ratings"),
        "split_name",
        THREE_WAY_SPLIT,
        seed,
    )


def export_sample(
    df: DataFrame, output_path: str, chance: float, seed: int
) -> DataFrame:
    """Overwrite `output_path` with a random sample as JSON Lines, and return all rows with an `exported` flag.

    Each row, including duplicates, is sampled independently with probability `chance`. The export is read back,
    and `CheckFailed` is raised unless it exactly matches the flagged rows.
    """
    split_weights = {
        outcome: weight
        for outcome, weight in ((True, chance), (False, 1 - chance))
        if weight
    }
    flagged_df = with_random_split(df, "exported", split_weights, seed)
    with cached(flagged_df.filter("exported").drop("exported")) as sample_df:
        write_json_lines(sample_df.hint("rebalance"), output_path, "overwrite")
        if not have_same_rows(
            sample_df, read_json_lines(df.sparkSession, output_path, df.schema)
        ):
            raise CheckFailed(f"{output_path} does not hold the sampled rows")
    return flagged_df


def ratings_sample_export(
    spark: SparkSession, data_dir: str, chance: float = 0.0001, seed: int = 1
) -> DataFrame:
    """Export a random sample of ratings as JSON Lines and return all ratings with an `exported` flag."""
    return export_sample(
        read_table(spark, data_dir, "movie_ratings"),
        make_unique_path(spark, "rating-sample"),
        chance,
        seed,
    )
