"""Pageview reports."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.times import parse_time
from tablework.jobs.tables import read_table
from tablework.operators.ordering import top_rows
from tablework.operators.reshape import build_pivot_aggregates, sum_numeric_columns

_RECORD_SCHEMA = "project string, article string, requests int, bytes_served bigint"


def article_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and exact distinct counts of articles, projects and records. Null counts as a value."""
    pageviews_df = read_table(spark, data_dir, "pagecounts", _RECORD_SCHEMA)

    def count_distinct_with_null(col_name: str) -> Column:
        return F.count_distinct(col_name) + (F.count(col_name) < F.count("*")).cast(
            "long"
        )

    return (
        pageviews_df.groupBy(pageviews_df.columns)
        .count()
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("total_rows"),
            count_distinct_with_null("article").alias("distinct_articles"),
            count_distinct_with_null("project").alias("distinct_projects"),
            F.count("*").alias("distinct_records"),
        )
    )


def article_distinct_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and approximate distinct article count per project.

    Uses a 16 KB HyperLogLog sketch with a standard error under 1%.
    """
    article = F.col("article")
    # Hash the names first: the sketch ignores empty strings, which count as an article here.
    sketch = F.hll_sketch_agg(F.when(article.isNotNull(), F.xxhash64(article)), 14)
    return (
        read_table(spark, data_dir, "pagecounts")
        .groupBy("project")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_estimate(sketch).alias("approx_articles"),
        )
    )


def top_articles(
    spark: SparkSession, data_dir: str, project: str = "en", k: int = 10
) -> DataFrame:
    """Return a project's `k` most requested articles, excluding the main page and special pages."""
    article = F.col("article")
    is_content_page = ~article.isin("Main_Page", "-") & ~article.startswith("Special:")
    totals_df = (
        read_table(spark, data_dir, "pagecounts")
        .filter(
            (F.col("project") == project)
            & is_content_page
            & F.col("requests").isNotNull()
        )
        .groupBy("article")
        .agg(F.sum("requests").alias("total_requests"))
    )
    return top_rows(totals_df, [F.col("total_requests").desc(), article], k)


def article_name_totals(
    spark: SparkSession,
    data_dir: str,
    project: str = "en",
    suffix: str = "_Washington",
    prefix: str = "Martha_",
) -> DataFrame:
    """Return separate row counts and request totals for a project's articles matching `suffix` and `prefix`."""
    conditions = {
        "suffix": F.col("article").endswith(suffix),
        "prefix": F.col("article").startswith(prefix),
    }
    agg_exprs = [
        F.struct(
            F.lit(name).alias("name_rule"),
            F.count_if(condition).alias("n_rows"),
            F.coalesce(F.sum(F.when(condition, F.col("requests"))), F.lit(0)).alias(
                "total_requests"
            ),
        )
        for name, condition in conditions.items()
    ]
    is_match = (F.col("project") == project) & (
        conditions["suffix"] | conditions["prefix"]
    )
    pageviews_df = read_table(spark, data_dir, "pagecounts").filter(is_match)
    return pageviews_df.agg(F.array(agg_exprs).alias("totals")).select(
        F.inline("totals")
    )


def article_pattern_search(
    spark: SparkSession,
    data_dir: str,
    patterns: Sequence[str] = (r"%\_Washington", r"Martha\_%", "Martha_%"),
    project: str = "en",
) -> DataFrame:
    """Return row counts and request totals for a project's articles matching each SQL LIKE pattern.

    Patterns are numbered from 1. `%` matches any number of characters, `_` matches exactly one, and a backslash
    escapes either wildcard.
    """
    conditions = [F.col("article").like(pattern) for pattern in patterns]
    pattern_numbers = F.array_compact(
        F.array(
            [F.when(condition, i) for i, condition in enumerate(conditions, start=1)]
        )
    )
    return (
        read_table(spark, data_dir, "pagecounts")
        .filter((F.col("project") == project) & reduce(operator.or_, conditions))
        .groupBy("article")
        .agg(
            F.count("*").alias("n_rows"),
            F.coalesce(F.sum("requests"), F.lit(0)).alias("total_requests"),
        )
        .select(F.explode(pattern_numbers).alias("pattern_no"), "*")
    )


def edition_traffic_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all numeric columns per project and pivot requests into desktop and mobile columns."""
    pageviews_df = read_table(spark, data_dir, "pagecounts")
    requests = F.col("requests")
    metrics = {"{}_requests": (F.sum, requests), "{}_avg_requests": (F.avg, requests)}
    pivot_exprs = build_pivot_aggregates(
        "site", {"desktop": "desktop", "mobile": "mobile"}, metrics
    )
    totals_df = pageviews_df.groupBy("project").agg(
        *sum_numeric_columns(pageviews_df), *pivot_exprs
    )
    return totals_df.withColumn(
        "desktop_lead",
        F.zeroifnull("desktop_requests") - F.zeroifnull("mobile_requests"),
    )


def pageview_site_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, mean, minimum and maximum requests per site, with the total and mean also formatted as text."""
    return (
        read_table(spark, data_dir, "pagecounts")
        .groupBy("site")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("requests").alias("n_values"),
            F.sum("requests").alias("total_requests"),
            F.avg("requests").alias("avg_requests"),
            F.min("requests").alias("min_requests"),
            F.max("requests").alias("max_requests"),
            F.format_number(F.sum("requests"), 0).alias("total_text"),
            F.format_number(F.avg("requests"), 2).alias("avg_text"),
        )
    )


def pageview_calendar_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and total requests per year, month and hour of day.

    Unparseable timestamps are grouped into a single row with null keys.
    """
    return (
        read_table(spark, data_dir, "pagecounts")
        # Pageviews are captured hourly, so pre-aggregating leaves few timestamps to parse.
        .groupBy("captured_at")
        .agg(F.count("*").alias("n_rows"), F.sum("requests").alias("requests"))
        .withColumn("time", parse_time(F.col("captured_at"), "T"))
        .groupBy(
            F.year("time").alias("capture_year"),
            F.month("time").alias("capture_month"),
            F.hour("time").alias("capture_hour"),
        )
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("requests").alias("total_requests"))
    )
