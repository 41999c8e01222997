"""Check report query plans for column pruning, predicate pushdown and shuffle counts."""

import re

import pytest

from tablework.jobs import find_queries
from tablework.plans.explain import summarize_plan, get_plan_text

QUERIES = find_queries()

# Maximum shuffle count and exact set of scanned columns for each query.
PLAN_BUDGETS = {
    "arrival_delay_regression": (1, "dep_delay arr_delay"),
    "article_distinct_estimate": (1, "project article"),
    "article_pattern_search": (1, "project article requests"),
    "brand_revenue": (
        1,
        "l_partkey l_quantity l_discount p_partkey p_brand p_retailprice",
    ),
    "carrier_weekday_pivot": (1, "day_of_week unique_carrier"),
    "delay_histogram": (1, "unique_carrier arr_delay"),
    "edition_traffic_pivot": (1, "project requests bytes_served site"),
    "genre_rating_summary": (2, "movie_id rating genres"),
    "invoice_line_checks": (1, "stock_code description quantity unit_price"),
    "latest_reading_per_device": (
        1,
        "user_name device creation_time arrival_time reading_id gt",
    ),
    "pageview_site_statistics": (1, "site requests"),
    "people_ssn_format": (0, "first_name last_name ssn"),
    "ratings_split": (3, "user_id movie_id rating rated_at"),
    "reading_box_plot_estimate": (1, "gt x"),
    "top_articles": (1, "project article requests"),
}


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_report_plan_is_jvm_only_and_within_budget(spark, data_dir, name):
    summary, (max_shuffles, expected_columns) = (
        summarize_plan(QUERIES[name](spark, data_dir)),
        PLAN_BUDGETS[name],
    )
    assert summary.shuffles <= max_shuffles
    assert set(re.findall(r"(\w+):", " ".join(summary.read_schemas))) == set(
        expected_columns.split()
    )
    assert not summary.has_cross_join and not re.search(
        "Python|Pandas|Arrow", " ".join(summary.operators)
    )


@pytest.mark.parametrize(
    "name, condition",
    [
        ("top_articles", "EqualTo(project,en)"),
        ("article_name_totals", "StringStartsWith(article,Martha_)"),
        ("brand_price_ceiling", "LessThan(price,Infinity)"),
        ("flight_delay_training_set", "EqualTo(diverted,0)"),
        ("invoice_stock_code_layout", "EqualTo(stock_code,22301)"),
    ],
)
def test_filters_are_pushed_down(spark, data_dir, name, condition):
    assert condition in summarize_plan(QUERIES[name](spark, data_dir)).pushed_filters[0]


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize("name", ["brand_revenue", "price_against_average"])
def test_uses_salted_join_when_lookup_is_too_large_to_broadcast(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert summarize_plan(result_df).broadcasts == 0
    assert re.search(r"hashpartitioning\(.*_salt", get_plan_text(result_df))
