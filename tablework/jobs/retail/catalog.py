"""Load and profile the product catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.numbers import finite, is_finite
from tablework.jobs.tables import SCHEMAS, read_table
from tablework.operators.distributions import compute_box_plot, compute_quantile_grid
from tablework.operators.joins import lookup_join, materialize_lookup
from tablework.operators.ordering import top_rows
from tablework.sources.catalog import save_table, qualify_table_name
from tablework.sources.delimited import (
    CSV_DIALECT,
    Dialect,
    read_validated,
    read_delimited,
    write_delimited,
)
from tablework.sources.local import create_local_dataframe
from tablework.workspace import make_unique_path


def load_catalog(
    spark: SparkSession,
    source: str,
    table: str,
    path: str,
    dialect: Dialect = CSV_DIALECT,
) -> DataFrame:
    """Validate the quoted CSV files at `source` and overwrite the named product table at `path` with them."""
    return save_table(
        read_validated(spark, source, dialect, SCHEMAS["products"]), table, path
    )


def product_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the catalog through CSV into a named table and return it. Empty strings become null."""
    base_dir = make_unique_path(spark, "catalog")
    write_delimited(
        read_table(spark, data_dir, "products"), f"{base_dir}/csv", CSV_DIALECT
    )
    return load_catalog(
        spark,
        f"{base_dir}/csv",
        qualify_table_name(spark, "products"),
        f"{base_dir}/products",
    )


def product_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each catalog column's declared type with the type inferred from CSV.

    This shows what loading without a schema would produce, such as ID types too narrow for later loads.
    """
    csv_dir = make_unique_path(spark, "catalog")
    products = read_table(spark, data_dir, "products")
    write_delimited(products, csv_dir, CSV_DIALECT)
    inferred_types = dict(read_delimited(spark, csv_dir, CSV_DIALECT).dtypes)
    rows = [
        (name, declared_type, inferred_types[name])
        for name, declared_type in products.dtypes
    ]
    return create_local_dataframe(
        spark, rows, "column_name string, declared_type string, inferred_type string"
    )


def product_catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products and distinct models and summarize finite prices, per brand and overall."""
    price = finite(F.col("price"))
    model_stats = (
        read_table(spark, data_dir, "products")
        .groupBy("brand", "model")
        .agg(
            F.count("*").alias("products"),
            F.count(price).alias("priced"),
            F.min(price).alias("least"),
            F.max(price).alias("greatest"),
            F.sum(price).alias("total"),
        )
    )
    aggs = [
        F.coalesce(F.sum("products"), F.lit(0)).alias("num_products"),
        F.count_distinct("model").alias("model_count"),
        F.min("least").alias("min_price"),
        F.max("greatest").alias("max_price"),
        F.try_divide(F.sum("total"), F.sum("priced")).alias("avg_price"),
    ]
    # Both aggregation levels reuse the shuffle above. A rollup would omit the grand total row for an empty catalog.
    brands = (
        model_stats.groupBy("brand")
        .agg(*aggs)
        .select(F.lit("brand").alias("scope"), "*")
    )
    return brands.unionByName(
        model_stats.agg(*aggs).withColumn("scope", F.lit("all")),
        allowMissingColumns=True,
    )


def brand_price_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum price of each brand that has more than one priced product."""
    return _get_brand_max_prices(_read_priced_products(spark, data_dir))


def most_expensive_products(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the `k` products with the highest finite prices, breaking ties by lowest product ID."""
    products = _read_priced_products(spark, data_dir).select(
        "product_id", "brand", "model", "price"
    )
    return top_rows(products, [F.desc("price"), F.asc("product_id")], k)


def top_brand_price_spread(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Compute box plot statistics of prices for the top `k` non-null brands in `brand_price_ceiling`."""
    products = _read_priced_products(spark, data_dir).filter(F.col("brand").isNotNull())
    top_brands = (
        _get_brand_max_prices(products).orderBy(F.desc("max_price"), "brand").limit(k)
    )
    price_stats = compute_box_plot(
        lookup_join(products, top_brands, ["brand"], "left_semi"), ["brand"], "price"
    )
    return price_stats.toDF(
        "brand", "n_prices", "min_price", "q1", "median_price", "q3", "max_price"
    )


def price_quantile_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 200
) -> DataFrame:
    """Compute the 101 points of a Q-Q plot comparing prices below `threshold` with those at or above it.

    Only brands with more than one priced product are included.
    """
    products = _read_priced_products(spark, data_dir)
    eligible = lookup_join(
        products,
        materialize_lookup(_get_brand_max_prices(products)),
        ["brand"],
        "left_semi",
    )
    is_low = F.col("is_low")
    points = (
        compute_quantile_grid(
            eligible.withColumn("is_low", F.col("price") < threshold),
            ["is_low"],
            "price",
            100,
        )
        .groupBy(F.col("step").alias("pct"))
        .agg(
            F.max(F.when(is_low, F.col("quantile"))).alias("low_price"),
            F.max(F.when(~is_low, F.col("quantile"))).alias("high_price"),
        )
    )
    percentiles = spark.range(0, 101, numPartitions=1).select(
        F.col("id").cast("int").alias("pct")
    )
    return percentiles.join(F.broadcast(points), "pct", "left")


def _read_priced_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products").filter(is_finite(F.col("price")))


def _get_brand_max_prices(priced_products: DataFrame) -> DataFrame:
    brands = priced_products.groupBy("brand").agg(
        F.count("*").alias("n_priced"), F.max("price").alias("max_price")
    )
    return brands.filter(F.col("n_priced") > 1)
