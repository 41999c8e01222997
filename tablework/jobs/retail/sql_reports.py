"""Analyst-written SQL reports over views of the product catalog."""

from pyspark.sql import DataFrame, SparkSession

from tablework.jobs.tables import read_table
from tablework.operators.joins import materialize_lookup

_BRAND_PRICES_SQL = """
SELECT brand, max(price) AS brand_max_price
FROM catalog_products
WHERE abs(price) < double('inf')
GROUP BY brand
HAVING count(*) > 1
"""

PRICE_BANDS_SQL = """
SELECT product_id, product.brand, model, price, brand_max_price, if(price >= 200, '>=200', '<200') AS price_band
FROM catalog_products AS product
JOIN brand_prices ON product.brand = brand_prices.brand
WHERE abs(price) < double('inf')
ORDER BY price DESC, product_id
"""


def run_catalog_report(products: DataFrame, query: str) -> DataFrame:
    """Run SQL against the views `catalog_products` and `brand_prices` (brands with multiple priced products)."""
    products.createOrReplaceTempView("catalog_products")
    # Materialize the view so Spark knows its size and can broadcast it if small, or otherwise split a skewed brand.
    materialize_lookup(
        products.sparkSession.sql(_BRAND_PRICES_SQL)
    ).createOrReplaceTempView("brand_prices")
    return products.sparkSession.sql(query)


def product_price_sql_report(
    spark: SparkSession, data_dir: str, query: str = PRICE_BANDS_SQL
) -> DataFrame:
    """Run a SQL report on the products table.

    The default query lists priced products by descending price, with their price band and their brand's maximum
    price. It only includes brands with multiple priced products.
    """
    return run_catalog_report(read_table(spark, data_dir, "products"), query)
