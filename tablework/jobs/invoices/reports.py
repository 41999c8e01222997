"""Price and data quality reports on invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.numbers import finite
from tablework.jobs.tables import read_table
from tablework.operators.checks import count_rule_outcomes
from tablework.operators.distributions import compute_box_plot
from tablework.operators.joins import with_group_aggregates


def invoice_line_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invoice lines that pass, fail or evaluate to null for each of five data quality rules."""
    stock_code = F.col("stock_code")
    price = F.col("unit_price")
    description = F.col("description")
    rules = {
        "code_form": stock_code.rlike(r"\A[0-9]{5}[A-Za-z]?\z"),
        "service_code": stock_code.isin("FREIGHT", "FEE"),
        "quantity_range": F.col("quantity").between(1, 100),
        "price_missing": price.isNull() | F.isnan(price),
        "description_trimmed": description.eqNullSafe(F.trim(description)),
    }
    return count_rule_outcomes(read_table(spark, data_dir, "invoice_lines"), rules)


def price_against_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line that has a stock code, with the average of the finite unit prices for that code."""
    lines = read_table(spark, data_dir, "invoice_lines").select(
        "invoice_no", "stock_code", "quantity", "unit_price"
    )
    return with_group_aggregates(
        lines, ["stock_code"], F.avg(finite(F.col("unit_price"))).alias("avg_price")
    )


def price_box_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact five-number summary of unit prices for each country with more than one price."""
    lines = read_table(spark, data_dir, "invoice_lines").filter(
        F.col("country").isNotNull()
    )
    stats = compute_box_plot(lines, ["country"], "unit_price").filter(
        F.col("n_values") > 1
    )
    return stats.toDF(
        "country", "n_prices", "min_price", "q1", "median_price", "q3", "max_price"
    )
