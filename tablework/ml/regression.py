"""Least-squares linear regression."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions.names import column


def fit_simple_regression(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return one row with `n_rows`, `slope` and `intercept`, computed in one pass over rows with non-null `x` and `y`.

    Slope and intercept are null unless `x` has at least two distinct values.
    """
    regr_args = column(y), column(x)
    return df.agg(
        F.regr_count(*regr_args).alias("n_rows"),
        F.regr_slope(*regr_args).alias("slope"),
        F.regr_intercept(*regr_args).alias("intercept"),
    )


def fit_linear_model(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a linear regression on finite features using the normal equations. The model adds a `prediction` column."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="_features")
    regression = LinearRegression(
        featuresCol="_features", labelCol=label_col, solver="normal"
    )
    return Pipeline(stages=[assembler, regression]).fit(df)
