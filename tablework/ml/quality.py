"""Model evaluation metrics, computed as single-pass aggregations over the predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.numbers import divide_or_zero


def rmse(actual: Column, prediction: Column) -> Column:
    """Return the root mean square error over rows with a non-null prediction, or null if there are none."""
    return F.sqrt(F.avg((actual - prediction) * (actual - prediction)))


def evaluate_classification(scored_df: DataFrame) -> DataFrame:
    """Return one row of binary classification metrics for the `label` and `prediction` columns, both 0 or 1.

    Includes the four confusion matrix counts, `accuracy`, `weighted_precision` and `weighted_f1`. The last two
    average the per-class metrics weighted by class frequency, using 0 for a metric whose denominator is zero.
    """
    is_positive = F.col("label") == 1
    predicted_positive = F.col("prediction") == 1
    confusion_df = scored_df.agg(
        F.count_if(is_positive & predicted_positive).alias("true_pos"),
        F.count_if(~is_positive & predicted_positive).alias("false_pos"),
        F.count_if(is_positive & ~predicted_positive).alias("false_neg"),
        F.count_if(~is_positive & ~predicted_positive).alias("true_neg"),
    )
    true_pos, false_pos, false_neg, true_neg = map(F.col, confusion_df.columns)
    positives = true_pos + false_neg
    negatives = true_neg + false_pos
    misclassified = false_pos + false_neg

    def weighted_average(positive_metric: Column, negative_metric: Column) -> Column:
        return F.try_divide(
            positive_metric * positives + negative_metric * negatives,
            positives + negatives,
        )

    precisions = divide_or_zero(true_pos, true_pos + false_pos), divide_or_zero(
        true_neg, true_neg + false_neg
    )
    f1_scores = (
        divide_or_zero(2 * correct, 2 * correct + misclassified)
        for correct in (true_pos, true_neg)
    )
    return confusion_df.select(
        "*",
        F.try_divide(true_pos + true_neg, positives + negatives).alias("accuracy"),
        weighted_average(*precisions).alias("weighted_precision"),
        weighted_average(*f1_scores).alias("weighted_f1"),
    )
