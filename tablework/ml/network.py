"""Distributed training of a multilayer perceptron (MLP) classifier."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions.names import column, columns
from tablework.plans.sizing import choose_partition_count
from tablework.workspace import checkpointed


def fit_network(
    df: DataFrame,
    features_col: str,
    label_col: str,
    hidden: Sequence[int] = (128, 64),
    iterations: int = 50,
    seed: int = 1,
) -> PipelineModel:
    """Fit an MLP with the given hidden layer sizes on equal-length, finite feature vectors and non-null labels.

    In each iteration, every task computes the gradient for its partition. The gradients are tree-aggregated and all
    tasks continue from the same weights, so losing an executor only requires recomputing its partitions.
    """
    stats_df = df.agg(
        F.count("*"),
        F.max(F.size(column(features_col))),
        F.count_distinct(column(label_col)),
    )
    n_rows, n_features, n_classes = stats_df.first()
    if n_rows == 0:
        raise ValueError("there are no rows to train on")
    indexer = StringIndexer(inputCol=label_col, outputCol="_class").fit(df)
    n_partitions = max(2, choose_partition_count(df.sparkSession, n_rows, min_rows=500))
    train_df = indexer.transform(df).select(
        "_class", array_to_vector(column(features_col)).alias("_vector")
    )
    mlp_model = MultilayerPerceptronClassifier(
        layers=[n_features, *hidden, n_classes],
        maxIter=iterations,
        seed=seed,
        featuresCol="_vector",
        labelCol="_class",
        predictionCol="_predicted_class",
        rawPredictionCol="_raw",
        probabilityCol="_chances",
    ).fit(checkpointed(train_df.repartition(n_partitions)))
    label_converter = IndexToString(
        inputCol="_predicted_class", outputCol="_label", labels=indexer.labels
    )
    return PipelineModel([mlp_model, label_converter])


def with_predicted_label(
    df: DataFrame, model: PipelineModel, features_col: str
) -> DataFrame:
    """Add a `prediction` column with each row's predicted label as a string."""
    scored_df = model.transform(
        df.withColumn("_vector", array_to_vector(column(features_col)))
    )
    return scored_df.select(*columns(df.columns), F.col("_label").alias("prediction"))
