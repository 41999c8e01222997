"""Evaluate embedding labels as clusters and train a classifier to predict them."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.numbers import is_finite
from tablework.jobs.tables import read_table
from tablework.ml.clusters import compute_silhouettes
from tablework.ml.network import fit_network, with_predicted_label
from tablework.operators.sampling import split_by_hash
from tablework.workspace import checkpointed, make_unique_path

DIMENSIONS = 64


def select_labelled_vectors(
    embeddings: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return the embeddings that have a label and exactly `dimensions` elements, all finite."""
    is_valid = (F.size("embedding") == dimensions) & F.forall("embedding", is_finite)
    return embeddings.filter(F.col("label").isNotNull() & is_valid)


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score (-1 to 1) per label and over all vectors."""
    vectors = select_labelled_vectors(read_table(spark, data_dir, "embeddings"))
    cluster_scores = checkpointed(compute_silhouettes(vectors, "label", "embedding"))
    overall_score = cluster_scores.agg(
        F.sum(F.col("silhouette") * F.col("n_vectors")) / F.sum("n_vectors")
    )
    return cluster_scores.withColumn("overall_silhouette", overall_score.scalar())


def distributed_network_training(
    spark: SparkSession, data_dir: str, hidden: Sequence[int] = (128, 64)
) -> DataFrame:
    """Train a neural network on 80% of the vectors and predict every vector's label with the saved model.

    `test_accuracy` is the accuracy on the held-out 20%.
    """
    split = split_by_hash(["vec_id"], {"train": 0.8, "test": 0.2}, seed=1)
    vectors = select_labelled_vectors(
        read_table(spark, data_dir, "embeddings")
    ).withColumn("split_name", split)
    model_path = make_unique_path(spark, "network")
    fit_network(
        vectors.filter("split_name = 'train'"), "embedding", "label", hidden
    ).save(model_path)
    scored = with_predicted_label(
        vectors, PipelineModel.load(model_path), "embedding"
    ).select("vec_id", "label", "split_name", F.col("prediction").cast("int"))
    accuracy = scored.filter("split_name = 'test'").agg(
        F.avg((F.col("prediction") == F.col("label")).cast("int"))
    )
    return scored.withColumn("test_accuracy", accuracy.scalar())
