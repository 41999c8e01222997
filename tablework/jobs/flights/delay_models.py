"""Flight delay classification using schedule and weather features."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablework.functions.numbers import is_finite
from tablework.jobs.tables import WEATHER_COLUMNS, read_table, stream_table
from tablework.ml.quality import evaluate_classification
from tablework.ml.trees import (
    Boosting,
    Features,
    SingleTree,
    fit_classifier,
    with_prediction,
)
from tablework.operators.ordering import with_running_total
from tablework.operators.sampling import split_by_hash
from tablework.streaming.control import StreamRun, await_termination
from tablework.streaming.sinks import append_to_files, read_output_files
from tablework.workspace import materialize, make_unique_path

_SCHEDULE_COLUMNS = (
    "flight_month",
    "day_of_week",
    "unique_carrier",
    "origin",
    "dest",
    "crs_dep_time",
    "crs_arr_time",
)
_CATEGORICAL_COLUMNS = ("unique_carrier", "origin", "dest")

DELAY_FEATURES = Features(
    _CATEGORICAL_COLUMNS,
    [
        name
        for name in (*_SCHEDULE_COLUMNS, *WEATHER_COLUMNS)
        if name not in _CATEGORICAL_COLUMNS
    ],
)


def label_flights(flights: DataFrame) -> DataFrame:
    """Return `flight_id`, `label` and the feature columns for non-diverted flights with no missing values.

    The label is 1 if the flight arrived at least 15 minutes late or was cancelled.
    """
    label = F.when(F.col("cancelled") == 1, 1).otherwise(F.col("arr_del15"))
    is_valid = (F.col("diverted") == 0) & label.isin(0, 1)
    for name in WEATHER_COLUMNS:
        is_valid &= is_finite(F.col(name))
    valid_flights = flights.filter(is_valid).dropna(subset=_SCHEDULE_COLUMNS)
    return valid_flights.select(
        "flight_id", label.alias("label"), *_SCHEDULE_COLUMNS, *WEATHER_COLUMNS
    )


def with_split(
    labelled: DataFrame, holdout_name: str = "test", seed: int = 1
) -> DataFrame:
    """Add a hash-based `split_name` column: 'train' for 80% of flights and `holdout_name` for the rest."""
    return labelled.withColumn(
        "split_name",
        split_by_hash(["flight_id"], {"train": 0.8, holdout_name: 0.2}, seed),
    )


def train_delay_model(
    labelled: DataFrame, params: SingleTree | Boosting, model_path: str
) -> PipelineModel:
    """Fit a classifier and save it with its categorical encodings, overwriting any model at `model_path`."""
    model = fit_classifier(labelled, DELAY_FEATURES, params)
    model.write().overwrite().save(model_path)
    return model


def flight_delay_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled dataset used to train the delay models."""
    return label_flights(read_table(spark, data_dir, "flights"))


def flight_category_index(
    spark: SparkSession, data_dir: str, features: Sequence[str] = _CATEGORICAL_COLUMNS
) -> DataFrame:
    """Encode categorical features (carriers and airports by default) as zero-based indices by descending frequency."""
    counts = (
        read_table(spark, data_dir, "flights")
        .unpivot([], list(features), "feature", "category")
        .filter(F.col("category").isNotNull())
        .groupBy("feature", "category")
        .agg(F.count("*").alias("n_rows"))
    )
    indexed = with_running_total(
        counts, [F.col("n_rows").desc(), F.col("category")], F.lit(1), ["feature"]
    )
    return indexed.select(
        *counts.columns, F.col("preceding").cast("int").alias("category_index")
    )


def flight_delay_classifier(
    spark: SparkSession, data_dir: str, params: Boosting = Boosting()
) -> DataFrame:
    """Train boosted trees and return a prediction for every flight, along with the weighted F1 on the test split."""
    flights = with_split(flight_delay_training_set(spark, data_dir))
    model = train_delay_model(
        flights.filter("split_name = 'train'"),
        params,
        make_unique_path(spark, "delay-model"),
    )
    predictions = with_prediction(flights, model).select(
        "flight_id", "label", "split_name", "prediction"
    )
    scored = materialize(predictions, "delay-answers")
    test_f1 = evaluate_classification(scored.filter("split_name = 'test'")).select(
        "weighted_f1"
    )
    return scored.withColumn("test_f1", test_f1.scalar())


def flight_delay_tree_reload(
    spark: SparkSession, data_dir: str, params: SingleTree = SingleTree()
) -> DataFrame:
    """Return a decision tree's predictions for every flight from both the in-memory and the reloaded model."""
    flights = with_split(flight_delay_training_set(spark, data_dir))
    model_path = make_unique_path(spark, "delay-tree")
    model = train_delay_model(
        flights.filter("split_name = 'train'"), params, model_path
    )
    scored = with_prediction(
        with_prediction(flights, model),
        PipelineModel.load(model_path),
        "reloaded_prediction",
    )
    return scored.select(
        "flight_id", "label", "split_name", "prediction", "reloaded_prediction"
    )


def start_delay_scoring(
    flights: DataFrame, model_path: str, run: StreamRun
) -> StreamingQuery:
    """Score a stream of flights with a saved model and append the predictions to `run.output`."""
    scored = with_prediction(label_flights(flights), PipelineModel.load(model_path))
    return append_to_files(scored.select("flight_id", "label", "prediction"), run)


def flight_delay_stream_scoring(
    spark: SparkSession,
    data_dir: str,
    params: SingleTree | Boosting = SingleTree(max_depth=6),
) -> DataFrame:
    """Train and save a model, then return its streaming and batch predictions for each flight."""
    run = StreamRun("scored_flights", make_unique_path(spark, "flights"))
    labelled = flight_delay_training_set(spark, data_dir)
    model = train_delay_model(labelled, params, f"{run.home}/model")
    await_termination(
        start_delay_scoring(
            stream_table(spark, data_dir, "flights"), f"{run.home}/model", run
        )
    )
    batch_predictions = with_prediction(labelled, model, "batch_prediction").select(
        "flight_id", "batch_prediction"
    )
    return read_output_files(spark, run).join(batch_predictions, "flight_id", "left")
