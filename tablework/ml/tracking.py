"""Experiment tracking for training runs and their models, backed by an append-only Parquet table."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.numbers import is_finite
from tablework.functions.times import from_instant
from tablework.sources.local import create_local_dataframe

_RUN_SCHEMA = (
    "run_id string, parent_run_id string, name string, "
    "settings map<string,string>, metrics map<string,double>, model_path string"
)


@dataclass(frozen=True)
class Run:
    """A training run. Trials in a hyperparameter search reference the search's run through `parent_run_id`."""

    name: str
    settings: Mapping[str, object]
    metrics: Mapping[str, float | None]
    model_path: str | None = None
    parent_run_id: str | None = None
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)


@dataclass(frozen=True)
class RunStore:
    """Stores run metadata and models under one directory."""

    spark: SparkSession
    path: str

    def new_model_path(self) -> str:
        """Return a unique path for saving a run's model."""
        return f"{self.path}/models/{uuid.uuid4().hex}"

    def add(self, *runs: Run) -> None:
        """Append runs as a single file, so that a search and all its trials become visible together."""
        rows = [
            (
                r.run_id,
                r.parent_run_id,
                r.name,
                {k: str(v) for k, v in r.settings.items()},
                r.metrics,
                r.model_path,
            )
            for r in runs
        ]
        now = from_instant(F.current_timestamp())
        runs_df = create_local_dataframe(self.spark, rows, _RUN_SCHEMA).withColumn(
            "recorded_at", now
        )
        runs_df.coalesce(1).write.parquet(f"{self.path}/runs", "append")

    def runs(self) -> DataFrame:
        """Return all recorded runs, with `recorded_at` in UTC."""
        return self.spark.read.schema(
            f"{_RUN_SCHEMA}, recorded_at timestamp_ntz"
        ).parquet(f"{self.path}/runs")

    def search(
        self,
        metric: str,
        settings: Mapping[str, object] | None = None,
        *,
        least: bool = False,
    ) -> DataFrame:
        """Return the runs that match `settings` and have a finite value for `metric`.

        Sorts by the metric in descending order, or ascending if `least` is set. Ties go to the earliest recorded run.
        """
        metric_value = F.col("metrics")[metric]
        runs_df = self.runs()
        for name, expected in (settings or {}).items():
            runs_df = runs_df.filter(F.col("settings")[name] == str(expected))
        return runs_df.filter(is_finite(metric_value)).orderBy(
            metric_value.asc() if least else metric_value.desc(),
            "recorded_at",
            "run_id",
        )

    def model_path(self, run_id: str) -> str:
        """Return the model path of a recorded run."""
        run = (
            self.runs()
            .filter((F.col("run_id") == run_id) & F.col("model_path").isNotNull())
            .first()
        )
        if run is None:
            raise LookupError(f"{self.path} has no run {run_id} with a model")
        return run["model_path"]
