"""Capture a DataFrame's query plan as text and extract the properties that determine its cost at scale."""

import io
import re
import time
from contextlib import redirect_stdout
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PlanSummary:
    """Operators and scan details of a physical plan. Scan lists have one entry per scan that has the property."""

    operators: list[str]
    read_schemas: list[str]
    pushed_filters: list[str]
    partition_filters: list[str]

    @property
    def shuffles(self) -> int:
        return self.operators.count("Exchange")

    @property
    def broadcasts(self) -> int:
        return self.operators.count("BroadcastExchange")

    @property
    def has_cross_join(self) -> bool:
        return bool(
            {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(self.operators)
        )


@dataclass(frozen=True)
class Timing:
    """Row count and execution time of a DataFrame."""

    n_rows: int
    seconds: float


def get_plan_text(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of `df.explain(mode)` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def summarize_plan(df: DataFrame) -> PlanSummary:
    """Summarize the initial physical plan of `df` without triggering a job."""
    plan_text = get_plan_text(df.select("*"))
    return PlanSummary(
        operators=re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE),
        read_schemas=re.findall(r"^ReadSchema: (.*)", plan_text, re.MULTILINE),
        pushed_filters=re.findall(r"^PushedFilters: (.*)", plan_text, re.MULTILINE),
        partition_filters=re.findall(
            r"^PartitionFilters: (.*)", plan_text, re.MULTILINE
        ),
    )


def time_execution(df: DataFrame) -> Timing:
    """Time a full evaluation of `df` using the noop sink. A plain `count()` would skip most of the work."""
    observation = Observation()
    start = time.perf_counter()
    df.observe(observation, F.count(F.lit(1)).alias("n_rows")).write.format(
        "noop"
    ).mode("overwrite").save()
    seconds = time.perf_counter() - start
    return Timing(observation.get["n_rows"], seconds)
