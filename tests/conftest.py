import os
from pathlib import Path

import pytest

from tablework.session import build_session, session_settings
from tablework.sources.local import create_local_dataframe
from tablework.streaming.control import StreamRun, running
from tests.odd_tables import write_edge_case_tables

# Force small inputs to use the same query plans as large ones, in a time zone with daylight saving time.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.session.timeZone": "America/New_York",
}

# Queries on small tables finish too quickly to benefit from the JVM's optimizing compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("session")
    settings = {
        "spark.sql.shuffle.partitions": 8,
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={scratch_dir}",
    }
    # Allow two attempts per task, so tests can inject a failure and have it retried as on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def frame(spark):
    """Return a factory that creates a DataFrame from a schema and rows."""
    return lambda schema, rows=(): create_local_dataframe(spark, rows, schema)


@pytest.fixture
def evaluate(frame):
    """Return a helper that applies a column function to values of one type and collects the results in order."""

    def apply_function(function, data_type, values):
        df = frame(f"value {data_type}", [[value] for value in values])
        return df.select(function(df["value"])).toArrow().column(0).to_pylist()

    return apply_function


@pytest.fixture
def cluster_like(spark):
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture(params=["small", "cluster_like"])
def either_scale(request, spark):
    with session_settings(
        spark, CLUSTER_LIKE_SETTINGS if request.param == "cluster_like" else {}
    ):
        yield


def get_data_dir(scale_factor: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(get_data_dir("sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(get_data_dir("sf0.001"), output_dir)
    return str(output_dir)


@pytest.fixture(params=["ordinary", "odd"])
def any_dir(request, data_dir, odd_dir) -> str:
    """Run a test against the standard tables, then against the edge-case tables with cluster-like settings."""
    if request.param == "ordinary":
        return data_dir
    request.getfixturevalue("cluster_like")
    return odd_dir


@pytest.fixture
def run(spark, tmp_path):
    """Provide a `StreamRun` in its own directory. The test must not leave any streaming query active."""
    yield StreamRun("tested_stream", str(tmp_path / "run"))
    with running(*spark.streams.active):
        assert not spark.streams.active
