from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tablework.session import session_settings
from tablework.workspace import (
    checkpointed,
    materialize,
    make_unique_path,
    get_shared_root,
)
from tests.comparing import assert_same_rows


def make_fake_cluster_session(settings: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_workspace_requires_shared_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert make_unique_path(session, "job").startswith("hdfs:///shared/tablework/job-")
    assert make_unique_path(session, "job") != make_unique_path(session, "job")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_fake_cluster_session({}))


@pytest.mark.parametrize("store", [checkpointed, lambda df: materialize(df, "test")])
def test_materialization_truncates_lineage(spark, tmp_path, store):
    spark.range(3).write.parquet(str(tmp_path), "overwrite")
    materialized_df = store(
        spark.read.parquet(str(tmp_path)).select((F.col("id") * 2).alias("doubled"))
    )
    spark.range(0).write.parquet(str(tmp_path), "overwrite")
    assert_same_rows(materialized_df, [(0,), (2,), (4,)])


def test_session_settings_are_restored_after_error(spark):
    with pytest.raises(KeyError), session_settings(
        spark, {"spark.sql.shuffle.partitions": 1, "own.setting": "on"}
    ):
        assert spark.conf.get("own.setting") == "on"
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("own.setting", None),
    ) == ("8", None)
