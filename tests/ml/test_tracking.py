from tablework.ml.tracking import Run, RunStore
from tests.comparing import assert_same_rows


def test_runs_are_appended_and_queryable(spark, tmp_path):
    RunStore(spark, str(tmp_path)).add(Run("earlier", {"rank": 2}, {"rmse": None}))
    store = RunStore(spark, str(tmp_path))
    parent_run = Run("search", {}, {}, store.new_model_path())
    store.add(
        parent_run,
        Run("trial", {"rank": 10}, {"rmse": 0.5}, parent_run_id=parent_run.run_id),
    )
    assert_same_rows(
        store.runs().select(
            "name", "settings.rank", "metrics.rmse", "parent_run_id", "model_path"
        ),
        [
            ("earlier", "2", None, None, None),
            ("search", None, None, None, parent_run.model_path),
            ("trial", "10", 0.5, parent_run.run_id, None),
        ],
    )


def test_search_finds_best_run_across_store_instances(spark, tmp_path):
    run_results = [
        ("a", "tree", 0.7),
        ("b", "tree", 0.9),
        ("c", "line", 1.0),
        ("d", "tree", 0.9),
        ("e", "tree", None),
    ]
    for name, kind, precision in run_results:
        RunStore(spark, str(tmp_path)).add(
            Run(name, {"kind": kind}, {"precision": precision}, f"model-{name}")
        )
    store = RunStore(spark, str(tmp_path))
    runs = store.search("precision", {"kind": "tree"}).collect()
    assert [run.name for run in runs] == ["b", "d", "a"] and store.model_path(
        runs[0].run_id
    ) == "model-b"
    assert store.search("precision", least=True).first().name == "a"
