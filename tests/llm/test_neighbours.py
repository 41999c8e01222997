import math

import numpy as np
import pytest

from tablework.llm.kmeans_tree import KMeansTree
from tablework.llm.neighbours import (
    TreeSettings,
    build_index,
    calibrate,
    find_nearest_neighbours,
)
from tablework.llm.queries import embedding_neighbours
from tests.comparing import assert_same_rows
from tests.llm.corpora import read_stored_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: dict, query_ids: list[int], k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = {
            i: math.fsum(a * b for a, b in zip(vectors[query_id], candidate))
            for i, candidate in vectors.items()
        }
        top_k_ids = sorted(set(scores) - {query_id}, key=lambda i: (-scores[i], i))[:k]
        rows += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_k_ids, start=1)
        ]
    return rows


def recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def search(vectors_df, queries_df, k, settings=TreeSettings(), **calibration_kwargs):
    index = build_index(vectors_df, settings)
    calibration = calibrate(index, queries_df, k, **calibration_kwargs)
    return (
        find_nearest_neighbours(index, queries_df, k, calibration).collect(),
        calibration,
        index,
    )


def test_traversal_visits_every_leaf_once():
    sample = np.random.default_rng(0).normal(size=(500, 6))
    tree = KMeansTree.fit(sample, branching=4, leaf_rows=10, seed=0)
    leaves = list(tree.best_bins(sample[0]))
    assert sorted(leaves) == np.flatnonzero(np.diff(tree.first_child) == 0).tolist()
    assert set(tree.leaves_of(sample)) <= set(leaves) and len(leaves) > 50


def test_search_probes_few_leaves_for_clustered_vectors(frame):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 16))[rng.integers(30, size=3000)] + rng.normal(
        0, 0.15, (3000, 16)
    )
    vectors_df = frame(VECTOR_SCHEMA, enumerate(points.tolist()))
    actual, calibration, index = search(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), 10, TreeSettings(1000, 6, 12)
    )
    measured_recall = recall(
        actual,
        brute_force_neighbours(
            dict(enumerate(points.tolist())), list(range(0, 3000, 50)), 10
        ),
    )
    assert measured_recall >= calibration.recall - 1e-9 and calibration.recall >= 0.95
    assert (
        index.sizes.sum() == 3000
        and calibration.n_leaves < np.count_nonzero(index.sizes) / 4
    )


def test_full_recall_is_exact_with_duplicate_vectors_and_small_blocks(
    frame, cluster_like
):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(600, 8)) * rng.uniform(0.1, 3, (600, 1))
    points[::3] = points[0] * 4
    vectors_df = frame(VECTOR_SCHEMA, enumerate(points.tolist()))
    settings = TreeSettings(branching=4, leaf_rows=20, block_rows=64, block_queries=16)
    actual, _, _ = search(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 7, settings, recall=1
    )
    assert_same_rows(
        actual,
        brute_force_neighbours(
            dict(enumerate(points.tolist())), list(range(0, 600, 10)), 7
        ),
    )


def test_handles_edge_case_rows(frame):
    valid_vectors = {
        1: [1.0, 2.0],
        2: [1.0, 2.0],
        3: [-1.0],
        -(2**63): [0.0, 1.0, 5.0],
        4: [0.5, 0.5],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (1, [1.0, 2.0]),
        (4, [9.0, 9.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors_df = frame(
        f"{VECTOR_SCHEMA}, leaf string, score string",
        [(*row, "extra", "extra") for row in rows],
    )
    assert_same_rows(
        search(vectors_df, vectors_df, 20)[0],
        brute_force_neighbours(valid_vectors, list(valid_vectors), 20),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["none", "one"])
def test_returns_no_neighbours_without_candidates(frame, rows):
    assert search(frame(VECTOR_SCHEMA, rows), frame(VECTOR_SCHEMA, rows), 3)[0] == []


def test_query_meets_recall_target_with_exact_scores(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_stored_rows(data_dir, "embeddings")
    }
    expected = brute_force_neighbours(vectors, [i for i in vectors if i % 20 == 0], 20)
    actual = embedding_neighbours(spark, data_dir).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95
    assert all(
        row.score
        == pytest.approx(np.dot(vectors[row.query_id], vectors[row.vec_id]), 1e-12)
        for row in actual
    )
