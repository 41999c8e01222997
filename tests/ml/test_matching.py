import numpy as np
import pyarrow as pa
import pytest

from tablework.ml.matching import with_top_k_matches, with_top_k_matches_by_scan
from tablework.ml.matching_kernel import Band
from tablework.plans.explain import summarize_plan
from tablework.workspace import materialize

_random = np.random.default_rng(1)
QUERIES = np.vstack([_random.normal(size=(150, 4)), np.zeros((1, 4)), np.ones((75, 4))])
CANDIDATES = {
    "lopsided": _random.normal(3, [1, 5, 0.1, 0], size=(3000, 4)),
    "on a sphere": (points := _random.normal(size=(600, 4)))
    / np.linalg.norm(points, axis=1, keepdims=True),
    "a third copies": np.vstack(
        [_random.normal(size=(400, 4)), np.full((200, 4), 2.0)]
    ),
    "all equal": np.ones((300, 4)),
    "fewer than asked for": _random.normal(size=(3, 4)),
}


@pytest.fixture
def vectors(frame):
    return lambda matrix: frame(
        "id bigint, features array<double>", enumerate(matrix.tolist())
    ).coalesce(2)


@pytest.mark.parametrize("band_rows", [100, 10_000])
@pytest.mark.parametrize("shape", CANDIDATES)
def test_top_k_matches_equal_brute_force(vectors, shape, band_rows):
    scores = QUERIES @ CANDIDATES[shape].T
    matched_df = with_top_k_matches(
        vectors(QUERIES), vectors(CANDIDATES[shape]), k=5, band_bytes=band_rows * 4 * 8
    )
    assert not summarize_plan(matched_df).has_cross_join
    rows = matched_df.collect()
    assert sorted(row.id for row in rows) == list(range(len(QUERIES)))
    for row in rows:
        match_ids, match_scores = map(list, zip(*row.matches))
        assert len(set(match_ids)) == len(match_ids)
        assert match_scores == pytest.approx(scores[row.id, match_ids])
        assert match_scores == pytest.approx(np.sort(scores[row.id])[::-1][:5])


@pytest.mark.parametrize("width, most_scored", [(4, 0.02), (10, 0.3)])
def test_prunes_most_pairs_even_with_equal_vector_norms(width, most_scored):
    points = np.random.default_rng(2).normal(size=(200_000, width))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    features = pa.FixedSizeListArray.from_arrays(points.ravel(), width)
    top_k = Band.of(
        pa.table({"id": np.arange(len(points)), "features": features})
    ).best(points[:50], k=10)
    assert top_k.scores == pytest.approx(-np.sort(-points[:50] @ points.T)[:, :10])
    assert top_k.n_scored / (50 * len(points)) < most_scored


@pytest.mark.parametrize("n_queries", [0, 6, 300])
def test_top_k_by_scan_is_exact_and_reads_candidates_once(vectors, n_queries):
    queries = CANDIDATES["on a sphere"][:n_queries]
    candidates = CANDIDATES["lopsided"]
    matched_df = with_top_k_matches_by_scan(
        vectors(queries), materialize(vectors(candidates), "candidates"), k=5
    )
    assert len(summarize_plan(matched_df).read_schemas) <= 1
    match_ids = [
        [match.id for match in row.matches]
        for row in matched_df.orderBy("id").collect()
    ]
    assert match_ids == np.argsort(-queries @ candidates.T)[:, :5].tolist()


def test_handles_empty_queries_or_candidates(vectors):
    non_empty_df = vectors(QUERIES[:2])
    empty_df = vectors(QUERIES[:0])
    assert [
        row.matches for row in with_top_k_matches(non_empty_df, empty_df, k=5).collect()
    ] == [[], []]
    assert with_top_k_matches(empty_df, non_empty_df, k=5).isEmpty()
