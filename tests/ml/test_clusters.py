import numpy as np
import pytest

from tablework.ml.clusters import compute_silhouettes, with_clusters
from tests.comparing import assert_same_rows
from tests.ml.brute_force import pairwise_silhouettes

LABELLED_POINT_SCHEMA = "label int, point array<double>"


def test_finds_separated_clusters_regardless_of_partitioning(frame):
    points = (
        np.random.default_rng(1).normal(size=(90, 2))
        + 100 * (np.arange(90) % 3)[:, None]
    )
    df = frame("id bigint, features array<float>", enumerate(points.tolist()))
    clustered_rows = with_clusters(df, k=3).collect()
    for row in clustered_rows:
        assert row.centre == pytest.approx(
            points[row.id % 3 :: 3].mean(axis=0), abs=1e-4
        )
    assert_same_rows(with_clusters(df.repartition(5), k=3), clustered_rows)


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_fewer_rows_than_clusters(frame, n_rows):
    df = frame("id bigint, features array<float>", [(n, [n, 0]) for n in range(n_rows)])
    assert_same_rows(with_clusters(df).select("id", "centre"), df)


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize("offset", [0, 1e9])
def test_silhouettes_match_pairwise_reference(frame, offset):
    labels = np.array(
        [-5, *[0] * 40, *range(1, 9), *range(1, 9), *range(1, 9), 20, 20, 21, 21]
    )
    points = (
        np.random.default_rng(1).integers(-4, 5, (len(labels), 3))
        + labels[:, None] / 2
        + offset
    )
    points[-4:] = points[-1]
    actual = sorted(
        compute_silhouettes(
            frame(LABELLED_POINT_SCHEMA, zip(labels.tolist(), points.tolist())),
            "label",
            "point",
        ).collect()
    )
    assert np.array(actual) == pytest.approx(
        np.array(sorted(pairwise_silhouettes(labels, points))), abs=1e-6
    )


def test_silhouette_is_undefined_for_fewer_than_two_clusters(frame):
    assert_same_rows(
        compute_silhouettes(
            frame(LABELLED_POINT_SCHEMA, [(7, [1.0]), (7, [2.0])]), "label", "point"
        ),
        [(7, 2, None)],
    )
    assert compute_silhouettes(frame(LABELLED_POINT_SCHEMA), "label", "point").isEmpty()
