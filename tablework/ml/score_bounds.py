"""Upper bounds on dot products for groups of candidates. Depends only on NumPy.

Candidates are centred and whitened. A group with similar directions and norms then fits in a narrow bounding cone,
as in Ram and Gray (2012), which most queries can prune.
The bounds are valid for any grouping; a good grouping makes them tight.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Frame:
    """A whitening transform where q . x = q . centre + the dot product of `of_queries(q)` and `of_candidates(x)`."""

    centre: np.ndarray
    shape: np.ndarray

    @classmethod
    def around(cls, candidates: np.ndarray) -> "Frame":
        centre = candidates.mean(axis=0)
        covariance = (candidates - centre).T @ (candidates - centre) / len(candidates)
        ridge = 1e-6 * np.trace(covariance) or 1.0
        return cls(centre, np.linalg.cholesky(covariance + ridge * np.eye(len(centre))))

    def of_candidates(self, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return to_polar((candidates - self.centre) @ np.linalg.inv(self.shape).T)

    def of_queries(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return to_polar(queries @ self.shape)


def to_polar(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit direction and L2 norm of each vector. Zero vectors get an arbitrary fixed direction."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    default_directions = np.full(vectors.shape, vectors.shape[1] ** -0.5)
    return (
        np.divide(vectors, norms, out=default_directions, where=norms > 0),
        norms[:, 0],
    )


@dataclass(frozen=True)
class Cells:
    """A PCA tree that partitions candidates by direction and norm.

    Each node splits at the median of its first principal component. Node i has children 2i and 2i+1.
    """

    normals: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, directions: np.ndarray, norms: np.ndarray, n_cells: int) -> "Cells":
        """Fit a tree that splits the candidates roughly evenly into at least `n_cells` cells."""
        n_nodes = 1 << (n_cells - 1).bit_length()
        points = _polar_features(directions, norms)
        normals = np.zeros((n_nodes, points.shape[1]))
        thresholds = np.zeros(n_nodes)
        members = {1: points}
        for node in range(1, n_nodes):
            if len(subset := members.pop(node, ())):
                centred = subset - subset.mean(axis=0)
                normals[node] = np.linalg.eigh(centred.T @ centred)[1][:, -1]
                thresholds[node] = np.median(projections := subset @ normals[node])
                members[2 * node], members[2 * node + 1] = (
                    subset[projections <= thresholds[node]],
                    subset[projections > thresholds[node]],
                )
        return cls(normals, thresholds)

    def of(self, directions: np.ndarray, norms: np.ndarray) -> np.ndarray:
        points = _polar_features(directions, norms)
        node = np.ones(len(norms), np.int64)
        for _ in range(len(self.cuts).bit_length() - 1):
            node = 2 * node + (
                np.einsum("ij,ij->i", points, self.normals[node]) > self.cuts[node]
            )
        return node - len(self.cuts)

    def axes(self, directions: np.ndarray, cell_ids: np.ndarray) -> np.ndarray:
        """Return the mean direction of each cell as a unit vector."""
        return to_polar(
            np.column_stack(
                [
                    np.bincount(cell_ids, coords, len(self.cuts))
                    for coords in directions.T
                ]
            )
        )[0]


def _polar_features(directions: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return np.column_stack([directions, norms / np.sqrt(directions.shape[1])])


@dataclass(frozen=True)
class Cones:
    """A bounding cone per group: its axis, its members' minimum cosine to that axis, and their min and max norms."""

    frame: Frame
    axes: np.ndarray
    least_cosine: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return score upper bounds of shape (n_groups, n_queries), with a margin for floating-point error."""
        directions, norms = self.frame.of_queries(queries)
        axis_cos, min_cos = (
            np.clip(cosine, -1, 1)
            for cosine in (self.axes @ directions.T, self.least_cosine[:, None])
        )
        axis_cos = np.minimum(axis_cos, min_cos)
        cos_bound = (
            axis_cos * min_cos + np.sqrt((1 - axis_cos**2) * (1 - min_cos**2)) + 1e-6
        )
        centre_scores = queries @ self.frame.centre
        max_projection = np.maximum(
            cos_bound * self.shortest[:, None], cos_bound * self.longest[:, None]
        )
        return max_projection * norms + (centre_scores + 1e-9 * np.abs(centre_scores))
