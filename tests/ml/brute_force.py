"""Brute-force reference implementations of model evaluation metrics."""

import numpy as np


def pairwise_silhouettes(
    labels: np.ndarray, points: np.ndarray
) -> list[tuple[int, int, float]]:
    """Return (label, size, mean silhouette) per cluster from pairwise squared distances. Needs two or more clusters."""
    distances = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    cluster_masks = {int(label): labels == label for label in set(labels)}

    def compute_silhouette(index: int) -> float:
        own_mask = cluster_masks[labels[index]]
        a = distances[index, own_mask].sum() / max(own_mask.sum() - 1, 1)
        b = min(
            distances[index, mask].mean()
            for mask in cluster_masks.values()
            if mask is not own_mask
        )
        return (b - a) / max(a, b) if own_mask.sum() > 1 and max(a, b) > 0 else 0.0

    scores = np.array([compute_silhouette(index) for index in range(len(labels))])
    return [
        (label, int(mask.sum()), float(scores[mask].mean()))
        for label, mask in cluster_masks.items()
    ]


def weighted_precision_and_f1(labels, predictions) -> tuple[float, float]:
    """Return precision and F1 for the labels 0 and 1, weighted by class frequency."""
    labels, predictions = np.broadcast_arrays(labels, predictions)
    precision = f1 = 0.0
    for label in (0, 1):
        actual = labels == label
        predicted = predictions == label
        if true_positives := (actual & predicted).sum():
            precision += actual.mean() * true_positives / predicted.sum()
            f1 += actual.mean() * 2 * true_positives / (actual.sum() + predicted.sum())
    return precision, f1
