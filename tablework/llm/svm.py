"""Linear support vector machines (SVMs) and one-vs-one multiclass classification."""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tablework.llm.logistic import fit_logistic, sigmoid


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float, max_epochs: int = 50
) -> np.ndarray:
    """Fit a linear SVM and return its weights, with the bias as the last element.

    Minimises `cost` times the squared hinge loss plus half the squared L2 norm of the weights and bias,
    using dual coordinate descent (Hsieh et al., 2008).
    """
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    damping = 0.5 / cost
    hessian_diag = (np.einsum("ij,ij->i", features, features) + 1 + damping).tolist()
    weights = np.zeros(features.shape[1], features.dtype)
    bias = 0.0
    duals = [0.0] * len(features)
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_delta = 0.0
        for i in rng.permutation(len(features)).tolist():
            gradient = (
                signs[i] * (float(features[i] @ weights) + bias)
                - 1
                + damping * duals[i]
            )
            if delta := max(-duals[i], -gradient / hessian_diag[i]):
                duals[i], bias = duals[i] + delta, bias + delta * signs[i]
                weights += delta * signs[i] * features[i]
                max_delta = max(max_delta, abs(delta))
        if max_delta < 0.005:
            break
    return np.append(weights, bias).astype(features.dtype)


def apply_platt_scaling(
    svm: np.ndarray, features: np.ndarray, is_positive: np.ndarray
) -> np.ndarray:
    """Rescale the SVM coefficients so that margins are log-odds, using the smoothed labels of Platt (1999)."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    labels = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    [slope] = fit_logistic(
        (features @ svm[:-1] + svm[-1])[:, None].astype(float),
        labels,
        np.ones(len(labels)),
    )
    return svm * max(float(slope), 1e-3)


@dataclass(frozen=True)
class OneVersusOne:
    """One-vs-one multiclass SVM classifier.

    `machines` has one row of coefficients per pair of `classes`, in `combinations` order. A positive margin
    is a vote for the first class of the pair.
    """

    classes: list[str]
    machines: np.ndarray

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each row, the index of the class with the most votes and its lowest pairwise probability.

        Ties are broken by that probability, then by class order.
        """
        log_odds = np.full(
            (len(features), len(self.classes), len(self.classes)), np.inf
        )
        if len(self.classes) > 1:
            first, second = zip(*combinations(range(len(self.classes)), 2))
            margins = features @ self.machines[:, :-1].T + self.machines[:, -1]
            log_odds[:, first, second], log_odds[:, second, first] = margins, -margins
        probabilities = sigmoid(log_odds.min(axis=2))
        predictions = ((log_odds > 0).sum(axis=2) + probabilities / 2).argmax(axis=1)
        return predictions, probabilities[np.arange(len(features)), predictions]
