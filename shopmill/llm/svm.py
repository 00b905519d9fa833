"""One-versus-one linear support vector machines over sparse features."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# A sparse vector: the indices and values of its non-zero features.
Features = tuple[np.ndarray, np.ndarray]

_COST = 2.0
_TOLERANCE = 0.1


@dataclass(frozen=True)
class OneVersusOne:
    """A multiclass classifier with one weight vector per pair of labels."""

    labels: list[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[str, Features]], n_features: int
    ) -> "OneVersusOne":
        labels = sorted({label for label, _ in examples})
        weights = np.zeros((math.comb(len(labels), 2), n_features), np.float32)
        for row, (positive, negative) in enumerate(combinations(labels, 2)):
            signs = {positive: 1.0, negative: -1.0}
            signed_examples = [
                (indices, signs[label] * x)
                for label, (indices, x) in examples
                if label in signs
            ]
            weights[row] = _fit_binary_svm(signed_examples, n_features)
        return cls(labels, weights)

    def predict(self, features: Features) -> tuple[str, float]:
        """Return the label with the most pairwise votes and its minimum margin (the tiebreaker)."""
        indices, values = features
        margins = (self.weights[:, indices] @ values).tolist()
        label_margins: dict[str, list[float]] = {
            label: [math.inf] for label in self.labels
        }
        for (positive, negative), margin in zip(
            combinations(self.labels, 2), margins, strict=True
        ):
            label_margins[positive].append(margin)
            label_margins[negative].append(-margin)
        best_label = max(
            label_margins,
            key=lambda label: (
                sum(m > 0 for m in label_margins[label]),
                min(label_margins[label]),
            ),
        )
        return best_label, min(label_margins[best_label])


def _fit_binary_svm(signed_examples: Sequence[Features], n_features: int) -> np.ndarray:
    """Fit a binary linear SVM with squared hinge loss and return its weights.

    Runs dual coordinate descent (Hsieh et al., ICML 2008) until every example's optimality
    violation is within tolerance. The problem is strongly convex, so it converges in a few passes.
    """
    weights = np.zeros(n_features)
    duals = [0.0] * len(signed_examples)
    ridge = 1 / (2 * _COST)
    hessian_diag = [float(values @ values) + ridge for _, values in signed_examples]
    rng = np.random.default_rng(0)
    max_violation = math.inf
    while max_violation > _TOLERANCE:
        max_violation = 0.0
        for i in rng.permutation(len(signed_examples)).tolist():
            indices, values = signed_examples[i]
            gradient = float(weights[indices] @ values) - 1 + ridge * duals[i]
            if step := max(-gradient / hessian_diag[i], -duals[i]):
                duals[i] += step
                weights[indices] += step * values
                max_violation = max(max_violation, abs(step) * hessian_diag[i])
    return weights
