"""Newton's method for three-class logistic regression.

MLlib fits one model per call, in about forty passes over the data. The sums used here are additive
across partitions and reach the same optimum in four or five passes, which any number of models can share.
"""

import sys
from itertools import combinations

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_CLASSES = 3
MAX_ITERATIONS = 1000
_CLASS_PAIRS = list(combinations(range(N_CLASSES), 2))
_STEP_TOLERANCE = 1e-4
_EPSILON = 1e-12


def deviations(variances: np.ndarray, mins: np.ndarray, maxs: np.ndarray) -> np.ndarray:
    """Return standard deviations, using 1 for features that are constant up to floating-point error."""
    return np.where(maxs - mins > np.abs(maxs) * _EPSILON, np.sqrt(variances), 1.0)


def build_design_matrix(
    feature_matrix: np.ndarray, means: np.ndarray, stddevs: np.ndarray
) -> np.ndarray:
    """Standardise the features (one per matrix row) and append a row of ones for the intercept."""
    return np.vstack(
        [
            (feature_matrix - means[:, None]) / stddevs[:, None],
            np.ones(feature_matrix.shape[1]),
        ]
    )


def compute_loss_sums(
    design_matrix: np.ndarray, labels: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Return a batch's log loss, gradient and Hessian blocks as one vector that can be summed across batches."""
    logits = coefficients[:, :-1] @ design_matrix[:-1] + coefficients[:, -1:]
    logits -= logits.max(axis=0)
    exp_logits = np.exp(logits)
    normalizers = exp_logits.sum(axis=0)
    probs = exp_logits / normalizers
    one_hot_labels = labels == np.arange(N_CLASSES)[:, None]
    loss = np.log(normalizers).sum() - logits[one_hot_labels].sum()
    gradient = (probs - one_hot_labels) @ design_matrix.T
    hessian_blocks = [
        (design_matrix * (probs[a] * probs[b])) @ design_matrix.T
        for a, b in _CLASS_PAIRS
    ]
    return np.concatenate([[loss], gradient.ravel(), np.ravel(hessian_blocks)])


class NewtonSolver:
    """Solver for one model. Call ``advance`` with ``compute_loss_sums`` at the current ``coefficients`` until ``done``.

    ``coefficients`` has one row per class, with the intercept last. A class without training rows
    keeps an intercept of negative infinity, and therefore a probability of 0.
    """

    def __init__(self, class_counts: np.ndarray, n_features: int, penalty: float = 1.0):
        self.coefficients = np.zeros((N_CLASSES, n_features + 1))
        with np.errstate(divide="ignore"):
            self.coefficients[:, -1] = np.log(class_counts / class_counts.sum())
        self.done = False
        self._penalty = penalty
        self._least_loss = np.inf
        self._step = np.zeros_like(self.coefficients)
        self._iterations = 0

    def advance(self, loss_sums: np.ndarray) -> None:
        """Take a Newton step, or backtrack by half of the previous step if it increased the loss."""
        weights = self.coefficients[:, :-1]
        loss = loss_sums[0] + self._penalty * (weights**2).sum() / 2
        if loss > self._least_loss * (1 + _EPSILON):
            self._step = self._step / 2
            self.coefficients = self.coefficients - self._step
        else:
            self._least_loss, self._step = loss, self._newton_step(loss_sums, weights)
            self.coefficients = self.coefficients + self._step
        self._iterations += 1
        self.done = (
            np.abs(self._step).max() < _STEP_TOLERANCE
            or self._iterations >= MAX_ITERATIONS
        )

    def _newton_step(self, loss_sums: np.ndarray, weights: np.ndarray) -> np.ndarray:
        shape = self.coefficients.shape
        size = self.coefficients.size
        gradient = loss_sums[1 : size + 1].reshape(shape).copy()
        gradient[:, :-1] += self._penalty * weights
        hessian = np.diag(
            np.tile([self._penalty] * weights.shape[1] + [0.0], N_CLASSES)
        )
        identity = np.eye(N_CLASSES)
        for (a, b), block in zip(
            _CLASS_PAIRS, loss_sums[size + 1 :].reshape(-1, shape[1], shape[1])
        ):
            hessian += np.kron(
                np.outer(identity[a] - identity[b], identity[a] - identity[b]), block
            )
        # Adding a constant to all intercepts does not change the loss, so the Hessian is singular by design.
        return -np.linalg.lstsq(hessian, gradient.ravel(), rcond=_EPSILON)[0].reshape(
            shape
        )


def fit_in_memory(feature_matrix: np.ndarray, labels: np.ndarray) -> dict[str, list]:
    """Fit a model within a single task and return its ``means``, ``deviations`` and ``coefficients``."""
    means = feature_matrix.mean(axis=1)
    stddevs = deviations(
        feature_matrix.var(axis=1),
        feature_matrix.min(axis=1),
        feature_matrix.max(axis=1),
    )
    design_matrix = build_design_matrix(feature_matrix, means, stddevs)
    solver = NewtonSolver(np.bincount(labels, minlength=N_CLASSES), len(feature_matrix))
    while not solver.done:
        solver.advance(compute_loss_sums(design_matrix, labels, solver.coefficients))
    params = {
        "means": means,
        "deviations": stddevs,
        "coefficients": solver.coefficients,
    }
    return {name: array.tolist() for name, array in params.items()}
