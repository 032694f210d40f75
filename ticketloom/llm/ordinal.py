"""Cumulative-link ordinal regression on sparse binary features.

A row's *margin* is the sum of its feature weights, and the probability that its label is above the
k-th class is sigmoid(margin - threshold k). The thresholds are increasing and share the same weights,
so these probabilities are consistent (McCullagh, "Regression Models for Ordinal Data", 1980).
"""

import math
import warnings

import numpy as np

from ticketloom.llm.arrays import lengths_to_offsets, parent_indices

MAX_PASSES = 40

_MAX_SWEEPS = 10
_TOLERANCE = 1e-3
_STRONG_EVIDENCE = 5


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function. Infinite inputs are supported."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def _damped_newton_step(gradient: float, hessian: float) -> float:
    """Return a Newton step, damped so that it cannot overshoot on a logistic loss."""
    return -math.copysign(math.log1p(abs(gradient) / max(hessian, 1e-9)), gradient)


class _CoordinateDescent:
    """Coordinate descent on the negative log-likelihood. ``cuts`` holds the thresholds, padded with -inf and +inf."""

    def __init__(self, ranks: np.ndarray, feature_count: int):
        cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
        self.cuts = np.concatenate([[-np.inf], np.log(cdf / (1 - cdf)), [np.inf]])
        self.ranks = ranks
        self.margins = np.zeros(len(ranks))
        self.weights = np.zeros(feature_count)

    def derivatives(self, rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and second derivatives of each row's loss with respect to its margin."""
        ranks = self.ranks[rows]
        margins = self.margins[rows]
        lower_cdf = sigmoid(self.cuts[ranks] - margins)
        upper_cdf = sigmoid(self.cuts[ranks + 1] - margins)
        return 1 - lower_cdf - upper_cdf, lower_cdf * (1 - lower_cdf) + upper_cdf * (
            1 - upper_cdf
        )

    def move_weight(self, feature: int, rows: np.ndarray, penalty: float) -> float:
        """Update one feature weight, clipping at zero if its sign would flip. Return the absolute step size."""
        gradient, hessian = (values.sum() for values in self.derivatives(rows))
        old_weight = self.weights[feature]
        gradient += (
            math.copysign(penalty, old_weight)
            if old_weight
            else -min(max(gradient, -penalty), penalty)
        )
        step = _damped_newton_step(gradient, hessian)
        if old_weight * (old_weight + step) < 0:
            step = -old_weight
        self.weights[feature] += step
        self.margins[rows] += step
        return abs(step)

    def move_cut(self, index: int) -> float:
        """Update one threshold, moving at most halfway to an adjacent one. Return the absolute step size."""
        prev_cut, cut, next_cut = self.cuts[index - 1 : index + 2]
        lower_probs, upper_probs = (
            sigmoid(cut - self.margins[self.ranks == rank])
            for rank in (index - 1, index)
        )
        lower_barrier, upper_barrier = (
            1 / math.expm1(min(gap, 700)) for gap in (cut - prev_cut, next_cut - cut)
        )
        gradient = (lower_probs - 1 - lower_barrier).sum() + (
            upper_probs + upper_barrier
        ).sum()
        hessian = sum(
            (probs * (1 - probs) + barrier * (1 + barrier)).sum()
            for probs, barrier in (
                (lower_probs, lower_barrier),
                (upper_probs, upper_barrier),
            )
        )
        step = min(
            max(_damped_newton_step(gradient, hessian), (prev_cut - cut) / 2),
            (next_cut - cut) / 2,
        )
        self.cuts[index] += step
        return abs(step)


def _penalty_factors(gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    """Compute the adaptive lasso penalty factor for each feature.

    The factor is 1 when a feature's univariate score statistic equals the largest expected from noise,
    and lower for stronger features. With a uniform penalty, informative features that co-occur would
    share a single weight, and a row with just one of them would be missed (Zou, "The Adaptive Lasso", 2006).
    """
    score_ratios = (
        gradients**2 / np.maximum(hessians, 1e-9) / (2 * math.log(len(gradients) + 2))
    )
    return np.clip(score_ratios, 1e-3, _STRONG_EVIDENCE) ** -2


def fit_ordinal(
    offsets: np.ndarray,
    features: np.ndarray,
    ranks: np.ndarray,
    penalty: float,
    max_passes: int = MAX_PASSES,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds that minimise the loss plus an L1 ``penalty`` on the weights.

    Row i has the distinct features ``features[offsets[i]:offsets[i + 1]]`` and the ordinal label ``ranks[i]``.
    Every rank from 0 to the maximum must occur. The penalty keeps most weights at zero, so each pass
    computes all gradients once, then updates only an active set of features that have a nonzero weight
    or whose absolute gradient exceeds their penalty. If the fit has not converged after ``max_passes``,
    the current estimates are returned with a RuntimeWarning.
    """
    n_features = int(features.max(initial=-1)) + 1
    rows = parent_indices(offsets)
    solver = _CoordinateDescent(ranks, n_features)
    freqs = np.bincount(features, minlength=n_features)
    delta = math.inf
    initial_derivs = (
        np.bincount(features, values[rows], n_features)
        for values in solver.derivatives(slice(None))
    )
    penalties = penalty * _penalty_factors(*initial_derivs)
    for passes in range(max_passes + 1):
        gradients = np.bincount(
            features, solver.derivatives(slice(None))[0][rows], n_features
        )
        is_active = solver.weights != 0
        candidates = np.flatnonzero(~is_active & (np.abs(gradients) > penalties))
        if not len(candidates) and delta < _TOLERANCE:
            break
        if passes == max_passes:
            details = f"its last step was {delta:.2g}, and {len(candidates)} more features deserve a weight"
            warnings.warn(
                f"the fit did not converge in {passes} passes: {details}",
                RuntimeWarning,
                stacklevel=2,
            )
            break
        priorities = np.abs(gradients[candidates]) / penalties[candidates]
        is_active[
            candidates[
                np.argsort(-priorities, kind="stable")[: max(64, is_active.sum())]
            ]
        ] = True

        active, entries = np.flatnonzero(is_active), np.flatnonzero(is_active[features])
        rows_by_feature = rows[entries[np.argsort(features[entries], kind="stable")]]
        columns = np.split(rows_by_feature, lengths_to_offsets(freqs[active])[1:-1])
        for _ in range(_MAX_SWEEPS):
            steps = [
                solver.move_weight(feature, col, penalties[feature])
                for feature, col in zip(active, columns)
            ]
            steps += [
                solver.move_cut(index) for index in range(1, len(solver.cuts) - 1)
            ]
            delta = max(steps, default=0)
    return solver.weights, solver.cuts[1:-1]
