"""Gradient-boosted trees and isotonic calibration for in-memory samples of a few megabytes.

At this size, distributed training is dominated by overhead: hundreds of jobs, each with its own
broadcast. Trees are *oblivious*: all nodes at a level share one split, so the split outcomes form
the bits of the leaf index.
"""

from dataclasses import dataclass

import numpy as np

NUM_TREES = 40
TREE_DEPTH = 3
LEARNING_RATE = 0.25

# L2 regularization, added to each leaf's Hessian sum to shrink its value toward zero.
_L2_PENALTY = 2.0
_MAX_BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble with a split feature and threshold per level, and additive log odds per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def chances(self, samples: np.ndarray) -> np.ndarray:
        """Predict the uncalibrated probability of label 1 for each sample."""
        log_odds = np.zeros(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            log_odds += leaves[
                (samples[:, features] > thresholds) @ (1 << np.arange(len(features)))
            ]
        return _logistic(log_odds)


def fit_trees(samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Minimize logistic loss with one Newton step per tree. Both classes must be present."""
    bin_edges = np.array([_candidate_thresholds(values) for values in samples.T])
    binned = np.array(
        [edges.searchsorted(values) for edges, values in zip(bin_edges, samples.T)]
    )
    prior = np.log(labels.mean() / (1 - labels.mean()))
    log_odds, trees = np.full(len(samples), prior), []
    for _ in range(NUM_TREES):
        probs = _logistic(log_odds)
        residuals, hessians = labels - probs, probs * (1 - probs)
        leaf_ids, features, thresholds = np.zeros(len(samples), np.intp), [], []
        for level in range(TREE_DEPTH):
            gains = [
                _split_gains(
                    leaf_ids * _MAX_BINS + bins, 1 << level, residuals, hessians
                )
                for bins in binned
            ]
            feature, split_bin = divmod(np.argmax(gains), _MAX_BINS - 1)
            leaf_ids |= (binned[feature] > split_bin) << level
            features.append(feature)
            thresholds.append(bin_edges[feature, split_bin])
        residual_sums, hessian_sums = (
            np.bincount(leaf_ids, values, 1 << TREE_DEPTH)
            for values in (residuals, hessians)
        )
        leaf_values = LEARNING_RATE * residual_sums / (hessian_sums + _L2_PENALTY)
        log_odds += leaf_values[leaf_ids]
        trees.append((features, thresholds, leaf_values + prior / NUM_TREES))
    return BoostedTrees(*map(np.array, zip(*trees)))


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression with the pool adjacent violators algorithm (PAVA).

    Returns ascending scores and their positive rates. Each pool is represented by its mean score,
    so interpolation preserves the ranking within the pool.
    """
    unique_scores, group_ids, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools = []
    for count, score_sum, positives in zip(
        counts, counts * unique_scores, np.bincount(group_ids, labels)
    ):
        while pools and pools[-1][2] * count >= positives * pools[-1][0]:
            count, score_sum, positives = np.add(
                (count, score_sum, positives), pools.pop()
            )
        pools.append((count, score_sum, positives))
    counts, score_sums, positives = np.array(pools).T
    return score_sums / counts, positives / counts


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, evenly spaced by rank."""
    distinct = np.unique(values)
    midpoints = (distinct + np.append(distinct[1:], distinct[-1])) / 2
    return midpoints[np.linspace(0, len(midpoints) - 1, _MAX_BINS - 1).astype(int)]


def _split_gains(
    leaf_bin_ids: np.ndarray,
    num_leaves: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Compute the gain of each candidate split of one feature, summed over all leaves."""
    cum_residuals, cum_hessians = (
        np.bincount(leaf_bin_ids, values, num_leaves * _MAX_BINS)
        .reshape(num_leaves, _MAX_BINS)
        .cumsum(axis=1)
        for values in (residuals, hessians)
    )
    left_gain = cum_residuals**2 / (cum_hessians + _L2_PENALTY)
    right_gain = (cum_residuals[:, -1:] - cum_residuals) ** 2 / (
        cum_hessians[:, -1:] - cum_hessians + _L2_PENALTY
    )
    return (left_gain + right_gain).sum(axis=0)[:-1]


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
