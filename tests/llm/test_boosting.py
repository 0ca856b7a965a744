"""Tests for feature interactions in boosted trees and for isotonic calibration."""

import numpy as np
import pytest

from dialstar.llm.boosting import fit_isotonic, fit_trees


def test_trees_predict_feature_interaction_on_held_out_data():
    features = np.random.default_rng(0).random((3000, 4)) * [1, 1, 1, 0]
    labels = ((features[:, 0] > 0.3) & (features[:, 1] < 0.6)).astype(int)
    probabilities = fit_trees(features[:2000], labels[:2000]).chances(features[2000:])
    assert np.mean((probabilities > 0.5) == labels[2000:]) > 0.97


def test_isotonic_fit_pools_adjacent_violators_and_ties():
    scores = np.array([0.1, 0.2, 0.4, 0.6, 0.8, 0.8, 0.9])
    labels = np.array([0, 1, 0, 0, 0, 1, 1])
    knots, positive_rates = fit_isotonic(scores, labels)
    assert knots == pytest.approx([0.1, 0.4, 0.8, 0.9])
    assert positive_rates == pytest.approx([0, 1 / 3, 1 / 2, 1])
