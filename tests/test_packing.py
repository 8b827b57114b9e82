"""Tests that histograms of packed bins exactly match histograms computed per feature."""

import numpy as np
import pytest

from barcast.models.packing import PackedBins


@pytest.mark.parametrize("bits", [1, 5, 8])
@pytest.mark.parametrize("n_rows", [0, 300, 40_000])
def test_packed_histograms_match_per_feature_histograms(bits, n_rows):
    rng = np.random.default_rng(1)
    bins = rng.integers(2**bits, size=(7, n_rows), dtype=np.uint8)
    values = rng.integers(-(2**23), 2**23, size=n_rows)
    expected = [
        [np.bincount(feature_bins, weights, 2**bits) for feature_bins in bins]
        for weights in (None, values)
    ]
    packed = PackedBins.of(bins, bits)
    np.testing.assert_array_equal(packed.histograms(values), expected)
    np.testing.assert_array_equal(
        [packed.feature(feature) for feature in range(7)], bins
    )


@pytest.mark.parametrize("value", [-(2**23), 2**23])
def test_bin_with_many_extreme_values_does_not_overflow(value):
    n_rows = 2**20 + 5
    histograms = PackedBins.of(np.full((1, n_rows), 255), 8).histograms(
        np.full(n_rows, value)
    )
    assert histograms[:, 0, 255].tolist() == [n_rows, n_rows * value]


@pytest.mark.parametrize("bits", [1, 5, 8])
@pytest.mark.parametrize(
    ("n_rows", "n_groups"), [(0, 2), (300, 1), (9000, 300), (2**19 + 9, 3)]
)
def test_grouped_histograms_match_per_group_histograms(bits, n_rows, n_groups):
    rng = np.random.default_rng(1)
    packed = PackedBins.of(
        rng.integers(2**bits, size=(7, n_rows), dtype=np.uint8), bits
    )
    groups = rng.integers(n_groups, size=n_rows)
    values = rng.integers(-99, 99, size=n_rows)
    indices_by_group = ((groups == group).nonzero()[0] for group in range(n_groups))
    expected = np.stack(
        [
            packed.take(indices).histograms(values[indices])
            for indices in indices_by_group
        ],
        axis=1,
    )
    np.testing.assert_array_equal(
        packed.histograms_by(groups, n_groups, values), expected
    )


@pytest.mark.parametrize("bits", [1, 5, 8])
def test_packed_bin_comparisons_match_unpacked(bits):
    bins = np.random.default_rng(1).integers(2**bits, size=(17, 2000), dtype=np.uint8)
    packed = PackedBins.of(bins, bits)
    for last_bin in range(2**bits):
        actual = [packed.at_most(feature, last_bin) for feature in range(17)]
        np.testing.assert_array_equal(actual, bins <= last_bin)
