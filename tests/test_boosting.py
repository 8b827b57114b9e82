"""Tests that gradient boosting on binned blocks builds the same trees as MLlib on unbinned rows."""

import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD

from barcast.models import boosting, histograms
from tests.fits import (
    predict_margins,
    make_training_set,
    repartition_training_set,
    with_settings,
)


def test_deep_trees_match_mllib(spark):
    training = make_training_set(spark)
    classifier = with_settings("boosted_deep", maxIter=3, minInstancesPerNode=30)
    custom_model = training.fit(classifier)
    mllib_model = training.fit(replace(classifier, solver=None))
    np.testing.assert_allclose(
        predict_margins(custom_model, training),
        predict_margins(mllib_model, training),
        atol=1e-6,
    )


def test_trees_are_independent_of_partitioning_and_checkpointing(spark, monkeypatch):
    training = make_training_set(spark)
    classifier = with_settings("boosted_deep", maxIter=4)
    expected = predict_margins(training.fit(classifier), training)
    monkeypatch.setattr(histograms, "_MOST_PARTITION_ROWS", 300)
    monkeypatch.setattr(histograms, "_LEAST_PARTITION_ROWS", 400)
    monkeypatch.setattr(boosting, "_MOST_HISTOGRAMS_COLLECTED", 4)
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 2)
    np.testing.assert_array_equal(
        predict_margins(repartition_training_set(training).fit(classifier), training),
        expected,
    )


def test_rejects_unsupported_solver_setting(spark):
    with pytest.raises(ValueError, match="subsamplingRate"):
        make_training_set(spark, 50).fit(
            with_settings("boosted_deep", subsamplingRate=0.5)
        )


def test_light_trees_match_mllib(spark):
    training = make_training_set(spark)
    classifier = with_settings("boosted_light", maxIter=3)
    custom_model = training.fit(classifier)
    mllib_model = training.fit(replace(classifier, solver=None))
    assert classifier.solver is boosting.fit_boosted
    np.testing.assert_allclose(
        predict_margins(custom_model, training),
        predict_margins(mllib_model, training),
        atol=1e-6,
    )


def test_shallow_trees_and_feature_importances_match_mllib(spark):
    training = make_training_set(spark)
    classifier = with_settings("gradient_boosting", maxIter=5)
    custom_model = training.fit(classifier)
    mllib_model = training.fit(replace(classifier, solver=None))
    assert classifier.solver is boosting.fit_boosted
    np.testing.assert_allclose(
        predict_margins(custom_model, training),
        predict_margins(mllib_model, training),
        atol=1e-6,
    )
    importances = (
        model.fitted.featureImportances.toArray()
        for model in (custom_model, mllib_model)
    )
    np.testing.assert_allclose(*importances, atol=1e-6)


def test_sharing_cores_builds_same_trees_with_half_the_tasks(spark, monkeypatch):
    training = make_training_set(spark)
    classifier = with_settings("boosted_deep", maxIter=2)
    task_counts, original_count = [], boosting._count

    def record_task_count(blocks, *args, **kwargs):
        task_counts.append(blocks.getNumPartitions())
        return original_count(blocks, *args, **kwargs)

    monkeypatch.setattr(histograms, "_LEAST_PARTITION_ROWS", 400)
    monkeypatch.setattr(boosting, "_count", record_task_count)
    baseline_model = training.fit(classifier)
    shared_cores_model = replace(training, shares_cores=True).fit(classifier)
    assert (task_counts[0], task_counts[-1]) == (8, 4)
    np.testing.assert_array_equal(
        predict_margins(shared_cores_model, training),
        predict_margins(baseline_model, training),
    )


def test_coarse_bins_are_packed_and_counted_three_features_per_code():
    bins = np.random.default_rng(1).integers(32, size=(15, 20_000), dtype=np.uint8)
    block = boosting._with_initial_targets(32, (np.ones(20_000, np.int8), None, bins))
    root_histograms = boosting._histograms(block, {}, [histograms.ROOT], 32)[:, 0]
    assert block["bins"].codes.shape == (5, 20_000)
    np.testing.assert_array_equal(
        root_histograms, [[np.bincount(feature_bins) for feature_bins in bins]] * 2
    )


@pytest.fixture
def cached(monkeypatch):
    """Record every RDD persisted during the test, in call order."""
    persisted_rdds, original_persist = [], RDD.persist

    def record_persist(rdd, level):
        persisted_rdds.append(rdd)
        return original_persist(rdd, level)

    monkeypatch.setattr(RDD, "persist", record_persist)
    return persisted_rdds


def test_each_tree_caches_margins_without_copying_rows(spark, cached):
    n_rows = 40_000
    make_training_set(spark, n_rows).fit(with_settings("boosted_deep", maxIter=3))
    _, *bytes_per_tree = (len(pickle.dumps(rdd.collect())) for rdd in cached)
    assert bytes_per_tree and max(bytes_per_tree) < 5 * n_rows


def test_margins_stay_aligned_with_rows_after_cache_eviction(
    spark, cached, monkeypatch
):
    training = make_training_set(spark)
    classifier = with_settings("gradient_boosting", maxIter=4)
    expected = predict_margins(training.fit(classifier), training)
    original_grow = boosting._grow

    def evict_cache_and_grow(*args):
        for rdd in cached:
            rdd.unpersist(blocking=True)
        original_grow(*args)

    monkeypatch.setattr(histograms, "_LEAST_PARTITION_ROWS", 2000)
    monkeypatch.setattr(boosting, "_BLOCK_ROWS", 500)
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting, "_grow", evict_cache_and_grow)
    np.testing.assert_array_equal(
        predict_margins(training.fit(classifier), training), expected
    )


@pytest.mark.parametrize("n_splits", [0, 1, 40, 400])
def test_leaf_value_lookup_matches_tree_traversal(n_splits):
    rng, splits, leaves = np.random.default_rng(1), {}, [histograms.ROOT]
    bins = rng.integers(32, size=(15, 2000), dtype=np.uint8)
    for _ in range(n_splits):
        node = leaves.pop(rng.integers(len(leaves)))
        splits[node] = (rng.integers(15), rng.integers(31))
        leaves += [2 * node, 2 * node + 1]
    leaf_values = {leaf: value for value, leaf in enumerate(leaves, 1) if value % 5}

    def traverse(row, node=histograms.ROOT):
        while node in splits:
            feature, last_bin = splits[node]
            node = 2 * node + int(row[feature] > last_bin)
        return leaf_values.get(node, 0)

    actual = histograms.lookup_leaf_values(
        splits, leaf_values, lambda feature, last_bin: bins[feature] <= last_bin, 2000
    )
    assert actual.tolist() == [traverse(row) for row in bins.T]
