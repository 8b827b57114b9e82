"""Tests for Gini decision trees and random forests trained on binned blocks."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from barcast.models import forest, histograms
from tests.fits import (
    FEATURE_NAMES,
    predict_margins,
    make_training_set,
    repartition_training_set,
    with_settings,
)


def test_bootstrap_counts_are_independent_with_unit_mean():
    row_hashes, salts = np.split(
        np.random.default_rng(1).integers(2**64, size=100_006, dtype="u8"), [-6]
    )
    counts = np.array(
        [
            forest._bootstrap_counts(row_hashes, salt, forest._poisson_quantiles())
            for salt in salts
        ]
    )
    np.testing.assert_allclose(counts.mean(axis=1), 1, atol=0.02)
    np.testing.assert_allclose((counts == 0).mean(axis=1), np.exp(-1), atol=0.01)
    np.testing.assert_allclose(np.cov(counts), np.eye(6), atol=0.03)


def test_forest_approximates_mllib_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    training = make_training_set(spark)
    classifier = with_settings("random_forest", numTrees=60)
    custom_margins = predict_margins(training.fit(classifier), training)
    mllib_margins = predict_margins(
        training.fit(replace(classifier, solver=None)), training
    )
    assert np.corrcoef(custom_margins, mllib_margins)[0, 1] > 0.98
    assert custom_margins.mean() / 60 == pytest.approx(
        mllib_margins.mean() / 60, abs=0.01
    )
    monkeypatch.setattr(histograms, "_LEAST_PARTITION_ROWS", 400)
    np.testing.assert_array_equal(
        predict_margins(repartition_training_set(training).fit(classifier), training),
        custom_margins,
    )


@pytest.mark.parametrize("n_rows", [2, 40])
def test_forest_handles_constant_features_and_empty_bootstrap_samples(spark, n_rows):
    training = make_training_set(spark, n_rows)
    constant_df = training.rows.withColumns(
        dict.fromkeys(FEATURE_NAMES, lit(1.0)) | {"label": col("id") % 2}
    )
    training = replace(
        training, rows=constant_df, label_counts={0: n_rows // 2, 1: n_rows // 2}
    )
    model = training.fit(with_settings("random_forest"))
    assert (
        model.fitted.totalNumNodes == 120
        and np.isfinite(predict_margins(model, training)).all()
    )


def test_decision_tree_matches_mllib(spark):
    training = make_training_set(spark)
    classifier = with_settings("decision_tree", maxDepth=4)
    custom_model = training.fit(classifier)
    mllib_model = training.fit(replace(classifier, solver=None))
    assert classifier.solver is forest.fit_tree
    np.testing.assert_array_equal(
        predict_margins(custom_model, training), predict_margins(mllib_model, training)
    )
    importances = (
        model.fitted.featureImportances.toArray()
        for model in (custom_model, mllib_model)
    )
    np.testing.assert_allclose(*importances, atol=1e-12)
