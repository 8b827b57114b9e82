"""Tests that gradient boosting folds train concurrently when their binned rows fit in the cache."""

from threading import Barrier

import numpy as np
from pyspark.sql.functions import col

from barcast.models import fitting
from tests.fits import predict_margins, make_training_set, with_settings


def test_boosted_folds_run_concurrently_when_cache_fits_only_one_unbinned_copy(
    spark, monkeypatch
):
    full_training = make_training_set(spark)
    shallow_classifier = with_settings("gradient_boosting", maxIter=2)
    conditions = [col("id") < end for end in (0, 1500, 3000)]
    folds = [
        fitting.training_set(
            full_training.rows.filter(condition),
            full_training.key,
            full_training.preprocessing,
        )
        for condition in conditions
    ]
    expected = [
        predict_margins(fold.fit(shallow_classifier), full_training) for fold in folds
    ]
    start_barrier = Barrier(len(folds), timeout=20)
    original_fit = fitting.TrainingSet.fit

    def fit_after_barrier(training, classifier):
        start_barrier.wait()
        assert training.shares_cores
        return original_fit(training, classifier)

    monkeypatch.setattr(fitting, "_CACHED_ROWS_PER_CORE", 500)
    monkeypatch.setattr(fitting.TrainingSet, "fit", fit_after_barrier)
    assert fitting.fit_parallelism(spark, full_training.n_rows) == 1
    models = fitting.fit_each(shallow_classifier, full_training.rows, conditions, folds)
    np.testing.assert_array_equal(
        [predict_margins(model, full_training) for model in models], expected
    )
