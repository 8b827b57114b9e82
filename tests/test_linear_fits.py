"""Tests that linear models are fitted without shuffling or copying the training data."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from barcast.models.classifiers import CLASSIFIERS
from barcast.models.fitting import fit_each, training_set
from barcast.models.preprocessing import Preprocessing
from barcast.models.rotation import principal_axes
from tests import brute_force
from tests.fits import FEATURE_NAMES, run_and_count_jobs, make_training_set


def test_logistic_fit_converges_within_five_jobs(spark):
    training = make_training_set(spark)
    model, n_jobs = run_and_count_jobs(
        spark, lambda: training.fit(CLASSIFIERS["logistic"])
    )
    pdf = training.rows.toPandas()
    optimum = brute_force.logistic_optimum(
        pdf[FEATURE_NAMES].to_numpy(), pdf.label.to_numpy()
    )
    assert [model.intercept, *model.weights] == pytest.approx(optimum, abs=1e-7)
    assert n_jobs <= 5


@pytest.mark.parametrize("name", ["logistic", "linear_svm"])
def test_linear_fits_do_not_repartition_or_checkpoint(spark, monkeypatch, name):
    for method in ("repartition", "checkpoint"):
        monkeypatch.setattr(type(spark.range(1)), method, None)
    assert make_training_set(spark).fit(CLASSIFIERS[name]).weights[0] > 0.5


def test_overlapping_logistic_fits_share_scans(spark):
    df = make_training_set(spark).rows.withColumn(
        "x3", expr("IF(id % 50 = 0, NULL, x3)")
    )
    logistic = CLASSIFIERS["logistic"]
    predicates = ["id < 900", "label = 1", "id < 3000", "id < 0"]
    conditions = [expr(predicate) for predicate in predicates]
    training_sets = []
    for n, condition in enumerate(conditions):
        preprocessing = Preprocessing(
            [FEATURE_NAMES[n + 1], "x0"], [0.1 * n, 0.3], [1.0 + n, 2.0], [-2.0, 2.0]
        )
        training_sets.append(training_set(df.where(condition), ["id"], preprocessing))
    models, n_jobs = run_and_count_jobs(
        spark, lambda: fit_each(logistic, df, conditions, training_sets)
    )
    assert n_jobs <= 5
    for model, training in zip(models, training_sets, strict=True):
        baseline_model = training.fit(logistic)
        expected = [baseline_model.intercept, *baseline_model.weights]
        assert [model.intercept, *model.weights] == pytest.approx(expected, abs=1e-12)


def test_principal_axes_use_one_pass_and_drop_zero_variance_components(spark):
    inputs = make_training_set(spark).rows.selectExpr(
        "array(x0 + 1, x0 + 1, x0 + 3 * x1, 2D) AS inputs"
    )
    axes, n_jobs = run_and_count_jobs(spark, lambda: principal_axes(inputs))
    expected = np.linalg.svd(np.cov(np.stack(inputs.toPandas().inputs).T))[0][:, :2]
    assert n_jobs == 1
    np.testing.assert_allclose(abs(axes.T @ expected), np.eye(2), atol=1e-10)
