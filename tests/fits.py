"""Synthetic training data with a known signal, and helpers for fitting classifiers on it."""

from collections.abc import Callable
from dataclasses import replace
from uuid import uuid4

import numpy as np

from barcast.models.classifiers import CLASSIFIERS, Classifier
from barcast.models.fitting import TrainingSet, training_set
from barcast.models.preprocessing import Preprocessing
from barcast.sources.scratch import materialize

FEATURE_NAMES = [f"x{i}" for i in range(5)]


def make_training_set(spark, n_rows: int = 4000) -> TrainingSet:
    feature_exprs = (
        f"randn({100 * i}) AS {name}" for i, name in enumerate(FEATURE_NAMES)
    )
    df = spark.range(0, n_rows, 1, 4).selectExpr("id", *feature_exprs)
    df = materialize(
        df.selectExpr("*", "int(x0 + 2 * x1 * x2 + randn(900) > 0.5) AS label")
    )
    return training_set(df, ["id"], Preprocessing(FEATURE_NAMES, [0.0] * 5, [1.0] * 5))


def with_settings(name: str, **params) -> Classifier:
    base = CLASSIFIERS[name]
    return replace(base, build=lambda *args: base.build(*args).setParams(**params))


def predict_margins(model, training: TrainingSet) -> np.ndarray:
    return model.score(training.rows).toArrow().sort_by("id")["margin"].to_numpy()


def repartition_training_set(training: TrainingSet) -> TrainingSet:
    return replace(training, rows=training.rows.repartition(7))


def run_and_count_jobs[Result](spark, func: Callable[[], Result]) -> tuple[Result, int]:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        return func(), len(sc.statusTracker().getJobIdsForGroup(job_group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
