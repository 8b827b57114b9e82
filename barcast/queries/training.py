"""Queries that train, benchmark and validate classifiers on the stored price bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from barcast.models.bundle import load_bundle
from barcast.models.classifiers import CLASSIFIERS
from barcast.models.experiment import holdout_by_position
from barcast.models.explain import native_importances
from barcast.plans import training as jobs
from barcast.plans.reports import rank_bundle_features
from barcast.plans.serving import answer_lookups
from barcast.sources.scratch import create_scratch_folder
from barcast.sources.tables import load

__all__ = [
    "fit_boosted_deep",
    "fit_boosted_light",
    "fit_decision_tree",
    "fit_gradient_boosting",
    "fit_linear_svm",
    "fit_logistic",
    "fit_mlp",
    "fit_random_forest",
    "importance_native",
    "model_benchmark",
    "model_bundle_round_trip",
    "next_bar_screen",
    "score_with_trained_bundle",
    "trained_bundle_importance",
    "training_run_by_time",
    "walk_forward_backtest",
    "walk_forward_validate",
]


def _prepare_bars_and_output(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, str]:
    return load(spark, sf_dir, "price_bars"), create_scratch_folder(spark)


def _predict_holdout(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    predictions = jobs.train_classifier(
        *_prepare_bars_and_output(spark, sf_dir), CLASSIFIERS[name]
    )
    return predictions.select("bar_id", "symbol", "label", "prediction")


def fit_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a class-balanced logistic regression and return its coefficients and objective."""
    return jobs.train_logistic(*_prepare_bars_and_output(spark, sf_dir))


def fit_decision_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return holdout predictions from a Gini decision tree of depth 8."""
    return _predict_holdout(spark, sf_dir, "decision_tree")


def fit_random_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return holdout predictions from a class-balanced random forest of 120 trees."""
    return _predict_holdout(spark, sf_dir, "random_forest")


def fit_gradient_boosting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return holdout predictions from 100 gradient-boosted trees of depth 3."""
    return _predict_holdout(spark, sf_dir, "gradient_boosting")


def fit_linear_svm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return holdout predictions from a linear support vector machine."""
    return _predict_holdout(spark, sf_dir, "linear_svm")


def fit_mlp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return holdout predictions from an MLP with hidden layers of 64 and 32 units."""
    return _predict_holdout(spark, sf_dir, "mlp")


def fit_boosted_deep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return holdout predictions from 200 boosted trees (depth 6, low learning rate)."""
    return _predict_holdout(spark, sf_dir, "boosted_deep")


def fit_boosted_light(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return holdout predictions from 200 boosted trees (depth 5, at least 20 rows per leaf)."""
    return _predict_holdout(spark, sf_dir, "boosted_light")


def model_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all eight classifiers by accuracy on the same holdout set."""
    return jobs.benchmark_classifiers(*_prepare_bars_and_output(spark, sf_dir))


def walk_forward_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the logistic model's per-fold and mean accuracy on five expanding-window folds."""
    scores = jobs.validate_classifier(
        *_prepare_bars_and_output(spark, sf_dir), CLASSIFIERS["logistic"]
    )
    return scores.select("fold", "train_rows", "test_rows", "accuracy", "mean_accuracy")


def walk_forward_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute out-of-sample signals and returns for a logistic model retrained five times."""
    backtest_df = jobs.backtest_walk_forward(
        *_prepare_bars_and_output(spark, sf_dir), CLASSIFIERS["logistic"]
    )
    return backtest_df.select(
        "bar_id",
        "symbol",
        "bar_time",
        "fold",
        "label",
        "next_ret",
        "prediction",
        "strategy_return",
    )


def training_run_by_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full training job without look-ahead bias.

    Returns a leaderboard with the best model's metrics.
    """
    return jobs.train_by_time(*_prepare_bars_and_output(spark, sf_dir))


def next_bar_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a logistic model and predict which symbols will close up on their next bar."""
    return jobs.screen_next_bar(
        *_prepare_bars_and_output(spark, sf_dir), CLASSIFIERS["logistic"]
    )


def importance_native(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the selected features by their importance in the gradient-boosted model."""
    bars, output = _prepare_bars_and_output(spark, sf_dir)
    model = jobs.fit_and_save(
        holdout_by_position(bars), output, CLASSIFIERS["gradient_boosting"]
    )
    return native_importances(spark, model)


def model_bundle_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return holdout predictions from a model before and after saving and reloading it.

    The reloaded model also scores the same rows as request feature vectors.
    """
    bars, output = _prepare_bars_and_output(spark, sf_dir)
    experiment = holdout_by_position(bars)
    fitted_model = jobs.fit_and_save(experiment, output, CLASSIFIERS["logistic"])
    loaded_model = load_bundle(spark, f"{output}/bundle")

    scored_df = fitted_model.score(experiment.test).withColumnRenamed(
        "prediction", "fitted"
    )
    scored_df = loaded_model.score(scored_df).withColumnRenamed("prediction", "loaded")
    passthrough_columns = ["bar_id", "label", "fitted", "loaded"]
    requests = scored_df.select(
        *passthrough_columns, array(*loaded_model.features).alias("features")
    )
    return (
        loaded_model.score_vectors(requests)
        .select(*passthrough_columns, "prediction")
        .toDF(
            "bar_id", "label", "prediction", "loaded_prediction", "request_prediction"
        )
    )


def score_with_trained_bundle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every ticker lookup with the saved bundle of the best of the eight classifiers."""
    bars, output = _prepare_bars_and_output(spark, sf_dir)
    best_model_name = (
        jobs.benchmark_classifiers(bars, output).filter("is_best").collect()[0].model
    )
    lookups = load(spark, sf_dir, "ticker_lookups")
    loaded_model = load_bundle(spark, f"{output}/bundle")
    responses = answer_lookups(lookups, bars, loaded_model, output)
    *leading_columns, prediction, signal = responses.columns
    return responses.select(
        *leading_columns, lit(best_model_name).alias("model"), prediction, signal
    )


def trained_bundle_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the benchmark and rank feature importances from its five saved tree models."""
    bars, output = _prepare_bars_and_output(spark, sf_dir)
    jobs.benchmark_classifiers(bars, output)
    return rank_bundle_features(spark, output, output)
