"""Jobs that fit, compare, validate and backtest classifiers."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, lit, when

from barcast.functions.price_csv import symbol_of
from barcast.models.bundle import Fitted, save_bundle
from barcast.models.classifiers import CLASSIFIERS, Classifier
from barcast.models.experiment import Experiment, holdout_by_position, holdout_by_time
from barcast.models.explain import logistic_coefficients
from barcast.operators.backtest import performance
from barcast.operators.cleaning import clip
from barcast.operators.features import labelled_dataset
from barcast.operators.recent import current_features
from barcast.plans.ingest import ingest_archives, read_folder
from barcast.plans.trials import compare, predict, walk_forward
from barcast.schemas import FILE_SERIES, MEMBER_SERIES, STORED_SERIES, SeriesSpec
from barcast.sources.tables import write_table
from barcast.sources.versions import VersionLog


def prepare_tables(bars: DataFrame, output: str) -> DataFrame:
    """Build model-ready tables of clipped, selected and standardized features.

    Writes ``train``, ``test`` and the ``preprocessing`` parameters that produced them.
    """
    return _write_prepared_splits(bars, STORED_SERIES, ["bar_id"], output)


def prepare_folder_tables(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Build model-ready tables directly from a folder of price files, one series per file.

    Writes the outputs of ``prepare_tables``, plus ``rejected_files``.
    """
    bars, _ = read_folder(spark, folder, output)
    id_cols = [
        "file_path",
        "line_no",
        symbol_of(col("file_path")).alias("symbol"),
        "bar_time",
    ]
    return _write_prepared_splits(bars, FILE_SERIES, id_cols, output)


def _write_prepared_splits(
    bars: DataFrame, series: SeriesSpec, id_cols: Sequence[str | Column], output: str
) -> DataFrame:
    """Write the preprocessed train and test splits. Both are empty if there are no train rows."""
    # Clip early: only clipped values are needed, and they use much less intermediate storage.
    experiment = holdout_by_position(clip(labelled_dataset(bars, series)), series)
    inputs = enumerate(experiment.preprocessing.inputs(), 1)
    columns = ["label", *(expr(sql).alias(f"z{slot}") for slot, sql in inputs)]

    def write_split(df: DataFrame, split: str) -> DataFrame:
        scaled_df = df.select(*id_cols, lit(split).alias("split"), *columns)
        return write_table(scaled_df, f"{output}/{split}")

    train_df = write_split(experiment.train, "train")
    test_df = write_split(experiment.test.filter(lit(not train_df.isEmpty())), "test")
    preprocessing_log = VersionLog(train_df.sparkSession, f"{output}/preprocessing")
    preprocessing_log.publish(asdict(experiment.preprocessing))
    return train_df.union(test_df)


def fit_and_save(experiment: Experiment, output: str, classifier: Classifier) -> Fitted:
    """Fit a classifier on the training set and save it as ``bundle``."""
    model = experiment.training_set().fit(classifier)
    save_bundle(experiment.train.sparkSession, model, f"{output}/bundle")
    return model


def train_classifier(
    bars: DataFrame,
    output: str,
    classifier: Classifier,
    train_sample: int | None = None,
) -> DataFrame:
    """Fit a classifier and generate predictions for the hold-out set.

    Writes ``bundle`` and ``predictions``.
    """
    experiment = holdout_by_position(bars, train_sample=train_sample)
    model = fit_and_save(experiment, output, classifier)
    return write_table(predict(experiment, model), f"{output}/predictions")


def train_logistic(
    bars: DataFrame, output: str, train_sample: int | None = None
) -> DataFrame:
    """Fit a logistic regression model and return its coefficients.

    Writes ``bundle`` and ``predictions``.
    """
    experiment = holdout_by_position(bars, train_sample=train_sample)
    training_set = experiment.training_set()
    model = training_set.fit(CLASSIFIERS["logistic"])
    save_bundle(bars.sparkSession, model, f"{output}/bundle")
    write_table(predict(experiment, model), f"{output}/predictions")
    return logistic_coefficients(model, training_set)


def screen_next_bar(
    bars: DataFrame,
    output: str,
    classifier: Classifier,
    train_sample: int | None = None,
) -> DataFrame:
    """Train on stored bars, then predict each symbol's next-bar signal from its last six months.

    Writes ``bundle`` and ``screen``.
    """
    latest_df = current_features(bars)
    model = fit_and_save(
        holdout_by_position(bars, train_sample=train_sample), output, classifier
    )
    screen_df = model.score(latest_df).select(
        "symbol", "bar_time", "close_price", "prediction", "signal"
    )
    return write_table(screen_df, f"{output}/screen")


def benchmark_classifiers(
    bars: DataFrame,
    output: str,
    classifiers: Mapping[str, Classifier] = CLASSIFIERS,
    train_sample: int | None = None,
) -> DataFrame:
    """Fit all classifiers on the same training set and rank them by hold-out accuracy.

    Writes ``bundles/<model>``, ``predictions/<model>`` and ``leaderboard``, and saves the best
    model as ``bundle``.
    """
    return compare(
        holdout_by_position(bars, train_sample=train_sample), output, classifiers
    ).leaderboard


def validate_classifier(
    bars: DataFrame,
    output: str,
    classifier: Classifier,
    train_sample: int | None = None,
) -> DataFrame:
    """Cross-validate on five expanding folds of the training set and return per-fold accuracy.

    Writes ``folds/<fold>/predictions`` and ``fold_scores``.
    """
    return walk_forward(
        holdout_by_position(bars, train_sample=train_sample), output, classifier
    ).scores


def backtest_walk_forward(
    bars: DataFrame,
    output: str,
    classifier: Classifier,
    train_sample: int | None = None,
) -> DataFrame:
    """Retrain on an expanding window and report strategy returns for each following period.

    Writes ``folds/<fold>/bundle``, ``folds/<fold>/predictions`` and ``fold_scores``.
    """
    experiment = holdout_by_time(bars, train_sample)
    return walk_forward(experiment, output, classifier, for_trading=True).predictions


def train_from_archives(
    spark: SparkSession,
    folder: str,
    output: str,
    classifiers: Mapping[str, Classifier] = CLASSIFIERS,
    rows_per_series: int | None = None,
    train_sample: int | None = None,
) -> DataFrame:
    """Ingest zipped price files, then compare, validate, backtest and save classifiers.

    The hold-out is split by position and the backtest uses same-bar returns, so its metrics do not
    reflect real trading performance; use ``train_by_time`` for that. Writes the outputs of
    ``ingest_archives``, ``benchmark_classifiers`` and ``validate_classifier``, plus ``report``.
    """
    bars = ingest_archives(spark, folder, output)
    experiment = holdout_by_position(bars, MEMBER_SERIES, rows_per_series, train_sample)
    return _run_training_pipeline(experiment, output, classifiers)


def train_by_time(
    bars: DataFrame,
    output: str,
    classifiers: Mapping[str, Classifier] = CLASSIFIERS,
    train_sample: int | None = None,
) -> DataFrame:
    """Compare, validate, backtest and save classifiers without look-ahead bias.

    The hold-out and folds are chronological, and the backtest uses next-bar returns. Writes the
    outputs of ``benchmark_classifiers`` and ``validate_classifier``, plus ``report``.
    """
    return _run_training_pipeline(
        holdout_by_time(bars, train_sample), output, classifiers
    )


def _run_training_pipeline(
    experiment: Experiment, output: str, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Write and return the leaderboard with validation and backtest metrics for the best model."""
    comparison = compare(experiment, output, classifiers)
    validation = walk_forward(experiment, output, classifiers[comparison.best])
    trained_folds_df = validation.scores.filter("train_rows > 0")
    metrics = (
        trained_folds_df.agg(avg("accuracy").alias("cv_accuracy")).collect()[0].asDict()
    )

    global_series = SeriesSpec((), experiment.key)
    backtest_df = performance(
        comparison.winner.predictions, global_series, "strategy_return"
    )
    metrics |= (
        backtest_df.select("final_return", "sharpe", "max_drawdown")
        .collect()[0]
        .asDict()
    )

    report_df = comparison.leaderboard.withColumns(
        {
            n: when(col("is_best"), lit(value).cast("double"))
            for n, value in metrics.items()
        }
    )
    return write_table(report_df, f"{output}/report")
