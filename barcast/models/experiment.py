"""Training experiments: train/test splits, cross-validation folds and the backtest return column."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count_if

from barcast.functions.indicators import OUTCOMES
from barcast.models.fitting import TrainingSet, training_set
from barcast.models.preprocessing import (
    Preprocessing,
    fit_preprocessing,
    fit_preprocessings,
)
from barcast.operators import splits
from barcast.operators.features import labelled_dataset, get_latest_rows
from barcast.schemas import FEATURES, STORED_SERIES, SeriesSpec
from barcast.sources.scratch import materialize


@dataclass(frozen=True)
class Experiment:
    """Training and test sets with raw features, and the preprocessing fitted on the training set.

    ``key`` uniquely identifies a row and sorts rows by series, then by time. ``label_counts`` holds
    the training set's class counts, if the preprocessing was fitted on exactly those rows.
    """

    train: DataFrame
    test: DataFrame
    key: Sequence[str]
    preprocessing: Preprocessing
    label_counts: dict[int, int] | None
    is_chronological: bool

    @property
    def earned_return(self) -> str:
        """The name of the return column that a backtest uses when the prediction is 1."""
        return "next_ret" if self.is_chronological else "ret"

    def training_set(self) -> TrainingSet:
        """Return the training rows as a ``TrainingSet``."""
        return training_set(self.train, self.key, self.preprocessing, self.label_counts)

    def folds(self) -> list[splits.Split]:
        """Return expanding-window walk-forward folds over the training set."""
        if self.is_chronological:
            return splits.splits_by_time(
                splits.start_times(self.train, splits.fold_starts)
            )
        return splits.splits_by_position(self.train, self.key, splits.fold_starts)

    def within(self, fold: splits.Split) -> "Experiment":
        """Build an experiment for one fold. Chronological folds refit the preprocessing."""
        return self.within_each([fold])[0]

    def within_each(self, folds: Sequence[splits.Split]) -> list["Experiment"]:
        """Build an experiment per fold, like ``within``, in a single pass over the training set."""
        df = self.train
        conditions = [fold.train for fold in folds]
        if not folds:
            return []
        if self.is_chronological:
            fold_stats = fit_preprocessings(df, conditions, self.preprocessing.bounds)
        else:
            count_rows = (
                df.groupBy("label").agg(array(*map(count_if, conditions))).collect()
            )
            fold_stats = [
                (
                    self.preprocessing,
                    {
                        label: per_fold[fold]
                        for label, per_fold in count_rows
                        if per_fold[fold]
                    },
                )
                for fold in range(len(folds))
            ]
        fold_dfs = ((df.filter(fold.train), df.filter(fold.test)) for fold in folds)
        return [
            Experiment(
                train, test, self.key, preprocessing, counts, self.is_chronological
            )
            for (train, test), (preprocessing, counts) in zip(fold_dfs, fold_stats)
        ]


def holdout_by_position(
    bars: DataFrame,
    series: SeriesSpec = STORED_SERIES,
    rows_per_series: int | None = None,
    train_sample: int | None = None,
) -> Experiment:
    """Hold out the last 20% of rows, ordered by series and then time, and clip the features.

    This evaluates on unseen symbols rather than later dates. For a faster run, ``rows_per_series``
    keeps only the latest rows of each series, and ``train_sample`` samples that many training rows.
    """
    dataset = labelled_dataset(bars, series)
    if rows_per_series is not None:
        dataset = get_latest_rows(dataset, rows_per_series, series)
    dataset = materialize(dataset.select(*series.columns, "label", *FEATURES))
    (split,) = splits.splits_by_position(dataset, series.columns, splits.holdout_start)
    train = _sample_training_rows(
        dataset.filter(split.train), series.columns, train_sample
    )
    preprocessing, counts = fit_preprocessing(train)
    return Experiment(
        train, dataset.filter(split.test), series.columns, preprocessing, counts, False
    )


def holdout_by_time(bars: DataFrame, train_sample: int | None = None) -> Experiment:
    """Hold out the latest 20% of rows with a known outcome, without clipping the features."""
    key = STORED_SERIES.columns
    labelled_df = labelled_dataset(bars).filter("known_label IS NOT NULL")
    dataset = materialize(labelled_df.select(*key, *OUTCOMES, *FEATURES))
    (split,) = splits.splits_by_time(splits.start_times(dataset, splits.holdout_start))
    train = _sample_training_rows(dataset.filter(split.train), key, train_sample)
    preprocessing, counts = fit_preprocessing(train, bounds=None)
    return Experiment(
        train, dataset.filter(split.test), key, preprocessing, counts, True
    )


def _sample_training_rows(
    train: DataFrame, key: Sequence[str], n_rows: int | None
) -> DataFrame:
    return (
        train if n_rows is None else materialize(splits.sample_rows(train, key, n_rows))
    )
