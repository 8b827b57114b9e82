"""Fit classifiers on the full training set."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, when, xxhash64

from barcast.models.boosting import fit_boosted
from barcast.models.bundle import (
    INPUT_COLUMN,
    Fitted,
    MLlibModel,
    input_array,
    input_vector,
)
from barcast.models.classifiers import Classifier
from barcast.models.examples import Examples
from barcast.models.logistic import Subset, fit_logistic, fit_subsets
from barcast.models.preprocessing import Preprocessing
from barcast.models.rotation import fit_rotated
from barcast.models.saved import LinearModel
from barcast.sources.scratch import get_checkpoint_folder

# MLlib runs a job per iteration or tree level, and every task returns its own statistics, so
# the overhead of tiny partitions outweighs the extra parallelism.
_LEAST_PARTITION_ROWS = 8_000
_MOST_PARTITION_ROWS = 1_000_000
_PARTITIONS_FOR_SMALL_SETS = 8
_PARALLEL_FITS_SETTING = "spark.barcast.parallelFits"
_MAX_PARALLEL_FITS = 8
_CACHED_ROWS_PER_CORE = 2_000_000
# Boosting caches about 25 bytes per row, compared with over 120 for a linear fit.
_BINNED_ROWS_PER_CACHED_ROW = 4
_MAX_SUBSETS = 63


@dataclass(frozen=True)
class TrainingSet:
    """Training data that can be reused to fit multiple classifiers."""

    rows: DataFrame
    key: Sequence[str]
    preprocessing: Preprocessing
    label_counts: dict[int, int]
    shares_cores: bool = False

    @property
    def n_rows(self) -> int:
        return sum(self.label_counts.values())

    @property
    def has_both_labels(self) -> bool:
        return len(self.label_counts) == 2

    @property
    def balancing_weights(self) -> tuple[float, float]:
        """The class weights, indexed by label, that give each class half of the total weight."""
        down_weight, up_weight = (
            self.n_rows / (2 * self.label_counts[label]) for label in (0, 1)
        )
        return down_weight, up_weight

    def balancing_weight(self) -> Column:
        """Return a sample weight column that gives each class half of the total weight."""
        down_weight, up_weight = self.balancing_weights
        return when(col("label") == 1, up_weight).otherwise(down_weight)

    def fit(self, classifier: Classifier) -> Fitted:
        """Fit a new model.

        Single-class data gives a constant model that predicts that class, or 0 if there is no data.
        """
        if not self.has_both_labels:
            return LinearModel.constant(
                self.preprocessing, max(self.label_counts, default=0)
            )
        n_features = len(self.preprocessing.features)
        estimator = classifier.build(self.n_rows, n_features)
        is_linear = isinstance(estimator, LogisticRegression | LinearSVC)
        # LinearModel always scales its inputs, so unscaled linear fits fall back to MLlib.
        if classifier.solver and (classifier.scaled or not is_linear):
            fitted = classifier.solver(estimator, self._examples(classifier))
            if is_linear:
                return LinearModel(self.preprocessing, *fitted)
            fitted.setFeaturesCol(INPUT_COLUMN)
            return MLlibModel(self.preprocessing, fitted, classifier.scaled)
        if classifier.balanced:
            estimator.setWeightCol("weight")
        target_cols = [
            col("label").cast("double"),
            self.balancing_weight().alias("weight"),
        ]
        if classifier.scaled and is_linear:
            fitted = fit_rotated(estimator, self.rows, target_cols, self.preprocessing)
            return LinearModel(self.preprocessing, *fitted)
        # Linear fits use no randomness, so they can keep the existing partitioning.
        examples = (self.rows if is_linear else self._in_fixed_layout()).select(
            *target_cols, input_vector(self.preprocessing, classifier.scaled)
        )
        fitted = estimator.setFeaturesCol(INPUT_COLUMN).fit(examples)
        return MLlibModel(self.preprocessing, fitted, classifier.scaled)

    def _examples(self, classifier: Classifier) -> Examples:
        inputs = input_array(self.preprocessing, classifier.scaled).alias("inputs")
        key_hash = xxhash64(*self.key).alias("lot")
        df = self.rows.select(col("label").cast("int"), key_hash, inputs)
        weights = self.balancing_weights if classifier.balanced else (1.0, 1.0)
        n_features = len(self.preprocessing.features)
        return Examples(df, n_features, self.n_rows, weights, self.shares_cores)

    def _in_fixed_layout(self) -> DataFrame:
        """Repartition and sort the rows deterministically, based only on row count and ``key``.

        MLlib generates random numbers per partition, in row order. A deterministic layout makes
        seeded fits reproducible on any cluster, even when partitions are reread after executor loss.
        """
        min_partitions = min(
            _PARTITIONS_FOR_SMALL_SETS, self.n_rows // _LEAST_PARTITION_ROWS
        )
        n_partitions = max(
            1, min_partitions, math.ceil(self.n_rows / _MOST_PARTITION_ROWS)
        )
        partitioned_df = self.rows.repartition(n_partitions, *self.key)
        sorted_df = partitioned_df.sortWithinPartitions(xxhash64(*self.key), *self.key)
        return sorted_df.select("label", *self.preprocessing.features).checkpoint()


def training_set(
    train: DataFrame,
    key: Sequence[str],
    preprocessing: Preprocessing,
    label_counts: dict[int, int] | None = None,
) -> TrainingSet:
    """Build a ``TrainingSet``. Every fit scans ``train``, so materialize expensive input first.

    Randomness is derived from each row's ``key`` and is independent of partitioning. Pass
    ``label_counts`` if they are already known to avoid an extra scan.
    """
    get_checkpoint_folder(train.sparkSession)
    label_counts = label_counts or dict(train.groupBy("label").count().collect())
    return TrainingSet(train, key, preprocessing, label_counts)


def fit_each(
    classifier: Classifier,
    rows: DataFrame,
    conditions: Sequence[Column],
    training_sets: Sequence[TrainingSet],
) -> list[Fitted]:
    """Fit one model per training set. Each set must hold the ``rows`` that match its condition.

    Logistic fits share their scans, so a row is read and cached once even if it is in several sets.
    """
    if classifier.solver is fit_boosted and len(training_sets) > 1:
        return _fit_each_boosted(classifier, rows, training_sets)
    is_logistic = classifier.solver is fit_logistic and classifier.scaled
    two_class_sets = {
        bit: dataset
        for bit, dataset in enumerate(training_sets)
        if dataset.has_both_labels
    }
    if not (is_logistic and two_class_sets and len(training_sets) <= _MAX_SUBSETS):
        return run_concurrently(
            rows, lambda dataset: dataset.fit(classifier), training_sets
        )

    exprs_by_set = {
        bit: dataset.preprocessing.inputs(scaled=False)
        for bit, dataset in two_class_sets.items()
    }
    distinct_exprs = sorted({expr for exprs in exprs_by_set.values() for expr in exprs})
    subsets = [
        Subset(
            estimator=classifier.build(dataset.n_rows, len(exprs_by_set[bit])),
            bit=bit,
            n_rows=dataset.n_rows,
            label_weights=(
                dataset.balancing_weights if classifier.balanced else (1.0, 1.0)
            ),
            slots=[distinct_exprs.index(expr) for expr in exprs_by_set[bit]],
            means=dataset.preprocessing.means,
            scales=dataset.preprocessing.scales,
        )
        for bit, dataset in two_class_sets.items()
    ]
    examples = rows.filter(
        reduce(or_, (conditions[bit] for bit in two_class_sets))
    ).select(
        col("label").cast("int"),
        sum(
            when(conditions[bit], 1 << bit).otherwise(0) for bit in two_class_sets
        ).alias("bits"),
        array(
            *(coalesce(F.expr(expr), lit(math.nan)) for expr in distinct_exprs)
        ).alias("inputs"),
    )
    solutions = dict(zip(two_class_sets, fit_subsets(examples, subsets)))
    return [
        (
            LinearModel(dataset.preprocessing, *solutions[bit])
            if bit in solutions
            else dataset.fit(classifier)
        )
        for bit, dataset in enumerate(training_sets)
    ]


def _fit_each_boosted(
    classifier: Classifier, rows: DataFrame, training_sets: Sequence[TrainingSet]
) -> list[Fitted]:
    """Fit boosted models concurrently on shared cores, limited by cache space for binned rows."""
    n_cached = (
        max(dataset.n_rows for dataset in training_sets) // _BINNED_ROWS_PER_CACHED_ROW
    )
    shares_cores = fit_parallelism(rows.sparkSession, n_cached) > 1
    configured_sets = [
        replace(dataset, shares_cores=shares_cores) for dataset in training_sets
    ]
    return run_concurrently(
        rows, lambda dataset: dataset.fit(classifier), configured_sets, n_cached
    )


def fit_parallelism(spark: SparkSession, n_rows: int) -> int:
    """Return the number of fits to run concurrently.

    Each fit may cache its own copy of the data, so the default decreases as ``n_rows`` grows.
    """
    max_copies = (
        _CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism // max(n_rows, 1)
    )
    default = str(min(max(max_copies, 1), _MAX_PARALLEL_FITS))
    return int(spark.conf.get(_PARALLEL_FITS_SETTING, default))


def run_concurrently[Item, Result](
    rows: DataFrame,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    n_cached: int | None = None,
) -> list[Result]:
    """Run independent fits on ``rows`` in a thread pool, as sequential jobs leave cores idle.

    ``n_cached`` is the number of rows each fit needs cache space for, and defaults to all rows.
    """
    spark = rows.sparkSession
    n_cached = rows.count() if n_cached is None else n_cached
    with ThreadPoolExecutor(fit_parallelism(spark, n_cached)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
