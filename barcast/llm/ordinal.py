"""Cumulative-link (proportional odds) regression on hashed text features.

A text's score is the dot product of its features and a weight vector shared by all grades. Each
grade above the lowest has a threshold, and ``P(grade or higher) = sigmoid(score - threshold)``.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    desc,
    exp,
    greatest,
    inline,
    lit,
    sqrt,
    try_divide,
    xxhash64,
)

from barcast.llm.frames import limit_arrow_batch_size, text_or_empty
from barcast.llm.words import Words, iter_text_blocks, run_starts
from barcast.sources.scratch import materialize

# Tokenizes texts and returns the words plus one hash per word for each feature type.
Featurizer = Callable[[pa.Array], tuple[Words, list[np.ndarray]]]

_BUCKET_BITS = 24
_MIN_EXAMPLES_PER_FEATURE = 3
_EXAMPLES_PER_BLOCK = 1024
_MAX_NEWTON_STEPS = 100
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class FitSettings:
    """Training settings. Fitting holds at most ``max_examples * max_features`` values in memory.

    Up to ``max_examples`` rated documents are sampled by a hash of their id and ``seed``. The
    ``max_features`` feature buckets most correlated with the grade are selected. ``penalty`` is the
    L2 (ridge) regularization strength, scaled per feature by the inverse squared correlation.
    """

    max_examples: int = 20_000
    max_features: int = 1_024
    penalty: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: the grades seen in training, their thresholds, and the bucket weights."""

    grades: list[float]
    thresholds: list[float]
    buckets: list[int]
    weights: list[float]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "OrdinalModel":
        return OrdinalModel(**json.loads(text))

    def score(self, text: Column, featurize: Featurizer) -> Column:
        """Compute the linear score that is thresholded into grades. Text with no words scores 0."""
        buckets = np.array(self.buckets, np.int64)
        weights = np.array(self.weights)

        @arrow_udf("double")
        def ordinal_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bucket_mask = np.zeros(1 << _BUCKET_BITS, bool)
            bucket_mask[buckets] = True

            def score_block(texts: pa.Array) -> np.ndarray:
                text_idx, bucket, value = _build_sparse_features(
                    texts, featurize, bucket_mask
                )
                contributions = value * weights[np.searchsorted(buckets, bucket)]
                return np.bincount(text_idx, contributions, len(texts)).astype(float)

            for texts in batches:
                yield pa.array(
                    np.concatenate(
                        [score_block(block) for block in iter_text_blocks(texts)]
                    )
                )

        return ordinal_score(text)

    def tail_probability(self, score: Column, grade: float) -> Column:
        """Return the probability of ``grade`` or higher, or null if fit without ratings."""
        rank = bisect_left(self.grades, grade)
        if 0 < rank < len(self.grades):
            return 1 / (1 + exp(self.thresholds[rank - 1] - score))
        return lit(rank == 0 if self.grades else None).cast("double")

    def expected_grade(self, score: Column) -> Column:
        """Return the mean of the predicted grade distribution, or null if fit without ratings."""
        return self._climb(lambda grade: self.tail_probability(score, grade))

    def median_grade(self, score: Column) -> Column:
        """Return the highest grade whose tail probability is at least 0.5."""
        return self._climb(
            lambda grade: (self.tail_probability(score, grade) >= 0.5).cast("int")
        )

    def _climb(self, weight_fn: Callable[[float], Column]) -> Column:
        min_grade = lit(min(self.grades, default=None)).cast("double")
        increments = (
            (upper - lower) * weight_fn(upper) for lower, upper in pairwise(self.grades)
        )
        return sum(increments, min_grade)


def fit_ordinal(
    docs: DataFrame, ratings: DataFrame, featurize: Featurizer, settings: FitSettings
) -> OrdinalModel:
    """Fit a model to ``docs`` (doc_id, text) and their ``ratings`` (doc_id, integer grade).

    Ratings with a null id, a null grade or no matching document are ignored. A document with
    multiple ratings uses the highest grade, and documents are deduplicated by id. With only one
    distinct grade, the model always predicts that grade; with none, it predicts null.
    """
    limit_arrow_batch_size(docs.sparkSession)
    examples = materialize(_examples(docs, ratings, featurize, settings))
    grade_counts = dict(examples.groupBy("grade").count().collect())
    grades = sorted(grade_counts)
    if len(grades) < 2:
        return OrdinalModel(grades, [], [], [])

    buckets, scales = _select_features(examples, grade_counts, settings.max_features)
    table = _project_features(examples, buckets, scales).toArrow().sort_by("doc_id")
    ranks = np.searchsorted(grades, table["grade"].to_numpy())
    features = _DenseBlocks(table, len(buckets))
    thresholds, weights = fit_cumulative_link(features, ranks, settings.penalty)
    return OrdinalModel(
        grades, thresholds.tolist(), buckets.tolist(), (weights * scales).tolist()
    )


def _build_sparse_features(
    texts: pa.Array, featurize: Featurizer, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted COO arrays (text index, bucket, value), with value sqrt(count / word count)."""
    words, feature_hashes = featurize(texts)
    buckets = (np.concatenate(feature_hashes) >> np.uint64(64 - _BUCKET_BITS)).astype(
        np.int64
    )
    keys = np.tile(words.owners(), len(feature_hashes)) << _BUCKET_BITS | buckets
    keys = np.sort(keys if bucket_mask is None else keys[bucket_mask[buckets]])
    run_offsets = np.flatnonzero(run_starts(keys))
    text_idx, bucket = np.divmod(keys[run_offsets], 1 << _BUCKET_BITS)
    return (
        text_idx,
        bucket,
        np.sqrt(np.diff(run_offsets, append=len(keys)) / words.counts()[text_idx]),
    )


def _to_list_array(row_idx: np.ndarray, values: np.ndarray, n_rows: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(n_rows + 1)), values
    )


def _examples(
    docs: DataFrame, ratings: DataFrame, featurize: Featurizer, settings: FitSettings
) -> DataFrame:
    """Sample and featurize rated documents, returning (doc_id, grade, buckets, values)."""

    def vectorize_block(texts: pa.Array) -> pa.Array:
        text_idx, bucket, value = _build_sparse_features(texts, featurize)
        fields = bucket.astype(np.int32), value.astype(np.float32)
        list_arrays = [_to_list_array(text_idx, field, len(texts)) for field in fields]
        return pa.StructArray.from_arrays(list_arrays, ["buckets", "values"])

    @arrow_udf("buckets array<int>, values array<float>")
    def sparse_vector(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [vectorize_block(block) for block in iter_text_blocks(texts)]
        )

    sample = (
        ratings.select("doc_id", "grade")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").cast("double").alias("grade"))
        .orderBy(xxhash64("doc_id", lit(settings.seed)), "doc_id")
        .limit(settings.max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.max(text_or_empty("text")).alias("text"))
        .select("doc_id", "grade", sparse_vector("text").alias("vector"))
        .select("doc_id", "grade", "vector.*")
    )


def _select_features(
    examples: DataFrame, grade_counts: dict[float, int], max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets most correlated with the grade, sorted by id, and their scale factors."""
    n = sum(grade_counts.values())
    mean = sum(grade * count for grade, count in grade_counts.items()) / n
    total_sum_squares = sum(
        (grade - mean) ** 2 * count for grade, count in grade_counts.items()
    )
    value = col("values").cast("double")
    value_sum_squares = F.sum(value * value)
    correlation = try_divide(
        F.abs(F.sum(value * (col("grade") - mean))),
        sqrt(
            total_sum_squares
            * greatest(value_sum_squares - F.sum(value) ** 2 / n, lit(0.0))
        ),
    )
    top_features = (
        examples.select("grade", inline(arrays_zip("buckets", "values")))
        .groupBy("buckets")
        # Round so that floating-point summation order does not affect tie-breaking.
        .agg(
            F.round(correlation, 9).alias("correlation"),
            sqrt(value_sum_squares / F.count("*")).alias("typical"),
            F.count("*").alias("n_examples"),
        )
        .filter(
            (col("n_examples") >= _MIN_EXAMPLES_PER_FEATURE) & (col("correlation") > 0)
        )
        .orderBy(desc("correlation"), "buckets")
        .limit(max_features)
    )
    selected = sorted(top_features.collect())
    scales = [row.correlation / row.typical for row in selected]
    return np.array([row.buckets for row in selected], np.int64), np.array(
        scales, np.float32
    )


def _project_features(
    examples: DataFrame, buckets: np.ndarray, scales: np.ndarray
) -> DataFrame:
    """Keep only features in ``buckets``, scaled and reindexed by their position in that array."""

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket, value = (
                batch[name].flatten().to_numpy() for name in ("buckets", "values")
            )
            mask = np.isin(bucket, buckets)
            row_idx = batch["buckets"].value_parent_indices().to_numpy()[mask]
            col_idx = np.searchsorted(buckets, bucket[mask]).astype(np.int32)
            list_arrays = [
                _to_list_array(row_idx, x, len(batch))
                for x in (col_idx, value[mask] * scales[col_idx])
            ]
            names = ["doc_id", "grade", "slots", "values"]
            yield pa.record_batch(
                [batch["doc_id"], batch["grade"], *list_arrays], names
            )

    return examples.mapInArrow(
        project_batches, examples.withColumnRenamed("buckets", "slots").schema
    )


@dataclass(frozen=True)
class _DenseBlocks:
    """An iterable that densifies sparse examples (slots, values) one block of rows at a time."""

    examples: pa.Table
    width: int

    def __iter__(self) -> Iterator[np.ndarray]:
        for batch in self.examples.to_batches(_EXAMPLES_PER_BLOCK):
            row_idx = batch["slots"].value_parent_indices()
            col_idx = batch["slots"].flatten()
            block = np.zeros((len(batch), self.width), np.float32)
            block[row_idx.to_numpy(), col_idx.to_numpy()] = batch["values"].flatten()
            yield block


def fit_cumulative_link(
    features: Iterable[np.ndarray], ranks: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights by maximizing the penalized likelihood with Newton's method.

    ``features`` yields consecutive row blocks of the feature matrix and must be re-iterable.
    ``ranks`` holds each row's grade, encoded as consecutive integers from 0. A grade's likelihood
    is the product of three factors: the probability of being above its lower threshold, that of
    being below its upper threshold, and ``1 - exp(-gap)`` for the gap between the two. The last
    factor acts as a barrier that keeps the thresholds ordered.
    """
    n_thresholds = ranks.max()
    n_features = next(iter(features)).shape[1]
    # Per row and threshold: 1 for the grade's lower threshold, -1 for its upper one, otherwise 0.
    signs = (
        np.eye(n_thresholds + 1, n_thresholds, -1)
        - np.eye(n_thresholds + 1, n_thresholds)
    )[ranks]
    is_adjacent = signs != 0
    interior_counts = np.bincount(ranks)[1:-1]
    diff_matrix = np.diff(np.eye(n_thresholds), axis=0)

    def compute_margins(params: np.ndarray) -> np.ndarray:
        scores = np.concatenate(
            [block @ params[n_thresholds:].astype(block.dtype) for block in features]
        )
        return signs * (scores[:, None] - params[:n_thresholds])

    def compute_loss(params: np.ndarray) -> float:
        gaps = np.diff(params[:n_thresholds])
        weights = params[n_thresholds:]
        if (gaps <= 0).any():
            return np.inf
        nll = np.logaddexp(
            0, -compute_margins(params)[is_adjacent]
        ).sum() - interior_counts @ np.log(-np.expm1(-gaps))
        return nll + penalty / 2 * weights @ weights

    def compute_newton_step(params: np.ndarray) -> np.ndarray:
        error_probs = is_adjacent * (0.5 - 0.5 * np.tanh(compute_margins(params) / 2))
        residuals = signs * error_probs
        curvatures = error_probs * (1 - error_probs)
        weight_grad = penalty * params[n_thresholds:]
        weight_hessian = penalty * np.eye(n_features)
        cross_hessian = np.zeros((n_thresholds, n_features))
        rows = slice(0)
        for block in features:
            rows = slice(rows.stop, rows.stop + len(block))
            residual = residuals[rows].astype(block.dtype)
            curvature = curvatures[rows].astype(block.dtype)
            weighted = block * np.sqrt(curvature.sum(axis=1))[:, None]
            weight_grad -= residual.sum(axis=1) @ block
            cross_hessian -= curvature.T @ block
            weight_hessian += weighted.T @ weighted
        gap_grad = 1 / np.expm1(np.diff(params[:n_thresholds]))
        threshold_grad = (
            residuals.sum(axis=0) - (interior_counts * gap_grad) @ diff_matrix
        )
        barrier_hessian = (
            diff_matrix.T * (interior_counts * gap_grad * (1 + gap_grad)) @ diff_matrix
        )
        hessian = [
            [np.diag(curvatures.sum(axis=0)) + barrier_hessian, cross_hessian],
            [cross_hessian.T, weight_hessian],
        ]
        return -np.linalg.solve(
            np.block(hessian), np.concatenate([threshold_grad, weight_grad])
        )

    params = np.concatenate([np.arange(n_thresholds), np.zeros(n_features)])
    for _ in range(_MAX_NEWTON_STEPS):
        step, target_loss = compute_newton_step(params), compute_loss(params) * (
            1 - _TOLERANCE
        )
        candidates = (params + step / 2**halvings for halvings in range(20))
        next_params = next(
            (
                candidate
                for candidate in candidates
                if compute_loss(candidate) < target_loss
            ),
            None,
        )
        if next_params is None:
            break
        params = next_params
    return params[:n_thresholds], params[n_thresholds:]
