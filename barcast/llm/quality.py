"""Quality classifier: select documents by the tail probability of an ordinal rating model."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from barcast.llm.frames import (
    limit_arrow_batch_size,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from barcast.llm.ordinal import FitSettings, OrdinalModel, fit_ordinal
from barcast.llm.words import (
    Words,
    run_starts,
    mix64,
    shingle_hashes,
    tokenize_whitespace,
)

# Map letters and digits to their character class; leave punctuation and symbols unchanged.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_CLASSES[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_BYTE_CLASSES[list(string.digits.encode())] = ord("0")
_LONG_WORD_BYTES = 20
_PHRASE_WORDS = 3


def style_features(texts: pa.Array) -> tuple[Words, list[np.ndarray]]:
    """Hash each word, its shape (first and last character class), length and repetition flags."""
    words = tokenize_whitespace(texts)
    hashes = words.hashes()
    word_shape = (
        _BYTE_CLASSES[words.data[words.starts]] * 256
        + _BYTE_CLASSES[words.data[words.ends - 1]]
    )
    length = np.minimum(words.ends - words.starts, _LONG_WORD_BYTES)
    features = enumerate(
        [word_shape, length, _repetition_flags(hashes, words.owners())], start=1
    )
    return words, [
        hashes,
        *(mix64(feature.astype(np.uint64) * 4 + i) for i, feature in features),
    ]


def _repetition_flags(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Flag each word: 1 if it repeats the previous word, plus 2 if it starts an n-gram already seen in its text."""
    flags = (~run_starts(hashes) & ~run_starts(text_idx)).astype(np.uint64)
    ngrams = shingle_hashes(hashes, _PHRASE_WORDS)
    valid_starts = np.flatnonzero(
        text_idx[: len(ngrams)] == text_idx[_PHRASE_WORDS - 1 :]
    )
    order = valid_starts[np.argsort(ngrams[valid_starts], kind="stable")]
    flags[order[~run_starts(ngrams[order]) & ~run_starts(text_idx[order])]] += 2
    return flags


def fit_quality(
    docs: DataFrame, ratings: DataFrame, settings: FitSettings = FitSettings()
) -> OrdinalModel:
    """Fit a quality model to ``ratings`` (doc_id, grade), where higher grades are better.

    Supports any number of grades. See ``fit_ordinal`` for null and duplicate handling.
    """
    return fit_ordinal(docs, ratings, style_features, settings)


def grade_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: float = 1,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Score documents, adding ``expected_grade``, ``tail_probability`` and ``kept`` columns.

    ``kept`` is true when the tail probability, ``P(grade >= min_grade)``, is at least
    ``min_probability``. Rows are scored independently without a shuffle, so duplicate rows get
    identical results. Null or blank text gets null predictions and is not kept. A model fit
    without ratings returns null predictions and keeps all non-blank text.
    """
    limit_arrow_batch_size(docs.sparkSession)
    text = text_or_empty(text_col)
    score = col("score")
    scored = pack_columns(
        docs, score=model.score(text, style_features), rated=text.rlike(r"\S")
    )
    tail_probability = model.tail_probability(score, min_grade)
    return unpack_columns(
        scored,
        expected_grade=when(col("rated"), model.expected_grade(score)),
        tail_probability=when(col("rated"), tail_probability),
        kept=col("rated") & coalesce(tail_probability >= min_probability, lit(True)),
    )
