"""Toxicity scoring: predict the expected severity of a text with cumulative-link ordinal regression."""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_count, when

from barcast.llm.frames import (
    join_lookup,
    limit_arrow_batch_size,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from barcast.llm.ordinal import FitSettings, OrdinalModel, fit_ordinal
from barcast.llm.words import Words, tokenize_alphanumeric, mix64

# Common English insults, used only to grade the severity of texts that are already flagged.
INSULTS = (
    "bastard",
    "cretin",
    "dumb",
    "fool",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "scum",
    "stupid",
    "worthless",
)
_STEM_BYTES = (5, 7)


def grade_flags(
    docs: DataFrame,
    flags: DataFrame,
    insults: Sequence[str] = INSULTS,
    severe_ratio: float = 0.05,
) -> DataFrame:
    """Convert binary ``flags`` (doc_id, toxic 0 or 1) into ordinal ratings (doc_id, grade).

    The grade is 0 for a non-toxic text and 1 for a toxic one. A toxic text is raised to 2 if it
    contains an insult, and to 3 if insults make up at least ``severe_ratio`` of its words. Null
    flags produce no rating. If a document has several flags, the maximum is used.
    """
    flags = flags.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    flagged_ids = flags.filter("toxic > 0").select("doc_id")
    text = text_or_empty("text")
    n_insults = regexp_count(
        text, lit(rf"(?iU)\b(?:{'|'.join(map(re.escape, insults))})s?\b")
    )
    is_severe = n_insults >= severe_ratio * regexp_count(text, lit(r"\S+"))
    grade = when(n_insults == 0, 1).when(is_severe, 3).otherwise(2)
    return (
        join_lookup(
            docs.select("doc_id", "text"), flagged_ids, ["doc_id"], "text", "inner"
        )
        .select("doc_id", grade.alias("grade"))
        .union(flags.filter("toxic = 0"))
    )


def vocabulary_features(texts: pa.Array) -> tuple[Words, list[np.ndarray]]:
    """Tokenize texts, ignoring case and punctuation, and hash each word and its prefixes.

    The prefixes act as stems, so the features generalize to unseen word forms.
    """
    words = tokenize_alphanumeric(texts)
    return words, [words.hashes(), *(mix64(words.hashes(n) + n) for n in _STEM_BYTES)]


def fit_severity(
    docs: DataFrame, ratings: DataFrame, settings: FitSettings = FitSettings()
) -> OrdinalModel:
    """Fit a severity model on ``ratings`` (doc_id, grade), where 0 is harmless and higher is worse.

    Supports any number of grades. See ``fit_ordinal`` for how nulls and duplicates are handled.
    """
    return fit_ordinal(docs, ratings, vocabulary_features, settings)


def score_toxicity(
    docs: DataFrame,
    model: OrdinalModel,
    toxic_from: float = 1,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``expected_severity``, ``severity`` (the median), ``toxic_probability`` and ``toxic``.

    A row is toxic if P(grade >= ``toxic_from``) is at least ``min_probability``. Rows are scored
    independently and without a shuffle, so duplicates get identical results. If the text is null or
    blank, or the model was fitted on no ratings, the scores are null and ``toxic`` is false.
    """
    limit_arrow_batch_size(docs.sparkSession)
    text = text_or_empty(text_col)
    score = col("score")
    scored = pack_columns(
        docs, score=model.score(text, vocabulary_features), rated=text.rlike(r"\S")
    )
    probability = when(col("rated"), model.tail_probability(score, toxic_from))
    return unpack_columns(
        scored,
        expected_severity=when(col("rated"), model.expected_grade(score)),
        severity=when(col("rated"), model.median_grade(score).cast("int")),
        toxic_probability=probability,
        toxic=coalesce(probability >= min_probability, lit(False)),
    )
