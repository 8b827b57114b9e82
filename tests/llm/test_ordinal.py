"""Tests for the cumulative-link model and for toxicity and quality scoring on held-out texts."""

import random

import numpy as np
import pytest

from barcast.llm.ordinal import FitSettings, OrdinalModel, fit_cumulative_link
from barcast.llm.quality import fit_quality, grade_quality
from barcast.llm.toxicity import fit_severity, grade_flags, score_toxicity
from tests.llm.samples import (
    assert_colliding_columns_preserved,
    make_documents,
    get_executed_plan,
    random_text,
    text,
    with_colliding_columns,
)
from tests.samples import make_dataframe, collect_records

RATINGS_SCHEMA = "doc_id bigint, grade int"
# Made-up placeholders for abusive terms.
SLURS = ["grumbix", "snarvel", "vexlor", "drazzle"]
N_TRAIN, N_ALL = 600, 800


def abusive(seed, grade):
    words = random_text(seed, 100)
    rng = random.Random(seed)
    for pos in rng.sample(range(100), [0, 3, 10, 24][grade]):
        words[pos] = rng.choice(SLURS)
    return " ".join(words)


def spoiled(seed, grade):
    """Generate text with all, a third or none of its words corrupted, for grade 0, 1 or 2."""
    corrupt = [str.upper, "{}***".format, lambda word: f"{word} {word} {word}"][
        seed // 3 % 3
    ]
    words = enumerate(random_text(seed, 90))
    return " ".join(
        corrupt(word) if i < [90, 30, 0][grade] else word for i, word in words
    )


def make_corpus(spark, generate_text, n_grades):
    docs_df = make_documents(
        spark, [generate_text(i, i % n_grades) for i in range(N_ALL)]
    )
    return docs_df, make_dataframe(
        spark, [(i, i % n_grades) for i in range(N_TRAIN)], RATINGS_SCHEMA
    )


@pytest.fixture(scope="module")
def severity(spark):
    docs_df, ratings_df = make_corpus(spark, abusive, 4)
    return docs_df, fit_severity(docs_df, ratings_df)


@pytest.fixture(scope="module")
def quality(spark):
    docs_df, ratings_df = make_corpus(spark, spoiled, 3)
    return docs_df, fit_quality(docs_df, ratings_df)


def test_fit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(40_000, 3))
    weights = [1.5, -2, 0]
    thresholds = [-1, 0.2, 0.5, 3]
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_cumulative_link(np.array_split(features, 7), ranks, penalty=0.01)
    np.testing.assert_allclose(np.concatenate(fitted), thresholds + weights, atol=0.06)


def test_severity_on_held_out_texts(severity):
    docs_df, model = severity
    assert model.grades == [0, 1, 2, 3] and model.thresholds == sorted(model.thresholds)
    scored_df = score_toxicity(docs_df, OrdinalModel.from_json(model.to_json()))
    rows = collect_records(scored_df, "doc_id")[N_TRAIN:]
    assert np.mean([row["severity"] == row["doc_id"] % 4 for row in rows]) > 0.95
    assert (
        np.mean([abs(row["expected_severity"] - row["doc_id"] % 4) for row in rows])
        < 0.1
    )
    assert all(row["toxic"] == (row["doc_id"] % 4 > 0) for row in rows)
    assert (
        "Exchange" not in get_executed_plan(scored_df)
        and get_executed_plan(scored_df).count("ArrowEvalPython") == 1
    )


@pytest.mark.parametrize("min_grade", [1, 2])
def test_quality_filter_on_held_out_texts(quality, min_grade):
    rows = collect_records(grade_quality(*quality, min_grade), "doc_id")[N_TRAIN:]
    assert (
        np.mean([row["kept"] == (row["doc_id"] % 3 >= min_grade) for row in rows])
        > 0.97
    )
    assert (
        np.mean([abs(row["expected_grade"] - row["doc_id"] % 3) for row in rows]) < 0.1
    )


def test_severity_on_edge_case_rows(spark, severity):
    abuse_at_end = text(1, 150_000) + " snarvel vexlor" * 4_000
    texts = [None, "", " \n", abuse_at_end, abuse_at_end, text(2, 50)]
    docs_df = with_colliding_columns(
        make_documents(spark, texts, [0, 1, 2, 3, 3, None]), "TOXIC"
    )
    rows = collect_records(score_toxicity(docs_df, severity[1]))
    assert [row["toxic"] for row in rows] == [False, False, False, True, True, False]
    assert [row["expected_severity"] is None for row in rows] == [True] * 3 + [
        False
    ] * 3
    assert rows[3] == rows[4] and "TOXIC" not in rows[0]
    assert_colliding_columns_preserved(rows)


def test_quality_on_edge_case_rows(spark, quality):
    clean = text(1, 150_000)
    corrupted = text(2, 100) + " " + text(3, 150_000).upper()
    docs_df = make_documents(
        spark, [None, "", " \n", clean, clean, corrupted], [0, 1, 2, 3, 3, None]
    )
    rows = collect_records(
        grade_quality(with_colliding_columns(docs_df, "kept"), quality[1])
    )
    assert [row["kept"] for row in rows] == [False, False, False, True, True, False]
    assert [row["tail_probability"] is None for row in rows] == [True] * 3 + [False] * 3
    assert rows[3] == rows[4]
    assert_colliding_columns_preserved(rows)


def test_fit_is_unaffected_by_duplicates_invalid_ratings_and_partitioning(
    spark, severity
):
    docs_df, ratings_df = make_corpus(spark, abusive, 4)
    noisy_df = make_dataframe(
        spark, [(None, 1), (700, None), (9999, 7), (3, 0)], RATINGS_SCHEMA
    )
    model = fit_severity(
        docs_df.union(docs_df).repartition(5),
        ratings_df.union(ratings_df).union(noisy_df),
    )
    assert model.buckets == severity[1].buckets
    np.testing.assert_allclose(model.thresholds, severity[1].thresholds, rtol=1e-3)


def test_training_sample_is_capped_at_max_examples(spark):
    docs_df = make_documents(spark, [text(i, 10) for i in range(40)])
    ratings_df = make_dataframe(spark, [(i, i) for i in range(40)], RATINGS_SCHEMA)
    assert (
        len(fit_quality(docs_df, ratings_df, FitSettings(max_examples=5)).grades) == 5
    )


@pytest.mark.parametrize(("ratings", "grade"), [([], None), ([(0, 2), (1, 2)], 2.0)])
def test_models_with_zero_or_one_grade(spark, ratings, grade):
    docs_df = make_documents(spark, ["one text", "another"])
    model = fit_quality(docs_df, make_dataframe(spark, ratings, RATINGS_SCHEMA))
    graded = grade_quality(docs_df, model).first()
    scored = score_toxicity(docs_df, model).first()
    assert (graded.expected_grade, graded.kept) == (grade, True)
    assert (scored.expected_severity, scored.toxic) == (grade, grade is not None)


def test_model_without_usable_features_predicts_class_priors(spark):
    docs_df = make_documents(spark, ["one", "two", None, ""])
    model = fit_severity(
        docs_df, make_dataframe(spark, [(0, 0), (1, 0), (2, 1), (3, 4)], RATINGS_SCHEMA)
    )
    scored = score_toxicity(docs_df, model, toxic_from=2).first()
    assert model.buckets == []
    assert (scored.expected_severity, scored.toxic_probability) == pytest.approx(
        (1.25, 0.25), 0.01
    )


def test_empty_tables(spark):
    docs_df = make_documents(spark, [])
    model = fit_severity(docs_df, make_dataframe(spark, [(0, 1)], RATINGS_SCHEMA))
    assert (
        score_toxicity(docs_df, model).collect()
        == grade_quality(docs_df, model).collect()
        == []
    )


def test_flags_are_graded_by_fraction_of_abusive_words(spark):
    texts = [
        "grumbix",
        "a veiled threat",
        text(0, 50) + " Grumbix!",
        "you grumbix",
        None,
        "x",
    ]
    flags = [(0, 0), (1, 0), (1, 1), (2, 1), (3, 1), (4, 1), (5, None), (6, 1)]
    flags = make_dataframe(spark, flags, "doc_id bigint, toxic int")
    ratings_df = grade_flags(make_documents(spark, texts), flags, SLURS)
    assert sorted(ratings_df.collect()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 1)]
