"""Tests for the built-in corpus queries on the standard tables."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barcast.llm import queries
from barcast.llm.tables import TABLES
from tests.comparison import assert_same_rows
from tests.samples import collect_records


@pytest.fixture(scope="module")
def corpus(data_dir):
    return f"{data_dir}/sf0.01"


def run_sql(sql, table_dir):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.register(name, pq.read_table(f"{table_dir}/{name}.parquet"))
        return pa.table(connection.sql(sql))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.jaccard_components, queries.JACCARD_COMPONENTS_SQL),
        (queries.repetition_rules, queries.REPETITION_COUNTS_SQL),
        (queries.secret_findings, queries.SECRET_COUNTS_SQL),
    ],
    ids=["jaccard", "repetition", "secrets"],
)
def test_query_matches_reference_sql(spark, corpus, query, sql):
    expected = run_sql(sql, corpus)
    assert_same_rows(query(spark, corpus).select(expected.column_names), expected)


def test_exact_benchmark_leaks_match_reference_sql(spark, corpus):
    leaks_df = queries.benchmark_leaks(spark, corpus).selectExpr(
        "doc_id", "inline(leaks)"
    )
    expected = run_sql(queries.WHOLE_ITEM_COPIES_SQL, corpus)
    assert len(expected) > 5
    assert_same_rows(
        leaks_df.where("similarity = 1").select("doc_id", "item_id"), expected
    )


@pytest.fixture
def held_out(spark, data_dir, tmp_path):
    """Return a query runner that holds out the first 1,000 labels and joins them to predictions."""

    def predict_held_out(query, prediction_col):
        labels = pq.read_table(f"{data_dir}/sf0.1/labels.parquet")
        pq.write_table(labels[1000:], tmp_path / "labels.parquet")
        (tmp_path / "documents.parquet").symlink_to(
            f"{data_dir}/sf0.1/documents.parquet"
        )
        predictions_df = query(spark, str(tmp_path)).selectExpr(
            "doc_id", f"{prediction_col} AS verdict"
        )
        return labels[:1000].to_pandas().merge(predictions_df.toPandas())

    return predict_held_out


def test_toxicity_on_held_out_labels(held_out):
    """Measure recall on well-formed texts only, since corruption can destroy abusive words."""
    predictions = held_out(queries.toxicity_severity, "toxic")
    assert predictions.query("toxic == 1 and quality == 1").verdict.mean() > 0.95
    assert predictions.query("toxic == 0").verdict.mean() < 0.01


def test_quality_on_held_out_labels(held_out):
    predictions = held_out(queries.quality_grades, "kept")
    assert predictions.query("quality == 1").verdict.mean() > 0.99
    assert predictions.query("quality == 0").verdict.mean() < 0.05


def test_flags_documents_over_token_limit(spark, corpus):
    rows = collect_records(queries.token_counts(spark, corpus))
    assert len(rows) == pq.read_metadata(f"{corpus}/documents.parquet").num_rows
    assert {(row["over_limit"], row["n_tokens"] > 4096) for row in rows} == {
        (0, 0),
        (1, 1),
    }


def test_mixture_size_is_approximately_one_epoch(spark, corpus):
    n_documents = pq.read_metadata(f"{corpus}/documents.parquet").num_rows
    assert queries.poisson_mixture(spark, corpus).count() == pytest.approx(
        n_documents, rel=0.1
    )
