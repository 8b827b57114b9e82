"""Tests for Poisson resampling: quantiles, source proportions and output order."""

import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from barcast.llm.mixing import mix_sources, poisson_quantile
from tests.llm.samples import (
    assert_colliding_columns_preserved,
    make_documents,
    with_colliding_columns,
)
from tests.samples import collect_records


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus with sources of 90,000, 40,000 and 10,000 characters."""
    sources = ["web"] * 9000 + ["books"] * 2000 + [None] * 1000
    return make_documents(
        spark, ["x" * (20 if s == "books" else 10) for s in sources], None, sources
    )


def shares(rows):
    share_by_source = Counter()
    for row in rows:
        share_by_source[row["source"]] += len(row["text"]) / 140_000
    return dict(share_by_source)


@pytest.mark.parametrize("mean", [1e-6, 0.3, 1, 17.5, 5000])
def test_poisson_quantile_inverts_cdf(mean):
    counts = range(int(2 * mean) + 60)
    pmf = (math.exp(n * math.log(mean) - mean - math.lgamma(n + 1)) for n in counts)
    probabilities = np.random.default_rng(0).random(2000)
    expected = np.searchsorted(list(accumulate(pmf)), probabilities)
    assert poisson_quantile(probabilities, mean).tolist() == expected.tolist()


def test_source_proportions_match_weights(corpus, either_join):
    rows = collect_records(
        mix_sources(corpus, {"web": 1, None: 3, "absent": 5}, epochs=2)
    )
    assert shares(rows) == pytest.approx({"web": 0.5, None: 1.5}, rel=0.04)
    copy_counts = list(
        Counter(row["doc_id"] for row in rows if row["source"] is None).values()
    )
    assert (np.mean(copy_counts), np.var(copy_counts)) == pytest.approx(
        (21, 21), rel=0.15
    )


def test_default_weights_are_proportional_to_sqrt_of_source_size(corpus):
    expected = {"web": 3 / 6, "books": 2 / 6, None: 1 / 6}
    assert shares(collect_records(mix_sources(corpus))) == pytest.approx(
        expected, rel=0.06
    )


def test_order_is_shuffled_and_depends_only_on_seed(corpus):
    rows = collect_records(mix_sources(corpus))
    assert rows == collect_records(mix_sources(corpus.repartition(3)))
    assert rows != collect_records(mix_sources(corpus, seed=1))
    assert (
        abs(np.corrcoef(range(len(rows)), [row["doc_id"] for row in rows])[0, 1]) < 0.04
    )


def test_small_source_is_fully_upsampled(spark):
    docs_df = make_documents(
        spark, ["x" * 10_000] * 4 + ["y"], None, ["web"] * 4 + ["tiny"]
    )
    rows = collect_records(
        mix_sources(docs_df, {"web": 1, "tiny": 1}).filter("source = 'tiny'"), "copy_no"
    )
    assert [row["copy_no"] for row in rows] == list(range(rows[0]["n_copies"]))
    assert len(rows) == pytest.approx(20_000, rel=0.03)


def test_edge_case_rows(spark):
    texts = [None, "", "twice", "twice", "no id", "x" * 500_000, None]
    docs_df = make_documents(
        spark, texts, [0, 1, 2, 2, None, 5, 6], ["web"] * 6 + ["blank"]
    )
    rows = collect_records(
        mix_sources(with_colliding_columns(docs_df, "copy_no"), epochs=12)
    )
    copy_counts = Counter(row["doc_id"] for row in rows)
    assert set(copy_counts) == {0, 1, 2, None, 5}
    for row in rows:
        assert copy_counts[row["doc_id"]] == row["n_copies"] * (
            2 if row["text"] == "twice" else 1
        )
    assert_colliding_columns_preserved(rows)


def test_empty_mixtures_and_negative_weights(spark, corpus):
    assert mix_sources(make_documents(spark, [])).collect() == []
    assert mix_sources(corpus, {"web": 0}).collect() == []
    assert mix_sources(corpus, epochs=0).collect() == []
    with pytest.raises(ValueError):
        mix_sources(corpus, {"web": -1})
