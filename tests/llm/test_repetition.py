"""Tests for suffix-array repeat detection against a brute-force pairwise reference."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm.repetition import lcp_array, limit_repetition, suffix_array
from tests.llm.samples import (
    assert_colliding_columns_preserved,
    make_documents,
    get_executed_plan,
    text,
    with_colliding_columns,
)
from tests.samples import collect_records


def common_prefix_length(a, b):
    return next(
        (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )


def brute_force_repetition_stats(text, min_words):
    matches = list(re.finditer(r"[^\x20\x09-\x0D]+", text))
    words = [match[0] for match in matches]
    positions = range(len(matches))
    pairs = (
        (i, common_prefix_length(words[i:], words[j:]))
        for i in positions
        for j in positions
        if i != j
    )
    repeats = {
        frozenset(range(i, i + length)) for i, length in pairs if length >= min_words
    }
    covered = set().union(*repeats)
    starts = [matches[i].start() for i in sorted(covered) if i - 1 not in covered]
    ends = [matches[i].end() for i in sorted(covered) if i + 1 not in covered]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_repeat_words": len(covered),
        "repeat_chars": sum(len(words[i]) for i in covered),
        "n_repeats": sum(
            not any(repeat < other for other in repeats) for repeat in repeats
        ),
        "longest_repeat": max(map(len, repeats), default=0),
        "repeat_spans": [
            {"start": start, "end": end} for start, end in zip(starts, ends)
        ],
    }


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_and_lcp_arrays(symbols):
    symbols = [*symbols, 0]
    order = suffix_array(np.array(symbols))
    assert order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    expected_lcp = [
        0,
        *(
            common_prefix_length(symbols[a:], symbols[b:])
            for a, b in zip(order, order[1:])
        ),
    ]
    assert lcp_array(np.array(symbols), order).tolist() == expected_lcp


@pytest.mark.parametrize("min_words", [1, 5])
def test_repetition_stats_match_brute_force(spark, min_words):
    rng = random.Random(min_words)
    fragments = ["a ", "a ", "a\n", "é😀 ", "é😀 ", "A\t", " ", "b"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(300)]
    for row in collect_records(
        limit_repetition(make_documents(spark, texts + texts[:5] * 2), min_words)
    ):
        expected = brute_force_repetition_stats(row["text"], min_words)
        assert {name: row[name] for name in expected} == expected


def test_each_threshold_rejects_independently(spark):
    def make_repeated_text(n_repeated, n_other):
        return " ".join([text(1, n_repeated), text(2, n_other), text(1, n_repeated)])

    docs = make_documents(
        spark,
        [
            make_repeated_text(100, 2000),
            make_repeated_text(101, 2000),
            make_repeated_text(20, 100),
        ],
    )
    result_df = limit_repetition(docs)
    assert [row["kept"] for row in collect_records(result_df, "doc_id")] == [
        True,
        False,
        False,
    ]
    assert "Exchange" not in get_executed_plan(result_df)


def test_handles_edge_case_documents(spark):
    long_text = text(0, 100_000)
    repeated_word_text = "no " * 200_000
    texts = [
        None,
        "",
        " \n",
        f"{long_text} {long_text}",
        repeated_word_text,
        repeated_word_text,
        "x" * 1_000_000,
    ]
    docs = with_colliding_columns(
        make_documents(spark, texts, [0, 1, 2, None, 4, 4, 5]), "n_words"
    )
    rows = collect_records(limit_repetition(docs))
    assert [row["n_words"] for row in rows] == [0, 0, 0, 200_000, 200_000, 200_000, 1]
    assert [row["longest_repeat"] for row in rows] == [
        0,
        0,
        0,
        100_000,
        199_999,
        199_999,
        0,
    ]
    assert [row["kept"] for row in rows] == [
        True,
        True,
        True,
        False,
        False,
        False,
        True,
    ]
    assert_colliding_columns_preserved(rows)


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_tables_without_words(spark, texts):
    assert len(limit_repetition(make_documents(spark, texts)).collect()) == len(texts)
