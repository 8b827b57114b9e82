"""Tests for benchmark leak detection and its components against brute-force references."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from barcast.llm.decontamination import SearchSettings, find_leaks, plan_windows
from barcast.llm.simhash import HammingIndex, WindowHasher
from barcast.llm.tables import TABLES
from tests.llm.samples import (
    assert_colliding_columns_preserved,
    make_documents,
    random_text,
    text,
    with_colliding_columns,
)
from tests.samples import make_dataframe, collect_records


def make_benchmark(spark, rows):
    return make_dataframe(spark, rows, TABLES["benchmark"])


def shingles(words):
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def brute_force_similarities(words, items):
    """Return each item's maximum weighted Jaccard similarity to any passage of ``words``."""
    doc_freq = Counter(shingle for item in items for shingle in shingles(item))
    similarities = []
    for item in items:
        weights = {
            shingle: round(1000 / (1 + math.log(doc_freq[shingle])))
            for shingle in shingles(item)
        }
        starts = range(
            max(len(words) - len(item) + 1, 1) if shingles(words) & set(weights) else 1
        )
        passages = (shingles(words[start : start + len(item)]) for start in starts)
        similarities.append(
            max(
                sum(weights.get(shingle, 0) for shingle in passage)
                / sum(weights.get(shingle, 1000) for shingle in passage | set(weights))
                for passage in passages
            )
        )
    return similarities


@pytest.mark.parametrize("width", [1, 12, 255, 300])
def test_fingerprints_match_bitwise_majority(width):
    hashes = np.random.default_rng(0).integers(0, 2**64, 2000, np.uint64)
    hashes[500:1000] = hashes[0]
    starts = np.arange(0, len(hashes) - width + 1, 37)
    bits = hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)
    majority_masks = (
        2 * bits[start : start + width].sum(axis=0) > width for start in starts
    )
    expected = [
        sum(1 << int(bit) for bit in np.flatnonzero(mask)) for mask in majority_masks
    ]
    assert WindowHasher(hashes, width).fingerprints(starts, width).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = random.Random(radius)
    indexed = np.array([rng.getrandbits(64) for _ in range(300)] * 2, np.uint64)
    flips = [
        sum(1 << bit for bit in rng.sample(range(64), i % 13))
        for i in range(len(indexed))
    ]
    queries = indexed ^ np.array(flips, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ indexed) <= radius)
    assert set(zip(*HammingIndex(indexed, radius).neighbours(queries))) == set(
        zip(*expected)
    )


def test_window_width_is_close_to_item_length_and_allows_for_stride():
    for n_words in range(1, 3000):
        width, stride = plan_windows(n_words)
        assert 0.75 * n_words <= width <= n_words - stride + 1


@pytest.mark.parametrize("shard_words", [500_000, 300])
def test_leaks_match_brute_force(spark, shard_words):
    rng = random.Random(0)
    preamble = random_text(99, 12)
    items = [
        random_text(seed, length)
        for seed, length in enumerate([5, 9, 16, 33, 58, 120, 400])
    ]
    items += [preamble + random_text(seed, 40) for seed in range(20, 24)]
    texts = []
    for i in range(330):
        item = list(items[i % len(items)])
        if i % 3 == 1:
            item[rng.randrange(len(item))] = "changed"
        elif i % 3 == 2:
            item = item[: int(len(item) * rng.uniform(0.5, 1))]
        texts.append(
            random_text(1000 + i, i // 3 % 40) + item + random_text(2000 + i, i % 7)
        )
    leaks_df = find_leaks(
        make_documents(spark, [" ".join(words) for words in texts]),
        make_benchmark(
            spark, [(item_id, " ".join(item)) for item_id, item in enumerate(items)]
        ),
        SearchSettings(shard_words=shard_words),
    )
    actual = leaks_df.selectExpr("doc_id", "inline(leaks)").collect()
    actual = {(row.doc_id, row.item_id): row.similarity for row in actual}
    expected = {
        (doc_id, item_id): similarity
        for doc_id, words in enumerate(texts)
        for item_id, similarity in enumerate(brute_force_similarities(words, items))
        if similarity >= 0.8
    }
    exact_matches = {pair for pair, similarity in expected.items() if similarity == 1}
    assert actual.items() <= expected.items() and exact_matches <= set(actual)
    assert (
        len(actual) - len(exact_matches)
        >= 0.9 * (len(expected) - len(exact_matches))
        > 50
    )


def test_edge_case_rows(spark, either_join):
    item = text(0, 30)
    reformatted = "“" + item.upper().replace(" ", ",\n") + "”"
    item_at_end = f"{text(1, 150_000)} {item}"
    texts = [None, "", text(2, 200), reformatted, reformatted, item_at_end]
    docs_df = with_colliding_columns(
        make_documents(spark, texts, [0, 1, 2, 3, 3, None]), "leaks"
    )
    items = [(8, item), (7, item), (None, item), (1, None), (2, ""), (3, text(2, 4))]
    rows = collect_records(find_leaks(docs_df, make_benchmark(spark, items)), "doc_id")
    leaks = [[tuple(leak.values()) for leak in row["leaks"]] for row in rows]
    assert leaks == [[(7, 1.0, 150_000)], [], [], [], [(7, 1.0, 0)], [(7, 1.0, 0)]]
    assert [row["contaminated"] for row in rows] == list(map(bool, leaks))
    assert_colliding_columns_preserved(rows)


def test_empty_tables(spark):
    assert (
        find_leaks(make_documents(spark, [text(0, 30)]), make_benchmark(spark, []))
        .first()
        .leaks
        == []
    )
    assert (
        find_leaks(
            make_documents(spark, []), make_benchmark(spark, [(0, text(0, 30))])
        ).collect()
        == []
    )
