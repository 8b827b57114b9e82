"""Tests for the grouped prefix-filter Jaccard join against an all-pairs comparison."""

import random
import re
import string

import pytest

from barcast.llm import prefix_groups
from barcast.llm.components import connected_components
from barcast.llm.jaccard import JoinSettings, drop_near_duplicates, jaccard_classes
from tests.llm.samples import (
    assert_colliding_columns_preserved,
    make_documents,
    random_text,
    text,
    with_colliding_columns,
)
from tests.samples import make_dataframe, collect_records

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_components(texts, settings=JoinSettings()):
    """Return (index, shingle count, component ID, neighbor count) for each text."""
    sets, width = [], settings.shingle_words
    for doc_text in texts:
        words = re.findall(
            r"[^\x20\x09-\x0D]+", (doc_text or "").translate(LOWER_ASCII)
        )
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        sets.append({" ".join(words[start : start + width]) for start in starts})

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= settings.min_percent * (
            len(a) + len(b) - overlap
        )

    neighbors = [
        [i for i, b in enumerate(sets) if a is not b and is_similar(a, b)] for a in sets
    ]
    roots, prev_roots = list(range(len(sets))), None
    while roots != prev_roots:
        prev_roots = roots
        roots = [
            min(prev_roots[i] for i in (node, *adjacent))
            for node, adjacent in enumerate(neighbors)
        ]
    return [(i, len(sets[i]), roots[i], len(neighbors[i])) for i in range(len(sets))]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = rng.choices(
            "abcdefgh", k=rng.randrange(2)
        )
    return words


@pytest.mark.parametrize(
    "settings", [JoinSettings(tile_sets=4), JoinSettings(2, 30, 16)], ids=str
)
def test_near_duplicates_and_edit_chains_match_brute_force(spark, settings):
    rng, texts = random.Random(1), []
    for seed, length in enumerate([1, 3, 5, 6, 9, 20, 40, 50, 60, 90, 150, 700]):
        original = revision = random_text(seed, length)
        for _ in range(14):
            revision = apply_random_edits(rng, revision, 1)
            texts += [
                " ".join(revision),
                " ".join(apply_random_edits(rng, original, rng.randrange(4))),
            ]
    texts += [f"{text(100, 60)} {text(200 + i, i % 20)}" for i in range(60)]
    rng.shuffle(texts)
    rows = jaccard_classes(make_documents(spark, texts), settings).collect()
    assert sorted(rows) == brute_force_components(texts, settings)


def test_large_near_duplicate_cluster_links_without_pair_expansion(
    spark, monkeypatch, no_broadcasts
):
    rng = random.Random(2)
    original = random_text(0, 300)
    skipped_pair_counts = []
    texts = [
        " ".join(apply_random_edits(rng, original, 1 if i % 10 else 9))
        for i in range(400)
    ]
    original_link_fn = prefix_groups._link_wholesale

    def link_spy(members_df, pairs_df):
        skipped_pair_counts.append(
            pairs_df.selectExpr("sum(a.copies * b.copies)").first()[0]
        )
        return original_link_fn(members_df, pairs_df)

    monkeypatch.setattr(prefix_groups, "_link_wholesale", link_spy)
    rows = jaccard_classes(
        make_documents(spark, texts), JoinSettings(tile_sets=3)
    ).collect()
    assert sorted(rows) == brute_force_components(texts)
    assert skipped_pair_counts[0] > 300**2


def test_edge_case_rows_and_threshold_boundary(spark):
    long_text = text(0, 120_000)
    words = random_text(1, 104)
    texts = [None, "", " \n", long_text, long_text + " end", "A b", "a\tB", "É", "é"]
    texts += [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    rows = jaccard_classes(
        with_colliding_columns(make_documents(spark, texts), "component_id")
    ).collect()
    assert sorted(rows) == brute_force_components(texts)
    assert [row.component_id for row in sorted(rows)] == [
        0,
        1,
        2,
        3,
        3,
        5,
        5,
        7,
        8,
        9,
        9,
        11,
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    first, second, third = (text(seed, 80) for seed in range(3))
    rows = [(None, first), (7, first + " x"), (5, first), (5, first), (5, second)]
    rows += [(None, third), (None, third), (8, None), (8, None), (9, "")]
    docs_df = with_colliding_columns(make_documents(spark, *reversed(list(zip(*rows)))))
    deduped = collect_records(drop_near_duplicates(docs_df))
    expected = [(5, first), (5, second), (None, third), (8, None), (9, "")]
    assert sorted(((r["doc_id"], r["text"]) for r in deduped), key=str) == sorted(
        expected, key=str
    )
    assert list(deduped[0]) == docs_df.columns
    assert_colliding_columns_preserved(deduped)


def test_empty_table(spark):
    assert jaccard_classes(make_documents(spark, [])).collect() == []


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 200)),
        (300, 300),
    ]
    roots = dict(
        connected_components(
            make_dataframe(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(range(101, 201), 100)
