"""Tests for vectorized tokenization against a regex reference."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm.words import (
    iter_text_blocks,
    tokenize_alphanumeric,
    tokenize_whitespace,
)

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "é", "😀", "\0", "\xa0", " ", "\n", "\v", "x" * 7, "y" * 31]
)


@settings(database=None, deadline=None)
@given(st.lists(st.lists(TEXT_FRAGMENTS).map("".join)))
def test_hashes_match_iff_words_are_equal(texts):
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    words = tokenize_whitespace(pa.array(texts, pa.string()))
    assert words.counts().tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes().tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_alphanumeric_tokenizer_ignores_case_and_punctuation():
    words = tokenize_alphanumeric(pa.array(["«ÉTÉ»—l’eau,\xa042!", "été l eau 42"]))
    first, second = words.by_text(words.hashes())
    assert first.tolist() == second.tolist() and len(first) == 4


def test_blocks_preserve_text_boundaries_and_order():
    texts = ["", "a" * 600_000, "b", "c" * 200_000, "d" * 200_000, ""]
    blocks = [block.to_pylist() for block in iter_text_blocks(pa.array(texts))]
    assert len(blocks) > 1 and sum(blocks, []) == texts
