"""Quality rules for repetition within a text, measured with a word-level suffix array.

Suffixes with a common prefix are adjacent in the suffix array, where they form an interval of the
longest-common-prefix (LCP) array. The deepest interval containing a suffix gives the longest repeat
starting there. Repeats not contained in an earlier one are maximal, and their spans are merged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_count,
    size,
    split,
    try_divide,
)

from barcast.llm.frames import (
    limit_arrow_batch_size,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from barcast.llm.words import (
    Words,
    iter_text_blocks,
    run_starts,
    mix64,
    tokenize_whitespace,
)

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_repeat_words",
    "repeat_chars",
    "n_repeats",
    "longest_repeat",
)
_SPANS_SCHEMA = "repeat_spans array<struct<start: bigint, end: bigint>>"


def limit_repetition(
    docs: DataFrame,
    min_repeat_words: int = 5,
    max_covered_fraction: float = 0.2,
    max_repeat_words: int = 100,
    text_col: str = "text",
) -> DataFrame:
    """Compute repetition metrics for each text, and flag whether to keep it.

    Words are split on ASCII whitespace and compared by 64-bit hash. A repeat is a sequence of at
    least ``min_repeat_words`` words that occurs at least twice in the text; every occurrence
    counts, including the first and overlapping ones. Adds:

    - ``n_words`` and ``word_chars``, the number of words and of code points in them;
    - ``n_repeat_words`` and ``repeat_chars``, the same counts for words covered by repeats;
    - ``n_repeats``, the number of maximal occurrences, and ``longest_repeat``, in words;
    - ``repeat_spans``, the merged repeat spans as code point offsets, end-exclusive;
    - ``covered_fraction``, ``repeat_chars / word_chars``, and ``kept``, true within both limits.

    A null or blank text has zero counts and is kept. Rows are processed independently, without a
    shuffle, so duplicate rows get identical results. A text of n words takes O(n log² n) time in
    the worst case.
    """

    @arrow_udf(
        ", ".join([*(f"{name} bigint" for name in _COUNT_COLUMNS), _SPANS_SCHEMA])
    )
    def find_repeats(texts: pa.Array) -> pa.Array:
        results = [
            _measure_repetition(tokenize_whitespace(block), min_repeat_words)
            for block in iter_text_blocks(texts)
        ]
        return pa.concat_arrays(results)

    limit_arrow_batch_size(docs.sparkSession)
    metrics = col("found")
    coverage = coalesce(try_divide(metrics.repeat_chars, metrics.word_chars), lit(0.0))
    return unpack_columns(
        pack_columns(docs, found=find_repeats(text_or_empty(text_col))),
        **{name: metrics[name] for name in (*_COUNT_COLUMNS, "repeat_spans")},
        covered_fraction=coverage,
        kept=(coverage <= max_covered_fraction)
        & (metrics.longest_repeat <= max_repeat_words),
    )


def count_symbols(text: Column) -> Column:
    """Count the markup and decorative characters in the text."""
    return regexp_count(text, lit("[#*$%&|<>]")).cast("long")


def count_repeated_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return (size(lines) - size(array_distinct(lines))).cast("long")


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start index of each suffix in sorted order. The last symbol must be unique.

    Uses prefix doubling, re-sorting only the suffixes that are still tied.
    """
    order = np.argsort(symbols)
    rank = np.empty_like(order)
    tied = np.arange(len(order))
    keys = symbols[order]
    prefix_len = 1
    while True:
        is_group_start = run_starts(keys)
        rank[order[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        if not len(tied):
            return order
        suffixes = order[tied]
        keys = rank[suffixes] * len(order) + rank[suffixes + prefix_len]
        sort_idx = np.argsort(keys)
        order[tied], keys, prefix_len = (
            suffixes[sort_idx],
            keys[sort_idx],
            2 * prefix_len,
        )


def lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each suffix in ``order`` and its predecessor.

    If the same symbol precedes both suffixes, their LCP is that of the longer pair minus one. Only
    the remaining pairs are compared, in doubling strides, and their LCP values sum to O(n log n).
    """
    last_idx = len(symbols) - 1
    curr, prev = order[1:], order[:-1]
    needs_comparison = (symbols[curr] == symbols[prev]) & (
        symbols[curr - 1] != symbols[prev - 1]
    )
    curr, prev = curr[needs_comparison], prev[needs_comparison]
    match_ends, match_len = np.arange(len(symbols)), 1
    while len(curr):
        offsets = np.arange(match_len, 2 * match_len)
        curr_symbols, prev_symbols = (
            symbols[np.minimum(pos[:, None] + offsets, last_idx)]
            for pos in (curr, prev)
        )
        mismatches = curr_symbols != prev_symbols
        resolved = mismatches.any(axis=1)
        match_ends[curr[resolved]] += match_len + mismatches[resolved].argmax(axis=1)
        curr, prev, match_len = curr[~resolved], prev[~resolved], 2 * match_len
    return np.maximum.accumulate(match_ends)[order] - order


def _longest_repeats(words: Words, text_ids: np.ndarray) -> np.ndarray:
    """Return the length of the longest sequence starting at each word that repeats in its text."""
    # Salt the word hashes per text, so one suffix array can cover a whole block.
    salted_hashes = words.hashes() ^ mix64(text_ids.astype(np.uint64))
    symbols = np.append(salted_hashes | np.uint64(1), np.uint64(0))
    order = suffix_array(symbols)
    lcp = lcp_array(symbols, order)
    lengths = np.empty_like(order)
    lengths[order] = np.maximum(lcp, np.append(lcp[1:], 0))
    return lengths[:-1]


def _measure_repetition(words: Words, min_words: int) -> pa.StructArray:
    text_ids = words.owners()
    n_texts = len(words.text_starts)
    lengths = _longest_repeats(words, text_ids)
    repeat_starts = np.flatnonzero(
        (lengths >= min_words) & (np.diff(lengths, prepend=0) >= 0)
    )
    repeat_ends = repeat_starts + lengths[repeat_starts]
    max_lengths = np.zeros(n_texts, np.int64)
    np.maximum.at(max_lengths, text_ids[repeat_starts], lengths[repeat_starts])

    # No maximal repeat contains another, so ordering them by start also orders them by end.
    is_span_start = run_starts(text_ids[repeat_starts]) | (
        repeat_starts > np.roll(repeat_ends, 1)
    )
    span_starts = repeat_starts[is_span_start]
    span_ends = repeat_ends[np.roll(is_span_start, -1)]
    span_text_ids = text_ids[span_starts]

    char_offsets = np.cumsum(words.data & 0xC0 != 0x80, dtype=np.uint32)
    word_starts, word_ends, text_starts = (
        char_offsets[pos].astype(np.int64)
        for pos in (words.starts, words.ends, words.text_starts)
    )
    cumulative_chars = np.append(0, np.cumsum(word_ends - word_starts))
    spans = pa.StructArray.from_arrays(
        [
            pos - text_starts[span_text_ids]
            for pos in (word_starts[span_starts], word_ends[span_ends - 1])
        ],
        ["start", "end"],
    )
    counts = (
        words.counts(),
        np.diff(cumulative_chars[words.bounds]),
        np.bincount(span_text_ids, span_ends - span_starts, n_texts),
        np.bincount(
            span_text_ids,
            cumulative_chars[span_ends] - cumulative_chars[span_starts],
            n_texts,
        ),
        np.bincount(text_ids[repeat_starts], minlength=n_texts),
        max_lengths,
    )
    spans_by_text = pa.ListArray.from_arrays(
        np.searchsorted(span_text_ids, np.arange(n_texts + 1)), spans
    )
    fields = [*(count.astype(np.int64) for count in counts), spans_by_text]
    return pa.StructArray.from_arrays(fields, [*_COUNT_COLUMNS, "repeat_spans"])
