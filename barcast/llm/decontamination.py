"""Benchmark decontamination: find document passages that are near-duplicates of benchmark items.

Each text is split into sliding windows of about an item's length, fingerprinted with SimHash. A
Hamming index returns every item window within a radius, and these candidates are verified by exact
weighted Jaccard similarity of word shingles. The benchmark is broadcast in shards of bounded size
to avoid shuffling the documents.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    ln,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from barcast.llm.frames import (
    join_lookup,
    limit_arrow_batch_size,
    pack_columns,
    row_key,
    text_or_empty,
    unpack_columns,
)
from barcast.llm.simhash import HammingIndex, WindowHasher
from barcast.llm.words import (
    Words,
    iter_text_blocks,
    tokenize_alphanumeric,
    expand_counts,
    run_starts,
    shingle_hashes,
)
from barcast.sources.scratch import materialize

_FULL_WEIGHT = 1000
_WIDTH_PER_STRIDE = 8
_WORDS_PER_CHUNK = 1 << 14
_MATCH_FIELDS = {
    "item_id": pa.int64(),
    "similarity": pa.float64(),
    "first_word": pa.int64(),
}


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the contamination search.

    A passage matches an item if the weighted Jaccard similarity of their shingles is at least
    ``min_similarity``. ``radius`` is the maximum Hamming distance between the fingerprints of a
    candidate pair. An exact copy always has a window at distance 0; recall for edited copies rises
    with the radius. Each pass over the documents covers about ``shard_words`` words of the
    benchmark, which bounds the broadcast size and does not affect results.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    shard_words: int = 500_000


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: SearchSettings = SearchSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``leaks``, the items of ``benchmark`` (integer item_id, text) matched in each text.

    A leak is (item_id, similarity, first_word) for the item's best passage, with zero-based word
    offsets. Leaks are sorted by item, and ``contaminated`` flags rows that have any. Case,
    punctuation and whitespace are ignored. A passage has as many words as the item. A shingle has
    weight 1, or ``1 / (1 + ln n)`` if it belongs to the item and occurs in n items, which
    down-weights boilerplate shared by many questions.

    Items that are null or shorter than a shingle match nothing, and items with the same words are
    deduplicated, keeping the smallest id. A null or blank text, or an empty benchmark, gives no
    leaks. Ids may be null, and duplicate rows get identical results.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        row_key(id_col, text_col).alias("key"), text_or_empty(text_col).alias("text")
    )
    hit_dfs = []
    for shard in _shard_benchmark(benchmark, settings):
        broadcast_shard = docs.sparkSession.sparkContext.broadcast(shard)
        hits = texts.select(
            "key", _search_shard(broadcast_shard, settings).alias("hits")
        )
        hit_dfs.append(materialize(hits.select("key", explode("hits").alias("leak"))))
        broadcast_shard.destroy()
    leaks = (
        reduce(DataFrame.union, hit_dfs)
        .groupBy("key")
        .agg(collect_set("leak").alias("leaks"))
    )
    rows = join_lookup(
        pack_columns(docs, key=row_key(id_col, text_col)), leaks, ["key"], "key"
    )
    return unpack_columns(
        rows,
        leaks=sort_array(coalesce("leaks", array())),
        contaminated=col("leaks").isNotNull(),
    )


def plan_windows(n_words: int) -> tuple[int, int]:
    """Return the window width and stride used to search for an item of ``n_words`` words.

    Items of similar length share a width of at least about 80% of their length. An item has at
    least ``stride`` windows and all are indexed, so a copy at any offset aligns with one of them.
    """
    width = stride = 1
    while True:
        next_width = width + stride
        next_stride = next_width // _WIDTH_PER_STRIDE + 1
        if next_width + next_stride - 1 > n_words:
            return width, stride
        width, stride = next_width, next_stride


def _shard_benchmark(
    benchmark: DataFrame, settings: SearchSettings
) -> Iterator[tuple[pa.Table, dict]]:
    """Yield each shard as an (item_id, words) table and the weights of its shared shingles."""

    @arrow_udf("words array<bigint>, shingles array<bigint>")
    def hash_items(texts: pa.Array) -> pa.Array:
        words = tokenize_alphanumeric(texts)
        word_hashes = words.by_text(words.hashes())
        shingles = [
            np.unique(shingle_hashes(item, settings.shingle_words))
            for item in word_hashes
        ]
        columns = (
            [item.view(np.int64) for item in column]
            for column in (word_hashes, shingles)
        )
        arrays = [pa.array(column, pa.list_(pa.int64())) for column in columns]
        return pa.StructArray.from_arrays(arrays, ["words", "shingles"])

    items = materialize(
        benchmark.select("item_id", hash_items(text_or_empty("text")).alias("item"))
        .groupBy("item.words", "item.shingles")
        .agg(F.min("item_id").cast("long").alias("item_id"))
    ).filter("size(shingles) > 0")
    n_words = items.agg(F.sum(size("words"))).collect()[0][0] or 1
    n_shards = math.ceil(n_words / settings.shard_words)
    items = items.withColumn("shard", pmod(xxhash64("words"), lit(n_shards)))

    weight = F.round(_FULL_WEIGHT / (1 + ln(count("*"))))
    weights = materialize(
        items.select("shard", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(weight.alias("weight"), collect_set("shard").alias("shards"))
        .filter(col("weight") < _FULL_WEIGHT)
    )
    for shard in range(n_shards):
        shard_weights = weights.filter(array_contains("shards", shard)).select(
            "shingle", "weight"
        )
        shard_items = items.filter(col("shard") == shard).select("item_id", "words")
        yield shard_items.toArrow(), dict(shard_weights.collect())


def _search_shard(shard: Broadcast, settings: SearchSettings) -> Column:
    @arrow_udf("array<struct<item_id: bigint, similarity: double, first_word: bigint>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        searcher = _ShardSearcher(*shard.value, settings)
        for texts in batches:
            hits = [
                row
                for block in iter_text_blocks(texts)
                for row in searcher.hits(tokenize_alphanumeric(block))
            ]
            yield pa.array(hits, pa.list_(pa.struct(_MATCH_FIELDS)))

    # Mark the UDF nondeterministic so Spark does not evaluate it again to filter out empty results.
    return search.asNondeterministic()("text")


class _ShardSearcher:
    """Searches one benchmark shard, indexed by the fingerprints of all its items' windows."""

    def __init__(
        self, items: pa.Table, weights: dict[int, float], settings: SearchSettings
    ):
        self._ids = items["item_id"].to_pylist()
        self._items = [
            words.values.to_numpy().view(np.uint64) for words in items["words"]
        ]
        self._weights, self._settings = weights, settings
        by_plan = defaultdict(dict)
        for item, words in enumerate(self._items):
            width, stride = plan_windows(len(words))
            starts = np.arange(len(words) - width + 1)
            by_plan[width, stride][item] = WindowHasher(words, width).fingerprints(
                starts, width
            )
        self._indexes = {}
        for plan, fingerprints in by_plan.items():
            item_indices, offsets = expand_counts(
                np.array([len(x) for x in fingerprints.values()])
            )
            index = HammingIndex(
                np.concatenate(list(fingerprints.values())), settings.radius
            )
            self._indexes[plan] = (
                index,
                np.array(list(fingerprints))[item_indices],
                offsets,
            )

    def hits(self, words: Words) -> list[list[tuple[int | None, float, int]]]:
        """Return each text's verified matches as (item id, similarity, first word offset)."""
        hashes = words.hashes()
        hits = [[] for _ in words.text_starts]
        for (text_index, item), (min_start, max_start) in self._candidates(
            words, hashes
        ).items():
            n_words = len(self._items[item])
            text_start = words.bounds[text_index]
            start = max(min_start - n_words // 2, text_start)
            end = min(max_start + n_words + n_words // 2, words.bounds[text_index + 1])
            similarity, offset = self._best_passage(
                hashes[start:end], self._items[item]
            )
            if similarity >= self._settings.min_similarity:
                hits[text_index].append(
                    (self._ids[item], similarity, int(start + offset - text_start))
                )
        return hits

    def _candidates(
        self, words: Words, hashes: np.ndarray
    ) -> dict[tuple, tuple[int, int]]:
        """Map each (text, item) pair within the Hamming radius to its range of start offsets."""
        windows = {}
        text_indices = words.owners()
        start_ranges = {}
        for width, stride in self._indexes:
            text_index, step = expand_counts(
                np.maximum((words.counts() - width) // stride + 1, 0)
            )
            windows[width, stride] = words.bounds[text_index] + step * stride
        max_width = max((width for width, _ in self._indexes), default=0)
        for chunk_start in range(0, len(hashes), _WORDS_PER_CHUNK):
            hasher = WindowHasher(
                hashes[chunk_start : chunk_start + _WORDS_PER_CHUNK + max_width],
                max_width,
            )
            for plan, (index, items, offsets) in self._indexes.items():
                in_chunk = slice(
                    *windows[plan].searchsorted(
                        [chunk_start, chunk_start + _WORDS_PER_CHUNK]
                    )
                )
                starts = windows[plan][in_chunk]
                window, entry = index.neighbours(
                    hasher.fingerprints(starts - chunk_start, plan[0])
                )
                pairs = zip(
                    text_indices[starts[window]].tolist(), items[entry].tolist()
                )
                for pair, start in zip(
                    pairs, (starts[window] - offsets[entry]).tolist()
                ):
                    min_start, max_start = start_ranges.get(pair, (start, start))
                    start_ranges[pair] = min(min_start, start), max(max_start, start)
        return start_ranges

    def _best_passage(self, region: np.ndarray, item: np.ndarray) -> tuple[float, int]:
        """Return the weighted Jaccard similarity and offset of the item's best match in the region."""
        shingles, item_shingles = (
            shingle_hashes(words, self._settings.shingle_words).view(np.int64)
            for words in (region, item)
        )
        passage_length, item_shingles = len(item_shingles), np.unique(item_shingles)
        weights = np.array(
            [self._weights.get(x, _FULL_WEIGHT) for x in item_shingles.tolist()]
        )
        indices = np.minimum(
            item_shingles.searchsorted(shingles), len(item_shingles) - 1
        )
        in_item = item_shingles[indices] == shingles

        # Count each shingle once per passage: an occurrence only contributes to passages that
        # do not also contain the previous occurrence.
        order = np.argsort(shingles, kind="stable")
        positions = np.arange(len(shingles))
        previous = np.empty_like(order)
        previous[order] = np.where(run_starts(shingles[order]), -1, np.roll(order, 1))
        first_passage = np.maximum(previous, positions - passage_length) + 1

        def sum_per_passage(values: np.ndarray) -> np.ndarray:
            deltas = np.bincount(first_passage, values, len(positions) + 1) - np.append(
                0, values
            )
            return np.cumsum(deltas)[: max(len(positions) - passage_length + 1, 1)]

        union_weights = weights.sum() + sum_per_passage(~in_item * _FULL_WEIGHT)
        similarities = sum_per_passage(in_item * weights[indices]) / union_weights
        return float(similarities.max()), int(similarities.argmax())
