"""Exact token counts, with long texts encoded in overlapping chunks whose counts are merged.

A chunk's first and last tokens may differ from those of the whole text. Adjacent chunks are
therefore merged at a position in their overlap where both start a token and which is *stable*: no
vocabulary piece contains the character bigram that straddles it. No token can span such a position
in any context, so between two stable positions a chunk tokenizes exactly as the whole text does.
"""

import os
from collections.abc import Iterator
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    arrow_udf,
    bool_and,
    col,
    count,
    lead,
    length,
    lit,
    map_keys,
    octet_length,
    sha2,
    try_element_at,
    when,
)
from sentencepiece import SentencePieceProcessor

from barcast.llm.frames import join_lookup, limit_arrow_batch_size, text_or_empty
from barcast.llm.words import iter_text_blocks
from barcast.sources.scratch import materialize

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "▁"
_OVERLAP_GROWTH_FACTOR = 8
_BOUNDARIES_TYPE = pa.map_(pa.int64(), pa.int64())
_ENCODED_CHUNK_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "head": _BOUNDARIES_TYPE, "tail": _BOUNDARIES_TYPE}
)


def count_tokens(
    docs: DataFrame,
    model_path: str | None = None,
    chunk_chars: int = 32_768,
    overlap_chars: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Count each text's tokens as SentencePiece does for the whole text, without special tokens.

    ``model_path`` defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory; executors don't
    need access to it. A text longer than ``chunk_chars`` is split into chunks that overlap by
    ``overlap_chars`` and are encoded by different tasks. If any overlap has no stable common
    boundary, the text is retried with overlaps eight times as wide, and in the worst case as a
    single chunk. Neither size affects the token count.

    Returns one row per input row, including duplicates and null ids: the id, ``n_bytes`` (UTF-8),
    ``n_tokens``, ``n_chunks`` and the final ``overlap_chars`` used. Other columns are ignored.
    A null or empty text has 0 bytes and tokens. Identical long texts are encoded once.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must be positive and no more than chunk_chars")
    limit_arrow_batch_size(docs.sparkSession)
    path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    model = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    is_long = length("text") > chunk_chars
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    texts = texts.withColumn("digest", when(is_long, sha2("text", 256)))
    base_counts = materialize(
        texts.select(
            "id",
            "digest",
            octet_length("text").cast("long").alias("n_bytes"),
            _count_whole(when(is_long, "").otherwise(col("text")), model).alias(
                "n_tokens"
            ),
        )
    )
    short_counts = base_counts.filter("digest IS NULL").withColumns(
        {"n_chunks": lit(1).cast("long"), "overlap_chars": lit(0).cast("long")}
    )
    merged_counts = _count_in_chunks(
        texts.filter(is_long), model, chunk_chars, overlap_chars
    )
    long_counts = join_lookup(
        base_counts.filter("digest IS NOT NULL").drop("n_tokens"),
        merged_counts,
        ["digest"],
        "id",
    )
    return short_counts.unionByName(long_counts).select(
        col("id").alias(id_col), "n_bytes", "n_tokens", "n_chunks", "overlap_chars"
    )


def _count_whole(text: Column, model: Broadcast) -> Column:
    @arrow_udf("bigint")
    def count_whole(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = SentencePieceProcessor(model_proto=model.value)
        for texts in batches:
            encoded = (
                tokenizer.encode(block.to_pylist(), num_threads=1)
                for block in iter_text_blocks(texts)
            )
            yield pa.array(
                [len(token_ids) for block in encoded for token_ids in block], pa.int64()
            )

    return count_whole(text)


def _count_in_chunks(
    texts: DataFrame, model: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Return (digest, n_tokens, n_chunks, overlap_chars), widening overlaps until all chunks align."""
    aligned_counts, pending = [], texts
    while True:
        chunks = _split_into_chunks(pending, stride, overlap).distinct()
        counts = materialize(
            _merge_chunk_counts(_encode_chunks(chunks, model, stride, overlap))
        )
        overlap_chars = lit(overlap).cast("long")
        aligned_counts.append(
            counts.filter("aligned")
            .drop("aligned")
            .withColumn("overlap_chars", overlap_chars)
        )
        unaligned = counts.filter("NOT aligned").select("digest")
        if unaligned.isEmpty():
            return reduce(DataFrame.union, aligned_counts)
        pending = join_lookup(texts, unaligned, ["digest"], "id", "inner")
        overlap *= _OVERLAP_GROWTH_FACTOR
        stride = max(stride, overlap)


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts into overlapping (digest, start, chunk) rows.

    Slices in Python because Spark's ``substring`` would rescan the text for every chunk.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text in zip(
                batch["digest"].to_pylist(), map(str, batch["text"])
            ):
                starts = range(0, max(len(text) - overlap, 1), stride)
                chunks = [text[start : start + stride + overlap] for start in starts]
                columns = {
                    "digest": [digest] * len(starts),
                    "start": starts,
                    "chunk": chunks,
                }
                yield pa.record_batch(columns)

    schema = "digest string, start bigint, chunk string"
    return texts.select("digest", "text").mapInArrow(split_batches, schema)


def _encode_chunks(
    chunks: DataFrame, model: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Return each chunk's ``n_tokens`` and the stable boundaries in its ``head`` and ``tail`` overlaps.

    A boundary maps its position in the text to the number of the chunk's tokens before it.
    """

    @arrow_udf("n_tokens bigint, head map<bigint, bigint>, tail map<bigint, bigint>")
    def encode_chunk(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        tokenizer = SentencePieceProcessor(model_proto=model.value)
        pieces = tokenizer.id_to_piece(list(range(tokenizer.vocab_size())))
        vocab_bigrams = {
            piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)
        }

        def encode(start: int, chunk: str) -> tuple[int, list, list]:
            offsets = tokenizer.encode_as_offset_mapping(chunk)["offsets"]
            escaped = chunk.replace(" ", _SPACE_MARK)
            # If normalization changes the text, the vocabulary can't prove any boundary stable.
            if not tokenizer.normalize(chunk).endswith(escaped):
                return len(offsets), [], []
            positions, tokens_before = np.unique(
                [begin for begin, _ in offsets], return_index=True
            )

            def find_stable_boundaries(overlap_start: int) -> list[tuple[int, int]]:
                in_overlap = (positions > overlap_start) & (
                    positions < overlap_start + overlap
                )
                candidates = zip(
                    positions[in_overlap].tolist(), tokens_before[in_overlap].tolist()
                )
                return [
                    (start + i, n)
                    for i, n in candidates
                    if escaped[i - 1 : i + 1] not in vocab_bigrams
                ]

            return (
                len(offsets),
                find_stable_boundaries(0),
                find_stable_boundaries(stride),
            )

        for starts, texts in batches:
            yield pa.array(
                list(map(encode, starts.to_pylist(), map(str, texts))),
                _ENCODED_CHUNK_TYPE,
            )

    encoded = chunks.select(
        "digest", "start", encode_chunk("start", "chunk").alias("encoded")
    )
    return encoded.select("digest", "start", "encoded.*")


def _merge_chunk_counts(encoded: DataFrame) -> DataFrame:
    """Merge each chunk with the next at their first common boundary, and sum the token counts."""
    next_head = col("next_head")
    tail = col("tail")
    boundary = array_min(array_intersect(map_keys(tail), map_keys(next_head)))
    net_tokens = try_element_at(tail, boundary) - try_element_at(next_head, boundary)
    contribution = when(next_head.isNull(), col("n_tokens")).otherwise(net_tokens)
    chunk_window = Window.partitionBy("digest").orderBy("start")
    return (
        encoded.withColumn("next_head", lead("head").over(chunk_window))
        .groupBy("digest")
        .agg(
            F.sum(contribution).alias("n_tokens"),
            count("*").alias("n_chunks"),
            bool_and(contribution.isNotNull()).alias("aligned"),
        )
    )
