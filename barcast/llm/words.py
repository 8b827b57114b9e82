"""Vectorized tokenization and hashing of Arrow text batches, without a Python object per word."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_BLOCK_BYTES = 1 << 18
_SPACE = ord(" ")
_LONGEST_VECTORIZED_WORD = 32
_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# SplitMix64 generator constants.
_GOLDEN, _MIX_A, _MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def _make_translation_table(separators: str, uppercase: str = "") -> bytes:
    from_chars = separators + uppercase
    to_chars = " " * len(separators) + uppercase.lower()
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


_CASE_PRESERVED = _make_translation_table(string.whitespace)
_ASCII_LOWERED = _make_translation_table(string.whitespace, string.ascii_uppercase)
_PUNCTUATION_STRIPPED = _make_translation_table(string.whitespace + string.punctuation)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as offsets into the space-delimited buffer ``data``.

    Word ``w`` spans bytes ``starts[w]:ends[w]``. Text ``t`` begins at byte ``text_starts[t]`` and
    contains words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.text_starts)), self.counts())

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes if given."""
        lengths = self.ends - self.starts
        if prefix_bytes:
            lengths = np.minimum(lengths, prefix_bytes)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = lengths.astype(np.uint64) * _GOLDEN
        pending = np.arange(len(lengths))
        for offset in range(0, _LONGEST_VECTORIZED_WORD, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for word_idx, start in zip(pending, self.starts[pending]):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[start : start + lengths[word_idx]]
            )
        return hashes

    def by_text(self, word_values: np.ndarray) -> list[np.ndarray]:
        """Split an array of per-word values into one array per text."""
        return [word_values[start:end] for start, end in pairwise(self.bounds.tolist())]


def iter_text_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive blocks of whole texts, sized so that processing stays in the CPU cache."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // _BLOCK_BYTES)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield texts[start:end]


def tokenize_whitespace(texts: pa.Array, lower_ascii: bool = False) -> Words:
    """Split texts on ASCII whitespace, optionally lowercasing ASCII letters."""
    return _split_words(texts, _ASCII_LOWERED if lower_ascii else _CASE_PRESERVED)


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercase tokens of Unicode letters and digits."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pN\pM]", " ")
    return _split_words(pc.utf8_lower(cleaned), _PUNCTUATION_STRIPPED)


def _split_words(texts: pa.Array, translation: bytes) -> Words:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    # Pad the buffer so that eight-byte reads of the last word stay in bounds.
    data = np.frombuffer(
        b" ".join([b"", *encoded, b" " * 8]).translate(translation), np.uint8
    )
    boundaries = np.flatnonzero(np.diff(data != _SPACE)) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
    return Words(
        data, starts, ends, text_starts[:-1], np.searchsorted(starts, text_starts)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixer with good avalanche behavior."""
    values = (values ^ values >> np.uint64(30)) * _MIX_A
    values = (values ^ values >> np.uint64(27)) * _MIX_B
    return values ^ values >> np.uint64(31)


def shingle_hashes(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Return a 64-bit hash of every shingle of ``shingle_size`` consecutive words."""
    n_shingles = max(len(word_hashes) - shingle_size + 1, 0)
    combined = word_hashes[:n_shingles]
    for offset in range(1, shingle_size):
        combined = combined * _GOLDEN + word_hashes[offset : offset + n_shingles]
    return mix64(combined)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, k)`` with ``k < counts[i]``, as two arrays."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
