"""SimHash fingerprints of word windows, and an index for searching them by Hamming distance."""

import numpy as np

from barcast.llm.words import expand_counts

_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_BLOCK_OFFSETS = np.arange(_BLOCKS, dtype=np.int32) * _BLOCK_VALUES


class WindowHasher:
    """Computes the fingerprint of any window of up to ``max_width`` words in constant time.

    A fingerprint is the bitwise majority of the window's word hashes. Prefix sums for the 64 bits
    are packed several per integer. They overflow into each other, but their differences are
    exact, because no count within a window overflows.
    """

    def __init__(self, word_hashes: np.ndarray, max_width: int):
        self._count_type = np.min_scalar_type(max_width)
        bits = np.unpackbits(word_hashes.view(np.uint8)).astype(
            self._count_type, copy=False
        )
        packed = bits.reshape(-1, 64).view(np.uint64)
        self._before = np.zeros((len(packed) + 1, packed.shape[1]), np.uint64)
        np.cumsum(packed, axis=0, out=self._before[1:])

    def fingerprints(self, starts: np.ndarray, width: int) -> np.ndarray:
        counts = self._before[width:].take(starts, axis=0)
        counts -= self._before.take(starts, axis=0)
        return np.packbits(counts.view(self._count_type).ravel() > width // 2).view(
            np.uint64
        )


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012) on four blocks of 16 bits.

    Fingerprints within ``radius`` of each other differ in at most ``radius // 4`` bits of some
    block. Each fingerprint is indexed under every value within that distance of each of its
    blocks, so four exact lookups find all neighbours.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        )
        keys = (self._keys(fingerprints)[:, None] ^ flip_masks.astype(np.int32)).ravel()
        bucket_sizes = np.bincount(keys, minlength=_BLOCKS * _BLOCK_VALUES)
        self._entries = (np.argsort(keys) // (_BLOCKS * len(flip_masks))).astype(
            np.int32
        )
        self._firsts = np.append(0, np.cumsum(bucket_sizes)).astype(np.int32)
        self._occupied = bucket_sizes > 0

    def neighbours(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query index, entry index) pairs within the radius, each up to four times."""
        keys = self._keys(queries)
        probes = np.flatnonzero(self._occupied.take(keys))
        starts = self._firsts.take(keys[probes])
        ends = self._firsts.take(keys[probes] + 1)
        probe_idx, offsets = expand_counts(ends - starts)
        query_idx = probes[probe_idx] // _BLOCKS
        entry_idx = self._entries[starts[probe_idx] + offsets]
        within_radius = (
            np.bitwise_count(queries[query_idx] ^ self._fingerprints[entry_idx])
            <= self._radius
        )
        return query_idx[within_radius], entry_idx[within_radius]

    @staticmethod
    def _keys(fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.uint16) + np.tile(_BLOCK_OFFSETS, len(fingerprints))
