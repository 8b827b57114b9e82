"""Bit-pack several binned features into each code so one pass builds all their histograms."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_CODE_BITS = 16
# Each histogram cell stores its sum in the high bits and its count in the low bits.
# Both fit for up to _MAX_ROWS_PER_PASS rows with values up to 2**23.
_COUNT_BITS = 20
_MAX_ROWS_PER_PASS = 2**19


@dataclass(frozen=True)
class PackedBins:
    """Bin indices of ``width`` features, packed at ``bits`` bits each.

    ``codes`` is indexed by packed feature group, then by data row.
    """

    codes: np.ndarray
    width: int
    bits: int

    @classmethod
    def of(cls, bins: np.ndarray, bits: int) -> "PackedBins":
        """Pack a bin matrix of shape (n_features, n_rows)."""
        features_per_code = _CODE_BITS // bits
        codes = np.zeros(
            (math.ceil(len(bins) / features_per_code), bins.shape[1]), np.uint16
        )
        for feature, feature_bins in enumerate(bins):
            code_index, position = divmod(feature, features_per_code)
            codes[code_index] |= feature_bins.astype(np.uint16) << (bits * position)
        return cls(codes, len(bins), bits)

    def take(self, row_indices: np.ndarray) -> "PackedBins":
        return PackedBins(self.codes.take(row_indices, axis=1), self.width, self.bits)

    def feature(self, feature: int) -> np.ndarray:
        """Unpack every row's bin index for one feature."""
        code_index, position = divmod(feature, _CODE_BITS // self.bits)
        return (self.codes[code_index] >> (self.bits * position)).astype(np.uint8) & (
            2**self.bits - 1
        )

    def at_most(self, feature: int, last_bin: int) -> np.ndarray:
        """Return a mask of the rows whose bin for ``feature`` is at most ``last_bin``."""
        code_index, position = divmod(feature, _CODE_BITS // self.bits)
        codes = self.codes[code_index]
        end_bit = self.bits * (position + 1)
        masked_codes = codes if end_bit == _CODE_BITS else codes & (2**end_bit - 1)
        return masked_codes <= ((last_bin + 1) << (self.bits * position)) - 1

    def histograms(self, values: np.ndarray) -> np.ndarray:
        """Return exact row counts, then sums of the integer ``values``, by feature and bin."""
        return self._swept(
            values, (), lambda chunk, increments, _: chunk._sums(increments)
        )

    def histograms_by(
        self, groups: np.ndarray, n_groups: int, values: np.ndarray
    ) -> np.ndarray:
        """Return ``histograms`` by group, feature and bin, given zero-based IDs in ``groups``."""
        return self._swept(
            values,
            (n_groups,),
            lambda chunk, increments, rows: chunk._sums_by(
                groups[rows], n_groups, increments
            ),
        )

    def _swept(
        self, values: np.ndarray, shape: tuple[int, ...], sum_chunk: Callable
    ) -> np.ndarray:
        histograms = np.zeros((2, *shape, self.width, 2**self.bits), np.int64)
        for start in range(0, len(values), _MAX_ROWS_PER_PASS):
            rows = slice(start, start + _MAX_ROWS_PER_PASS)
            increments = (values[rows].astype(np.int64) << _COUNT_BITS) + 1
            cells = sum_chunk(
                PackedBins(self.codes[:, rows], self.width, self.bits), increments, rows
            )
            histograms[0] += cells & (2**_COUNT_BITS - 1)
            histograms[1] += cells >> _COUNT_BITS
        return histograms

    def _sums_by(
        self, groups: np.ndarray, n_groups: int, increments: np.ndarray
    ) -> np.ndarray:
        if n_groups == 1:
            return self._sums(increments)[None]
        sums = np.zeros((self.width, n_groups << self.bits), np.int64)
        group_offsets = groups.astype(np.min_scalar_type(sums.shape[1])) << self.bits
        for feature, feature_sums in enumerate(sums):
            np.add.at(
                feature_sums,
                (group_offsets + self.feature(feature)).astype(np.intp),
                increments,
            )
        return sums.reshape(self.width, n_groups, -1).swapaxes(0, 1)

    def _sums(self, increments: np.ndarray) -> np.ndarray:
        features_per_code = _CODE_BITS // self.bits
        n_bins = 2**self.bits
        sums = np.zeros((self.width, n_bins), np.int64)
        # With few rows, summing per feature is cheaper than a table of every possible code.
        if 3 * len(increments) < n_bins**features_per_code:
            for feature, feature_sums in enumerate(sums):
                np.add.at(feature_sums, self.feature(feature), increments)
            return sums
        sums_by_code = np.empty(n_bins**features_per_code, np.int64)
        for code_index, codes in enumerate(self.codes):
            sums_by_code.fill(0)
            np.add.at(sums_by_code, codes, increments)
            remaining = sums_by_code
            for feature_sums in sums[
                code_index * features_per_code : (code_index + 1) * features_per_code
            ]:
                table = remaining.reshape(-1, n_bins)
                feature_sums[:], remaining = table.sum(axis=0), table.sum(axis=1)
        return sums
