"""Level-wise tree growth from histograms that Spark tasks compute over binned rows.

Each row uses one byte per feature. All sums are exact, so the resulting tree is independent of
partitioning and row order.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark import RDD

from barcast.models.examples import Examples, map_batches

ROOT = 1
_MAX_BINS = 256
_MIN_ROWS_FOR_EDGES = 10_000
_LEAST_PARTITION_ROWS = 100_000
_MOST_PARTITION_ROWS = 4_000_000

# Maps each internal node to (feature, last bin sent left). Node n has children 2n and 2n+1.
Splits = dict[int, tuple[int, int]]


def binned_blocks(
    examples: Examples,
    max_bins: int,
    seed: int,
    block_rows: int,
    core_fraction: float = 1.0,
) -> tuple[RDD, list[np.ndarray]]:
    """Return all rows as (labels, row keys, bins by feature) blocks, and each feature's bin edges.

    Edges are quantiles of a seeded sample of about ``max(max_bins**2, 10_000)`` rows. The blocks
    are partitioned to use ``core_fraction`` of the available cores.
    """
    if max_bins > _MAX_BINS:
        raise ValueError(f"a feature can have at most {_MAX_BINS} bins, not {max_bins}")
    sample_size = max(max_bins**2, _MIN_ROWS_FOR_EDGES)
    sample_df = examples.rows.filter(
        f"pmod(xxhash64(lot, {seed}L), {examples.n_rows}) < {sample_size}"
    )
    sample = (
        sample_df.select("inputs")
        .toArrow()["inputs"]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )
    edges = [
        _bin_edges(values, max_bins) for values in sample.reshape(-1, examples.width).T
    ]

    def bin_batch(
        labels: np.ndarray, row_keys: np.ndarray, inputs: np.ndarray
    ) -> tuple:
        bins = [
            feature_edges.searchsorted(values)
            for feature_edges, values in zip(edges, inputs.T)
        ]
        return (
            labels.astype(np.int8),
            row_keys.view(np.uint64),
            np.array(bins, np.uint8),
        )

    n_cores = math.ceil(
        core_fraction * examples.rows.sparkSession.sparkContext.defaultParallelism
    )
    n_waves = math.ceil(examples.n_rows / (n_cores * _MOST_PARTITION_ROWS))
    n_partitions = min(
        n_cores * n_waves, math.ceil(examples.n_rows / _LEAST_PARTITION_ROWS)
    )
    batches = map_batches(examples.rows, bin_batch, n_partitions)
    return batches.mapPartitions(partial(_concat_batches, block_rows)), edges


def _bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return roughly equal-frequency bin edges, placed midway between distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= max_bins:
        return midpoints
    steps = np.arange(1, max_bins)
    ranks = (counts.cumsum() - counts / 2)[1:]
    nearest_indices = ranks.searchsorted(steps * len(values) / max_bins, "right")
    edge_indices = np.maximum.accumulate(nearest_indices - steps) + steps
    return midpoints[edge_indices[edge_indices < len(midpoints)]]


def _concat_batches(block_rows: int, batches: Iterator[tuple]) -> Iterator[tuple]:
    for first_batch in batches:
        buffer, n_rows = [first_batch], len(first_batch[0])
        while n_rows < block_rows and (batch := next(batches, None)):
            buffer.append(batch)
            n_rows += len(batch[0])
        yield tuple(np.concatenate(arrays, axis=-1) for arrays in zip(*buffer))


def lookup_leaf_values(
    splits: Splits,
    marks: Mapping[int, int],
    goes_left: Callable[[int, int], np.ndarray],
    n_rows: int,
) -> np.ndarray:
    """Return the value in ``marks`` for each row's leaf, or 0 if the leaf has no entry.

    ``goes_left`` returns a mask of the rows a split sends left. With few splits, vectorized
    arithmetic on narrow integers is many times faster than a per-row node lookup.
    """
    dtype = np.min_scalar_type(max(marks.values())).type
    subtree_values = {}
    # Sort by path from the root so each subtree is finished before the next one starts.
    for node in sorted(splits, key=bin, reverse=True):
        children = (2 * node, 2 * node + 1)
        left, right = (
            subtree_values.pop(child, dtype(marks.get(child, 0))) for child in children
        )
        # The subtraction may wrap around; the addition then wraps back to the correct value.
        subtree_values[node] = goes_left(*splits[node]).view(np.uint8) * np.subtract(
            left, right
        )
        subtree_values[node] += right
    return (
        subtree_values[ROOT] if splits else np.full(n_rows, marks.get(ROOT, 0), dtype)
    )


def best_splits(
    histograms: np.ndarray,
    candidates: Mapping[int, Sequence[int]],
    min_leaf_rows: int = 1,
    label_weights: tuple[float, float] | None = None,
) -> list[tuple]:
    """Return the ``Tree.split`` arguments that maximize variance reduction at each node.

    ``histograms`` holds row counts, then target sums, indexed by node, candidate feature and bin.
    ``label_weights`` applies to 0/1 targets. Nodes with no positive gain are omitted, and ties go
    to the first feature and bin.
    """
    left = histograms.cumsum(axis=-1)
    child_stats = np.stack([left, left[..., -1:] - left], axis=1)
    weights, sums = child_stats
    if label_weights:
        down_weight, up_weight = label_weights
        weights = down_weight * (weights - sums) + up_weight * sums
        sums = up_weight * sums
    with np.errstate(divide="ignore", invalid="ignore"):
        means = sums / weights
        fractions = weights / weights.sum(axis=0)
    gains = fractions[0] * fractions[1] * (means[0] - means[1]) ** 2
    gains[child_stats[0].min(axis=0) < min_leaf_rows] = 0
    splits = []
    for node_index, (node, features) in enumerate(candidates.items()):
        slot, last_bin = divmod(int(gains[node_index].argmax()), gains.shape[-1])
        if (gain := float(gains[node_index, slot, last_bin])) > 0:
            totals = child_stats[:, :, node_index, slot, last_bin].T.tolist()
            splits.append((node, int(features[slot]), last_bin, gain, *totals))
    return splits


@dataclass
class Tree:
    """A decision tree's splits, their variance reductions, and per-node counts and target sums."""

    splits: Splits = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)
    totals: dict[int, Sequence[float]] = field(default_factory=dict)

    def split(
        self, node: int, feature: int, last_bin: int, gain: float, *child_totals: list
    ) -> None:
        self.splits[node], self.gains[node] = (feature, last_bin), gain
        self.totals[2 * node], self.totals[2 * node + 1] = child_totals

    def node_rows(
        self,
        edges: list[np.ndarray],
        get_node_stats: Callable[[int], tuple],
        gain_scale: float = 1.0,
    ) -> list[tuple]:
        """Serialize to ``handover.NODE_SCHEMA`` rows, merging sibling leaves with equal predictions.

        ``get_node_stats`` returns a node's prediction, impurity and impurity statistics.
        """

        def serialize_subtree(node: int, mllib_id: int) -> list[tuple]:
            stats = (*get_node_stats(node), int(self.totals[node][0]))
            leaf_fields = (-1.0, -1, -1, (-1, [], -1))
            if node not in self.splits:
                return [(mllib_id, *stats, *leaf_fields)]
            left = serialize_subtree(2 * node, mllib_id + 1)
            right = serialize_subtree(2 * node + 1, mllib_id + 1 + len(left))
            if len(left) == len(right) == 1 and left[0][1] == right[0][1]:
                return [(mllib_id, left[0][1], *stats[1:], *leaf_fields)]
            feature, last_bin = self.splits[node]
            gain = gain_scale * self.gains[node]
            split_fields = (feature, [edges[feature].item(last_bin)], -1)
            return [
                (mllib_id, *stats, gain, left[0][0], right[0][0], split_fields),
                *left,
                *right,
            ]

        return serialize_subtree(ROOT, 0)
