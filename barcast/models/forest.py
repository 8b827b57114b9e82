"""Decision trees and random forests with Gini impurity, trained on cached blocks of binned rows.

Bootstrap counts are derived from each row's key hash, so no state is stored per row and tree.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml import classification as mllib

from barcast.models.examples import Examples, get_solver_params
from barcast.models.handover import (
    NODE_SCHEMA,
    build_mllib_model,
    ensemble_tables,
    create_parameter_table,
)
from barcast.models.histograms import ROOT, Splits, Tree, best_splits, binned_blocks

_BLOCK_ROWS = 40_000
_DRAW_BITS = 16


def fit_tree(
    estimator: mllib.DecisionTreeClassifier, examples: Examples
) -> mllib.DecisionTreeClassificationModel:
    """Fit a single decision tree on all rows and features."""
    depth, n_bins, seed = get_solver_params(estimator, "maxDepth", "maxBins", "seed")
    (nodes,) = _grow(examples, 1, examples.width, depth, n_bins, seed)
    tables = {
        "data": create_parameter_table(examples.rows.sparkSession, nodes, NODE_SCHEMA)
    }
    metadata = {"numFeatures": examples.width, "numClasses": 2}
    return build_mllib_model(
        mllib.DecisionTreeClassificationModel, estimator, tables, **metadata
    )


def fit_forest(
    estimator: mllib.RandomForestClassifier, examples: Examples
) -> mllib.RandomForestClassificationModel:
    """Fit a random forest on bootstrap samples of all rows, subsampling features at each node."""
    n_trees, strategy, depth, n_bins, seed = get_solver_params(
        estimator, "numTrees", "featureSubsetStrategy", "maxDepth", "maxBins", "seed"
    )
    if strategy != "sqrt":
        raise ValueError(
            f"this solver cannot pick features by {strategy!r}; fit with solver=None"
        )
    spark = examples.rows.sparkSession
    n_features = examples.width
    trees = _grow(
        examples, n_trees, math.ceil(math.sqrt(n_features)), depth, n_bins, seed
    )
    tree_class = "classification.DecisionTreeClassificationModel"
    tables = ensemble_tables(spark, tree_class, trees, [1.0] * n_trees)
    metadata = {"numFeatures": n_features, "numClasses": 2, "numTrees": n_trees}
    return build_mllib_model(
        mllib.RandomForestClassificationModel, estimator, tables, **metadata
    )


def _grow(
    examples: Examples,
    n_trees: int,
    n_candidates: int,
    depth: int,
    n_bins: int,
    seed: int,
) -> list[list[tuple]]:
    """Grow all trees together, with one Spark job per level, and return each tree's nodes.

    A single tree is trained on every row, without bootstrapping.
    """
    blocks, bin_edges = binned_blocks(examples, n_bins, seed, _BLOCK_ROWS)
    rng = np.random.default_rng(seed % 2**64)
    trees = [Tree() for _ in range(n_trees)]
    salts = (
        rng.integers(2**64, size=n_trees, dtype=np.uint64) if n_trees > 1 else [None]
    )

    def sample_features(nodes: list[int]) -> dict[int, list[int]]:
        sampled = rng.random((len(nodes), len(bin_edges))).argsort()[:, :n_candidates]
        return dict(zip(nodes, np.sort(sampled).tolist()))

    frontier = {tree_id: [ROOT] for tree_id in range(n_trees)}
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        for _ in range(max(depth, 1)):
            plans = {
                i: (trees[i].splits, sample_features(active), salts[i])
                for i, active in frontier.items()
            }
            frontier = {}
            for tree_id, (totals, new_splits) in _find_level_splits(
                blocks, plans, n_bins, examples
            ):
                tree = trees[tree_id]
                tree.totals.setdefault(ROOT, totals)
                for node, *split in new_splits if depth else ():
                    tree.split(node, *split)
                    for child in (2 * node, 2 * node + 1):
                        n_rows, n_up = tree.totals[child]
                        if 0 < n_up < n_rows:
                            frontier.setdefault(tree_id, []).append(child)
            if not frontier:
                break
    finally:
        blocks.unpersist()
    # For binary labels, Gini impurity is twice the variance, hence gain_scale=2.
    node_stats = partial(_node_stats, examples.label_weights)
    return [
        tree.node_rows(bin_edges, partial(node_stats, tree), gain_scale=2)
        for tree in trees
    ]


def _find_level_splits(
    blocks: RDD, plans: dict[int, tuple], n_bins: int, examples: Examples
) -> list:
    """Find each tree's best splits on the executors, along with its first active node's totals."""
    broadcast_plans = blocks.context.broadcast(plans)
    label_weights = examples.label_weights

    def compute_histograms(
        partition: Iterator[tuple],
    ) -> Iterator[tuple[int, np.ndarray]]:
        local_blocks = list(partition)
        poisson = _poisson_quantiles()
        for tree_id, (splits, candidates, salt) in (
            broadcast_plans.value.items() if local_blocks else ()
        ):
            sampled = (
                (labels, _bootstrap_counts(key_hashes, salt, poisson), bins)
                for labels, key_hashes, bins in local_blocks
            )
            histograms = _histograms(sampled, splits, candidates, n_bins)
            yield tree_id, histograms.astype(np.min_scalar_type(int(histograms.max())))

    def select_splits(pair: tuple[int, np.ndarray]) -> tuple:
        tree_id = pair[0]
        histograms = pair[1].astype(float)
        new_splits = best_splits(
            histograms, broadcast_plans.value[tree_id][1], label_weights=label_weights
        )
        return tree_id, (histograms[:, 0, 0].sum(axis=-1).tolist(), new_splits)

    histograms_by_tree = blocks.mapPartitions(compute_histograms).reduceByKey(
        partial(np.add, dtype=np.int64), min(len(plans), blocks.getNumPartitions())
    )
    splits_by_tree = sorted(histograms_by_tree.map(select_splits).collect())
    broadcast_plans.unpersist()
    return splits_by_tree


def _histograms(
    blocks: Iterator[tuple],
    splits: Splits,
    candidates: dict[int, list[int]],
    n_bins: int,
) -> np.ndarray:
    """Count one tree's total and positive samples by active node, candidate feature and bin."""
    nodes = sorted([ROOT, *(2 * node + side for node in splits for side in (0, 1))])
    # A leaf acts as its own left child and routes every row left, so its rows stay in place.
    split_features, thresholds = np.array(
        [splits.get(node, (0, n_bins - 1)) for node in nodes]
    ).T
    left_children = np.searchsorted(
        nodes, [2 * node if node in splits else node for node in nodes]
    )
    active_nodes = np.searchsorted(nodes, [*candidates])
    candidate_features = np.array([*candidates.values()]).T
    features = np.zeros((len(candidate_features), len(nodes)), np.intp)
    thresholds = thresholds.astype(np.uint8)
    features[:, active_nodes] = candidate_features
    # Rows in finalized leaves go to an extra trailing slot, which is dropped from the result.
    node_slots = np.full(len(nodes), len(candidates))
    node_slots[active_nodes] = range(len(candidates))
    histograms = np.zeros((len(features), (len(candidates) + 1) * 2 * n_bins))
    for labels, sample_counts, bins in blocks:
        rows = (sample_counts > 0).nonzero()[0]
        node_idx = np.zeros(len(rows), np.intp)
        weights = sample_counts.take(rows).astype(float)
        for _ in range(nodes[-1].bit_length() - 1):
            goes_right = _lookup_bins(
                bins, rows, split_features, node_idx
            ) > thresholds.take(node_idx)
            node_idx = left_children.take(node_idx) + goes_right
        offsets = (2 * node_slots.take(node_idx) + labels.take(rows)) * n_bins
        for hist, node_features in zip(histograms, features):
            flat_idx = offsets + _lookup_bins(bins, rows, node_features, node_idx)
            hist += np.bincount(flat_idx, weights, len(hist))
    down_counts, up_counts = histograms.reshape(len(features), -1, 2, n_bins)[
        :, :-1
    ].transpose(2, 1, 0, 3)
    return np.stack([down_counts + up_counts, up_counts])


def _lookup_bins(
    bins: np.ndarray, rows: np.ndarray, node_features: np.ndarray, node_idx: np.ndarray
) -> np.ndarray:
    """Return each row's bin for the feature assigned to its current node."""
    return bins.take((node_features * bins.shape[1]).take(node_idx) + rows)


def _poisson_quantiles() -> np.ndarray:
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return cdf.searchsorted(
        (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS
    ).astype(np.uint8)


def _bootstrap_counts(
    key_hashes: np.ndarray, salt: np.uint64 | None, poisson: np.ndarray
) -> np.ndarray:
    """Return per-row Poisson bootstrap counts, by multiplicative hashing with the tree's salt."""
    if salt is None:
        return np.ones(len(key_hashes), np.uint8)
    return poisson.take(
        (key_hashes * (salt | np.uint64(1)) >> np.uint64(64 - _DRAW_BITS)).view(
            np.int64
        )
    )


def _node_stats(label_weights: tuple[float, float], tree: Tree, node: int) -> tuple:
    n_rows, n_up = tree.totals[node]
    down = label_weights[0] * (n_rows - n_up)
    up = label_weights[1] * n_up
    return (
        float(up > down),
        2 * down * up / (down + up) ** 2 if n_rows else 0.0,
        [down, up],
    )
