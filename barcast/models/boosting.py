"""Gradient boosting with logistic loss, on cached blocks of binned rows.

The blocks are persisted once. Each tree updates only the row margins, which are cached separately.
"""

import gc
from collections import Counter
from collections.abc import Callable
from functools import cache, partial

import numpy as np
from pyspark import RDD, CPickleSerializer, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier

from barcast.models.examples import Examples, get_solver_params
from barcast.models.handover import build_mllib_model, ensemble_tables
from barcast.models.histograms import (
    ROOT,
    Splits,
    Tree,
    best_splits,
    binned_blocks,
    lookup_leaf_values,
)
from barcast.models.packing import PackedBins

# Targets are quantized to multiples of this, so sums of a billion of them are exact in any order.
_TARGET_UNIT = 2.0**-21
_BLOCK_ROWS = 150_000
_TREES_PER_CHECKPOINT = 12
_MOST_HISTOGRAMS_COLLECTED = 64
# Per-task overhead adds up over a thousand jobs, so concurrent fits use fewer, larger tasks.
_CONCURRENT_CORE_SHARE = 0.5


def fit_boosted(estimator: GBTClassifier, examples: Examples) -> GBTClassificationModel:
    """Fit boosted trees as MLlib does: the first on the labels, the rest on the loss gradient."""
    n_trees, depth, learning_rate, n_bins, min_node_rows, seed = get_solver_params(
        estimator,
        "maxIter",
        "maxDepth",
        "stepSize",
        "maxBins",
        "minInstancesPerNode",
        "seed",
    )
    core_share = _CONCURRENT_CORE_SHARE if examples.shares_cores else 1.0
    binned, bin_edges = binned_blocks(examples, n_bins, seed, _BLOCK_ROWS, core_share)
    weights = [1.0, *[learning_rate] * (n_trees - 1)]
    trees = []
    squares = []
    compute_histograms = partial(_count, n_bins=n_bins)
    packed = binned.map(partial(_with_initial_targets, n_bins))
    # Checkpoint to fix the row order: margins are matched to rows by position, and a recomputed
    # shuffle would not preserve it.
    packed.checkpoint()
    root_hist = compute_histograms(packed, {}, [ROOT])[ROOT]
    cached_updates = []
    blocks = base_blocks = _prepare_for_zip(packed).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        for weight in weights:
            tree = Tree(totals={ROOT: root_hist[:, 0].sum(axis=-1).tolist()})
            _grow(
                tree,
                {ROOT: root_hist},
                partial(compute_histograms, blocks),
                depth,
                min_node_rows,
            )
            trees.append(tree)
            steps = {
                node: weight * total / n for node, (n, total) in tree.totals.items()
            }
            updates = _prepare_for_zip(
                blocks.map(partial(_apply_tree, tree.splits, steps, n_bins))
            )
            cached_updates.append(updates.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if len(trees) % _TREES_PER_CHECKPOINT == 0:
                updates.checkpoint()
            root_hist, leaf_squares = _reduce_partials(
                updates.values(), lambda a, b: (a[0] + b[0], a[1] + b[1])
            )
            squares.append(leaf_squares)
            if len(cached_updates) > 1:
                cached_updates.pop(0).unpersist()
            blocks = base_blocks.zip(updates).map(
                lambda pair: pair[0] | {"margins": pair[1][0]}
            )
    finally:
        for rdd in (base_blocks, *cached_updates):
            rdd.unpersist()
    nodes = [
        t.node_rows(bin_edges, partial(_node_stats, t, sq))
        for t, sq in zip(trees, squares)
    ]
    spark = examples.rows.sparkSession
    tree_class = "regression.DecisionTreeRegressionModel"
    tables = ensemble_tables(spark, tree_class, nodes, weights)
    metadata = {"numFeatures": len(bin_edges), "numTrees": len(trees)}
    return build_mllib_model(GBTClassificationModel, estimator, tables, **metadata)


def _grow(tree: Tree, level: dict, count: partial, depth: int, least_rows: int) -> None:
    """Grow ``tree`` in place, with one Spark job per level.

    Uses histogram subtraction: only the smaller child of each split is aggregated, and its
    sibling's histogram is derived from the parent's.
    """
    features = range(level[ROOT].shape[1])
    for levels_left in reversed(range(depth)):
        histograms = np.stack(list(level.values()), axis=1)
        smaller_children = []
        for node, *split in best_splits(
            histograms, dict.fromkeys(level, features), least_rows
        ):
            tree.split(node, *split)
            smaller_children.append(min(2 * node, 2 * node + 1, key=tree.totals.get))
        if not (levels_left and smaller_children):
            return
        child_hists = count(tree.splits, smaller_children)
        level = child_hists | {
            node ^ 1: level[node // 2] - hist for node, hist in child_hists.items()
        }


def _prepare_for_zip(blocks: RDD) -> RDD:
    """Serialize one block per record, so ``zip`` does not re-pickle both RDDs in every job."""
    return blocks._reserialize(CPickleSerializer())


def _count(
    blocks: RDD, splits: Splits, nodes: list[int], n_bins: int
) -> dict[int, np.ndarray]:
    """Aggregate the histograms of ``nodes`` across all blocks."""
    parts = blocks.map(partial(_histograms, splits=splits, nodes=nodes, n_bins=n_bins))
    return dict(zip(nodes, _reduce_partials(parts, np.add).swapaxes(0, 1)))


def _reduce_partials[Part](parts: RDD, combine: Callable[[Part, Part], Part]) -> Part:
    reduce_on_driver = parts.getNumPartitions() <= _MOST_HISTOGRAMS_COLLECTED
    return parts.reduce(combine) if reduce_on_driver else parts.treeReduce(combine)


@cache
def _freeze_worker_gc() -> None:
    """Exclude loaded modules from post-task garbage collection, which can be slower than the task."""
    gc.collect()
    gc.freeze()


def _histograms(
    block: dict, splits: Splits, nodes: list[int], n_bins: int
) -> np.ndarray:
    _freeze_worker_gc()
    bins = block["bins"]
    if splits:
        node_codes = {node: code for code, node in enumerate(nodes, 1)}
        row_codes = lookup_leaf_values(
            splits, node_codes, bins.at_most, len(block["signs"])
        )
        rows = (row_codes > 0).nonzero()[0]
        node_idx = row_codes.take(rows) - 1
        histograms = bins.take(rows).histograms_by(
            node_idx, len(nodes), _quantized_targets(block, rows)
        )
    else:
        histograms = bins.histograms(_quantized_targets(block))[:, None]
    histograms = histograms[..., :n_bins].astype(float)
    histograms[1] *= _TARGET_UNIT
    return histograms


def _with_initial_targets(n_bins: int, binned: tuple) -> dict:
    """Build an initial block with no margins, whose targets are the labels mapped to -1 and +1."""
    labels, _, bins = binned
    return {
        "bins": PackedBins.of(bins, bits=(n_bins - 1).bit_length()),
        "signs": 2 * labels - 1,
    }


def _quantized_targets(
    block: dict, rows: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Return the current tree's regression targets for ``rows``, in units of ``_TARGET_UNIT``."""
    targets = block["signs"][rows]
    if "margins" in block:
        targets = 2 * (targets - np.tanh(block["margins"][rows]))
    return np.rint(targets / _TARGET_UNIT)


def _apply_tree(
    splits: Splits, steps: dict[int, float], n_bins: int, block: dict
) -> tuple:
    """Add a tree's leaf values (``steps``) to the block's margins.

    Returns the updated margins and two partial aggregates: the next tree's root histograms and
    this tree's sum of squared targets per leaf.
    """
    leaves = [node for node in steps if node not in splits]
    leaf_codes = {leaf: code for code, leaf in enumerate(leaves)}
    row_codes = lookup_leaf_values(
        splits, leaf_codes, block["bins"].at_most, len(block["signs"])
    ).astype(int)
    squares = (
        np.bincount(row_codes, np.square(_quantized_targets(block), dtype=float))
        * _TARGET_UNIT**2
    )
    margins = np.float32([steps[leaf] for leaf in leaves]).take(row_codes) + block.get(
        "margins", 0
    )
    root_hist = _histograms(block | {"margins": margins}, {}, [ROOT], n_bins)[:, 0]
    return margins, (root_hist, Counter(dict(zip(leaves, squares.tolist()))))


def _node_stats(
    tree: Tree, squares: Counter, node: int
) -> tuple[float, float, list[float]]:
    def sum_squares(root: int) -> float:
        return (
            sum_squares(2 * root) + sum_squares(2 * root + 1)
            if root in tree.splits
            else float(squares[root])
        )

    (n_rows, total), total_squares = tree.totals[node], sum_squares(node)
    mean = total / n_rows
    return (
        mean,
        max(total_squares / n_rows - mean**2, 0.0),
        [n_rows, total, total_squares],
    )
