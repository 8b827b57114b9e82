"""A fully connected network trained with Adam per partition, averaging weights after each epoch.

Each epoch takes thousands of minibatch steps, whereas a full-batch optimizer takes only one.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import classification as mllib
from pyspark.ml.linalg import Vectors

from barcast.models.examples import Examples, map_batches, get_solver_params
from barcast.models.handover import build_mllib_model, create_parameter_table

_PARTITION_ROWS = 300_000
_MINIBATCH_SIZE = 256
_LEARNING_RATE = 1e-3
_MOMENT_DECAYS = (0.9, 0.999)
_PATIENCE = 10
# Total weight decay, divided by the row count. Prevents overfitting on small datasets.
_WEIGHT_DECAY = 30


def fit_network(
    estimator: mllib.MultilayerPerceptronClassifier, examples: Examples
) -> mllib.MultilayerPerceptronClassificationModel:
    """Train the network to minimize log loss for at most ``maxIter`` epochs.

    Training stops early after ten consecutive epochs fail to improve the best loss by ``tol``.
    Rows are partitioned and sorted by the ``lot`` key, so the updates are the same on any cluster.
    """
    sizes, max_epochs, tolerance, seed = get_solver_params(
        estimator, "layers", "maxIter", "tol", "seed"
    )
    sizes, n_rows = [*sizes[:-1], 1], examples.n_rows
    float_df = examples.rows.selectExpr(
        "lot", "label", "CAST(inputs AS array<float>) AS inputs"
    )
    partitioned_df = float_df.repartition(math.ceil(n_rows / _PARTITION_ROWS), "lot")
    sorted_df = partitioned_df.sortWithinPartitions(*float_df.columns).drop("lot")
    batches = map_batches(
        sorted_df, lambda *columns: np.column_stack(columns).astype(np.float32)
    )
    blocks = batches.mapPartitions(_concat_batches).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    weights = _init_weights(sizes, seed)
    best_loss = math.inf
    stalled_epochs = 0
    try:
        for _ in range(max_epochs):
            train_block = partial(_train_epoch, sizes, _WEIGHT_DECAY / n_rows, weights)
            totals = blocks.map(train_block).treeReduce(np.add)
            loss, weights = totals[0] / n_rows, totals[1:] / n_rows
            best_loss, stalled_epochs = min(best_loss, loss), (
                0 if loss < best_loss - tolerance else stalled_epochs + 1
            )
            if stalled_epochs == _PATIENCE:
                break
    finally:
        blocks.unpersist()
    weight_vector = Vectors.dense(_to_mllib_weights(sizes, weights))
    weights_df = create_parameter_table(
        sorted_df.sparkSession, [(weight_vector,)], ["weights"]
    )
    return build_mllib_model(
        mllib.MultilayerPerceptronClassificationModel, estimator, {"data": weights_df}
    )


def _concat_batches(batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    if buffer := list(batches):
        yield np.concatenate(buffer)


def _layer_views(sizes: Sequence[int], weights: np.ndarray) -> list[np.ndarray]:
    """Return a view of each layer's weights, with one row per input and a final bias row."""
    ends = np.cumsum([(n_in + 1) * n_out for n_in, n_out in pairwise(sizes)])
    return [
        layer.reshape(-1, n_out)
        for layer, n_out in zip(np.split(weights, ends), sizes[1:])
    ]


def _init_weights(sizes: Sequence[int], seed: int) -> np.ndarray:
    sample = partial(np.random.default_rng(seed % 2**64).uniform, -1, 1)
    return np.concatenate(
        [sample((a + 1) * b) * math.sqrt(6 / (a + b)) for a, b in pairwise(sizes)]
    )


def _train_epoch(
    sizes: Sequence[int], decay: float, start: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Train one epoch on a block; return the total loss, then the weights times the row count."""
    weights = start.astype(np.float32)
    gradient, first_moment, second_moment = np.zeros((3, len(weights)), np.float32)
    layers = _layer_views(sizes, weights)
    layer_grads = _layer_views(sizes, gradient)
    loss = 0.0
    beta1, beta2 = _MOMENT_DECAYS
    for step, minibatch in enumerate(
        np.array_split(block, math.ceil(len(block) / _MINIBATCH_SIZE)), 1
    ):
        loss += _backpropagate(layers, layer_grads, minibatch[:, :1], minibatch[:, 1:])
        gradient += decay * weights
        first_moment += (1 - beta1) * (gradient - first_moment)
        second_moment += (1 - beta2) * (gradient * gradient - second_moment)
        step_size = _LEARNING_RATE * math.sqrt(1 - beta2**step) / (1 - beta1**step)
        weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        # Keep unused weights from decaying to subnormal floats, which make arithmetic very slow.
        np.copysign(np.maximum(abs(weights), 1e-6), weights, out=weights)
    return np.concatenate([[loss], weights.astype(float) * len(block)])


def _backpropagate(
    layers: list, layer_grads: list, labels: np.ndarray, inputs: np.ndarray
) -> float:
    """Return the total log loss and write the gradient of the mean loss to ``layer_grads``."""
    activations = [inputs]
    for layer in layers[:-1]:
        activations.append(np.tanh(activations[-1] @ layer[:-1] + layer[-1]))
    margins = activations[-1] @ layers[-1][:-1] + layers[-1][-1]
    errors = (0.5 + 0.5 * np.tanh(margins / 2) - labels) / len(labels)
    for i in reversed(range(len(layers))):
        layer_grads[i][:-1], layer_grads[i][-1] = activations[i].T @ errors, errors.sum(
            axis=0
        )
        if i:
            errors = errors.dot(layers[i][:-1].T) * (1 - activations[i] ** 2)
    return float(np.logaddexp(0, (1 - 2 * labels) * margins).sum())


def _to_mllib_weights(sizes: Sequence[int], weights: np.ndarray) -> np.ndarray:
    """Convert to an equivalent two-output sigmoid network, using tanh(x) = 2 sigmoid(2x) - 1."""
    layers = _layer_views(sizes, weights.copy())
    for hidden_layer, next_layer in pairwise(layers):
        hidden_layer *= 2
        next_layer[-1] -= next_layer[:-1].sum(axis=0)
        next_layer[:-1] *= 2
    layers[-1] = np.hstack([np.zeros_like(layers[-1]), layers[-1]])
    return np.concatenate([layer.ravel() for layer in layers])
