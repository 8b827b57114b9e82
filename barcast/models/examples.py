"""Training data for the custom solvers, exposed as blocks of NumPy arrays inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import Estimator
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Examples:
    """Training rows with ``label``, ``lot`` (a row key hash) and ``inputs`` (``width`` features).

    A single array column transfers to Python much faster than one column per feature.
    ``shares_cores`` indicates that other fits run concurrently.
    """

    rows: DataFrame
    width: int
    n_rows: int
    label_weights: tuple[float, float]
    shares_cores: bool = False


def map_batches(
    df: DataFrame, func: Callable[..., object], n_partitions: int | None = None
) -> RDD:
    """Apply ``func`` to the columns of each Arrow batch and return an RDD of the results.

    Array columns are passed as 2D matrices with one row per record. If ``n_partitions`` is given,
    the results are repartitioned evenly.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = func(*map(_to_numpy, batch.columns))
            yield pa.record_batch({"result": [pickle.dumps(result)]})

    serialized_df = df.mapInArrow(process_batches, "result binary")
    partitioned_df = (
        serialized_df.repartition(n_partitions) if n_partitions else serialized_df
    )
    return partitioned_df.rdd.map(lambda row: pickle.loads(row.result))


def _to_numpy(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy().reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def get_solver_params(estimator: Estimator, *names: str) -> list:
    """Return the values of the params a solver supports. Raise ``ValueError`` if others are set."""
    unsupported = {
        param.name for param in estimator.params if estimator.isSet(param)
    } - set(names)
    if unsupported:
        raise ValueError(
            f"this solver cannot follow {sorted(unsupported)}; fit with solver=None"
        )
    return [estimator.getOrDefault(name) for name in names]
