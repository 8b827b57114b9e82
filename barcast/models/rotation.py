"""Fit an L2-regularized linear model on inputs rotated onto their principal axes.

The price-level features are nearly collinear, which slows convergence. Rotation decorrelates them
without changing the margins or the penalty, so the optimum is the same. Along a zero-variance
axis only the penalty applies, so the optimal weight is 0.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from barcast.functions.numeric import double, total
from barcast.models.examples import map_batches
from barcast.models.preprocessing import Preprocessing
from barcast.session import limit_codegen_method_size

_VARIANCE_TOLERANCE = 1e-13


def fit_rotated(
    estimator: Estimator,
    df: DataFrame,
    target_cols: Sequence[Column],
    preprocessing: Preprocessing,
) -> tuple[float, list[float]]:
    """Fit on rotated inputs and return the intercept and weights for the original scaled inputs.

    ``target_cols`` are the label and sample weight columns.
    """
    limit_codegen_method_size(df.sparkSession)
    input_exprs = {
        f"_z{slot}": expr for slot, expr in enumerate(preprocessing.inputs())
    }
    scaled_df = df.select(
        *target_cols,
        *(
            F.expr(f"coalesce({expr}, 0D) AS {name}")
            for name, expr in input_exprs.items()
        ),
    )
    axes = principal_axes(scaled_df.select(array(*input_exprs).alias("inputs")))
    projections = (
        total(f"{double(loading)} * {name}" for loading, name in zip(axis, input_exprs))
        for axis in axes.T
    )
    rotated_df = scaled_df.withColumn(
        "rotated", array_to_vector(array(*map(F.expr, projections)))
    )
    model = estimator.setFeaturesCol("rotated").fit(rotated_df)
    return model.intercept, (axes @ model.coefficients.toArray()).tolist()


def principal_axes(inputs_df: DataFrame) -> np.ndarray:
    """Compute the principal axes of an array column in one pass, one axis per matrix column.

    Axes with negligible variance are dropped, but at least one is always returned.
    """
    gram = map_batches(inputs_df, _gram_matrix).reduce(np.add)
    moments = gram[1:] / gram[0, 0]
    axes, variances, _ = np.linalg.svd(
        moments[:, 1:] - np.outer(moments[:, 0], moments[:, 0])
    )
    return axes[
        :, : max(1, int((variances > _VARIANCE_TOLERANCE * variances.sum()).sum()))
    ]


def _gram_matrix(values: np.ndarray) -> np.ndarray:
    design_matrix = np.column_stack([np.ones(len(values)), values])
    return design_matrix.T @ design_matrix
