"""Missing-value handling, clipping and type selection for downcasting."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline
from pyspark.sql.types import IntegralType

from barcast.functions.numeric import clamp, double, finite_or_null
from barcast.schemas import CLIP_BOUNDS, FEATURES, PRICE_COLUMNS, OHLCV_COLUMNS

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}


def null_nonfinite(df: DataFrame, columns: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    """Replace NaN and infinite values with null, the only missing-value marker used downstream."""
    return df.withColumns({name: expr(finite_or_null(name)) for name in columns})


def mark_complete_bars(bars: DataFrame) -> DataFrame:
    """Null out non-finite prices and add ``is_complete``: the time and OHLCV are all non-null."""
    is_complete = " AND ".join(
        f"{name} IS NOT NULL" for name in ("bar_time", *OHLCV_COLUMNS)
    )
    return null_nonfinite(bars).withColumn("is_complete", expr(is_complete))


def clip(
    df: DataFrame,
    columns: Sequence[str] = FEATURES,
    bounds: tuple[float, float] = CLIP_BOUNDS,
) -> DataFrame:
    """Clip the columns to ``bounds``."""
    return df.withColumns({name: expr(clamp(name, bounds)) for name in columns})


def narrowest_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report each column's min, max and smallest integer or float type that fits, in one pass."""

    def build_summary_sql(name: str) -> str:
        min_expr = f"min({name})"
        max_expr = f"max({name})"
        if isinstance(df.schema[name].dataType, IntegralType):
            ranges = {
                t: (-(1 << b - 1), (1 << b - 1) - 1) for t, b in _INTEGER_BITS.items()
            }
            widest_type = "bigint"
        else:
            limits = np.finfo(np.float32)
            ranges, widest_type = {
                "float": (double(limits.min), double(limits.max))
            }, "double"
        when_clauses = " ".join(
            f"WHEN {min_expr} IS NULL OR {min_expr} >= {type_min} AND {max_expr} <= {type_max} THEN '{type_name}'"
            for type_name, (type_min, type_max) in ranges.items()
        )
        return (
            f"struct('{name}' AS column_name, double({min_expr}) AS min_value, "
            f"double({max_expr}) AS max_value, CASE {when_clauses} ELSE '{widest_type}' END AS narrow_type)"
        )

    summary_df = df.selectExpr(
        f"array({', '.join(map(build_summary_sql, columns))}) AS described"
    )
    return summary_df.select(inline("described"))
