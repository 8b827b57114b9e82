"""Data profiling reports for bars and the labelled dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    percentile_approx,
    posexplode,
)

from barcast.functions.indicators import WARM_UP_BARS
from barcast.operators.features import NUMBERING, with_features
from barcast.schemas import CLIP_BOUNDS, FEATURES

_BOUND_TOLERANCE = 1e-6
_PERCENTS = range(1, 100)


def reconcile_bar_counts(bars: DataFrame) -> DataFrame:
    """Reconcile stored rows with feature rows per symbol, counting dropped rows by reason."""
    dated_df = with_features(bars, extra=NUMBERING).select(
        "symbol", "bar_time", *NUMBERING, "is_complete"
    )
    undated_df = bars.filter("bar_time IS NULL").select("symbol")
    is_warm_up = col("bar_no") <= WARM_UP_BARS
    return (
        dated_df.unionByName(undated_df, allowMissingColumns=True)
        .groupBy("symbol")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("bar_time").isNull()).alias("n_undated"),
            count_if(is_warm_up).alias("n_warm_up"),
            count_if(~is_warm_up & ~col("is_complete")).alias("n_incomplete"),
            count_if("is_complete").alias("n_complete"),
            count_if("is_repeat").alias("n_repeated"),
            F.min("bar_time").alias("first_time"),
            F.max("bar_time").alias("last_time"),
        )
    )


def saturation(
    dataset: DataFrame,
    features: Sequence[str] = FEATURES,
    bounds: tuple[float, float] = CLIP_BOUNDS,
) -> DataFrame:
    """Count, per feature, values outside ``bounds`` and symbols clipped entirely to one bound."""
    low = bounds[0] - _BOUND_TOLERANCE
    high = bounds[1] + _BOUND_TOLERANCE
    symbol_counts_df = (
        dataset.unpivot("symbol", list(features), "feature", "value")
        .groupBy("feature", "symbol")
        .agg(
            count("*").alias("n"),
            count_if(col("value") < low).alias("below"),
            count_if(col("value") > high).alias("above"),
        )
    )
    return symbol_counts_df.groupBy("feature").agg(
        F.sum("n").alias("n_rows"),
        F.sum("below").alias("n_below"),
        F.sum("above").alias("n_above"),
        ((F.sum("below") + F.sum("above")) / F.sum("n")).alias("clipped_share"),
        count_if(greatest("below", "above") == col("n")).alias("n_flat_symbols"),
    )


def percentiles(
    dataset: DataFrame, features: Sequence[str] = FEATURES, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate percentiles 1 to 99 per feature using mergeable sketches with ``rank_error``."""
    fractions = [percent / 100 for percent in _PERCENTS]
    estimates = percentile_approx("value", fractions, int(1 / rank_error))
    percentiles_df = (
        dataset.unpivot([], list(features), "feature", "value")
        .groupBy("feature")
        .agg(estimates.alias("estimates"), count("*").alias("n_rows"))
    )
    exploded_df = percentiles_df.select(
        "*", posexplode("estimates").alias("index", "estimate")
    )
    percent = (col("index") + _PERCENTS.start).alias("pct")
    return exploded_df.select("feature", percent, "estimate", "n_rows")
