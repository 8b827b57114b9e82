"""Feature preprocessing: clipping, selection and standardization."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, posexplode

from barcast.functions.numeric import clamp, double
from barcast.operators import selection
from barcast.operators.cleaning import clip
from barcast.schemas import CLIP_BOUNDS, FEATURES, N_SELECTED_FEATURES


@dataclass(frozen=True)
class Preprocessing:
    """The selected features in slot order, their scaling parameters and optional clip bounds."""

    features: Sequence[str]
    means: Sequence[float]
    scales: Sequence[float]
    bounds: Sequence[float] | None = None

    def inputs(self, scaled: bool = True) -> list[str]:
        """Return the SQL expressions that compute each model input from the raw feature columns."""
        exprs = [clamp(f"`{name}`", self.bounds) for name in self.features]
        if not scaled:
            return exprs
        slots = zip(exprs, self.means, self.scales, strict=True)
        return [
            f"(({expr} - {double(mean)}) / {double(scale)})"
            for expr, mean, scale in slots
        ]


def fit_preprocessing(
    train_df: DataFrame,
    bounds: tuple[float, float] | None = CLIP_BOUNDS,
    features: Sequence[str] = FEATURES,
    keep: int = N_SELECTED_FEATURES,
) -> tuple[Preprocessing, dict[int, int]]:
    """Fit feature selection and scaling, and count rows per observed label, in one pass.

    A constant feature gets a scale of 1.
    """
    clipped_df = clip(train_df, features, bounds) if bounds else train_df
    return _preprocessing_from_statistics(
        selection.feature_statistics(clipped_df, features), bounds, keep
    )


def fit_preprocessings(
    df: DataFrame,
    conditions: Sequence[Column],
    bounds: tuple[float, float] | None = CLIP_BOUNDS,
    features: Sequence[str] = FEATURES,
    keep: int = N_SELECTED_FEATURES,
) -> list[tuple[Preprocessing, dict[int, int]]]:
    """Compute the ``fit_preprocessing`` result for the rows matching each condition, in one pass."""
    subset_flags = posexplode(array(*conditions).cast("array<boolean>")).alias(
        "_subset", "_is_met"
    )
    subsets_df = df.select("label", *features, subset_flags).filter("_is_met")
    clipped_df = clip(subsets_df, features, bounds) if bounds else subsets_df
    moments_df = selection.label_moments(clipped_df, features, ["_subset"])
    # Small enough to collect: one row per condition, label and feature.
    moments_df = df.sparkSession.createDataFrame(
        moments_df.toArrow(), moments_df.schema
    ).coalesce(1)
    by_subset = (moments_df.filter(col("_subset") == i) for i in range(len(conditions)))
    return [
        _preprocessing_from_statistics(
            selection.statistics_from_moments(moments, features), bounds, keep
        )
        for moments in by_subset
    ]


def _preprocessing_from_statistics(
    stats_df: DataFrame, bounds: tuple[float, float] | None, keep: int
) -> tuple[Preprocessing, dict[int, int]]:
    selected = selection.select_best_features(stats_df, keep).collect()
    selected.sort(key=lambda row: row.slot)
    label_counts = enumerate([selected[0].n_down, selected[0].n_up])
    preprocessing = Preprocessing(
        features=[row.feature for row in selected],
        means=[row.mean or 0.0 for row in selected],
        scales=[row.deviation or 1.0 for row in selected],
        bounds=list(bounds) if bounds else None,
    )
    return preprocessing, {label: n_rows for label, n_rows in label_counts if n_rows}
