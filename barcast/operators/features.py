"""Compute indicators, model features and the labelled dataset from bars."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64

from barcast.functions import indicators as ind
from barcast.functions.indicators import FEATURE_INDICATORS, OUTCOMES, Indicator
from barcast.functions.numeric import all_finite, optimizer_barrier
from barcast.operators import smoothing
from barcast.operators.cleaning import null_nonfinite
from barcast.operators.skew import measure_groups
from barcast.operators.slicing import POSITION, slice_series
from barcast.schemas import FEATURES, STORED_SERIES, SeriesSpec
from barcast.session import limit_codegen_method_size, get_shuffle_partitions

# A bar's 1-based row number in its series, and whether it duplicates an earlier bar's timestamp.
NUMBERING = {
    "bar_no": Indicator(f"({POSITION} + 1)"),
    "is_repeat": Indicator(f"(bar_time <=> {ind.PREVIOUS_TIME})", 1),
}


def with_indicators(
    bars: DataFrame,
    indicators: Mapping[str, Indicator],
    series: SeriesSpec = STORED_SERIES,
    fill_gaps: bool = True,
) -> DataFrame:
    """Add the named indicators to every bar with a non-null timestamp, in one shuffle.

    NaN and infinite prices are replaced with null first. With ``fill_gaps=False``, EMAs are null
    on bars without a close, which saves a pass for callers that drop those bars anyway.
    """
    limit_codegen_method_size(bars.sparkSession)
    lookback = max(indicator.lookback for indicator in indicators.values())
    spans = sorted(
        {span for indicator in indicators.values() for span in indicator.spans}
    )
    dated_df = null_nonfinite(bars.filter("bar_time IS NOT NULL"))
    sizes = measure_groups(
        dated_df, series.keys, smoothing.log_magnitude(bars, spans) if spans else None
    )
    overlap = max(
        [lookback, *(smoothing.horizon(span, sizes.spread) for span in spans)]
    )
    slices = slice_series(dated_df, series, before=overlap, after=1, sizes=sizes)
    if spans:
        slices = smoothing.with_ema_terms(slices, spans)
    df = slices.rows.selectExpr(
        "*", f"coalesce(close_price, double('nan')) AS {ind.close()}"
    )

    offset_exprs = {
        ind.close(offset): f"lag({ind.close()}, {offset}, double('nan'))"
        for offset in range(1, lookback + 1)
    }
    offset_exprs |= {
        ind.PREVIOUS_VOLUME: "lag(volume)",
        ind.PREVIOUS_TIME: "lag(bar_time)",
        ind.NEXT_CLOSE: "lead(close_price)",
        ind.NEXT_TIME: "lead(bar_time)",
    }
    window_exprs = [
        f"{expr} OVER ({slices.window()}) AS {name}"
        for name, expr in offset_exprs.items()
    ]
    df = slices.own(df.selectExpr("*", *window_exprs))
    if spans:
        df = smoothing.with_emas(slices, df, spans, fill_gaps)
    passthrough_cols = [f"`{name}`" for name in bars.columns if name not in indicators]
    return df.selectExpr(
        *passthrough_cols, *(f"{i.sql} AS {name}" for name, i in indicators.items())
    )


def is_dataset(df: DataFrame) -> bool:
    """Return whether ``df`` already has all feature and outcome columns."""
    return {*FEATURES, *OUTCOMES} <= set(df.columns)


def with_features(
    bars: DataFrame,
    series: SeriesSpec = STORED_SERIES,
    extra: Mapping[str, Indicator] = OUTCOMES,
) -> DataFrame:
    """Add ``extra``, the 18 features and ``is_complete`` to every bar with a timestamp.

    ``is_complete`` is true when all 18 features are non-null and finite.
    """
    if is_dataset(bars):
        raise ValueError(
            "features need whole series of bars, which a dataset no longer has"
        )
    df = with_indicators(bars, {**extra, **FEATURE_INDICATORS}, series, fill_gaps=False)
    return df.selectExpr(
        "*", f"{optimizer_barrier(all_finite(FEATURES))} AS is_complete"
    )


def labelled_dataset(bars: DataFrame, series: SeriesSpec = STORED_SERIES) -> DataFrame:
    """Return the complete bars with their features and next-bar outcomes.

    Incomplete bars are dropped last, so they still contribute to later features and earlier
    labels. A precomputed dataset may be passed instead of bars and is returned unchanged.
    """
    if is_dataset(bars):
        return bars
    return with_features(bars, series).filter("is_complete").drop("is_complete")


def get_latest_rows(
    df: DataFrame, limit: int, series: SeriesSpec = STORED_SERIES
) -> DataFrame:
    """Return the latest ``limit`` rows of each series, ranked by ``recency`` (1 is the latest).

    The limit is first applied per partition, so each partition sends at most ``limit`` rows per
    series to the final shuffle.
    """
    newest_first = [desc(name) for name in series.order]

    def limit_per_group(input_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        recency = row_number().over(
            Window.partitionBy(*group_keys).orderBy(*newest_first)
        )
        return input_df.withColumn("recency", recency).filter(col("recency") <= limit)

    # Up to this threshold, Spark applies the per-partition limit itself without a shuffle.
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        n_partitions = get_shuffle_partitions(df.sparkSession)
        salted_df = df.withColumn(
            "_salt", pmod(xxhash64(*series.order), lit(n_partitions))
        )
        df = limit_per_group(salted_df, [*series.keys, "_salt"]).drop("_salt")
    return limit_per_group(df, series.keys)
