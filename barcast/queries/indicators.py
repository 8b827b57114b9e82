"""Queries for individual indicators and labels over each symbol's stored bars."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from barcast.functions.indicators import (
    FEATURE_INDICATORS,
    OUTCOMES,
    Indicator,
    gain,
    loss,
)
from barcast.operators.cleaning import null_nonfinite
from barcast.operators.features import NUMBERING, with_indicators
from barcast.schemas import BAR_KEY, PRICE_COLUMNS
from barcast.sources.tables import load

__all__ = [
    "ind_bar_spreads",
    "ind_bollinger",
    "ind_ema_macd",
    "ind_momentum",
    "ind_moving_averages",
    "ind_returns",
    "ind_rsi",
    "ind_volatility",
    "ind_volume_change",
    "label_next_up",
    "order_series",
]

FINITE_PRICES_SQL = ", ".join(
    f"CASE WHEN isfinite({p}) THEN {p} END AS {p}" for p in PRICE_COLUMNS
)


def _rolling_sql(agg_func: str, expr: str, bars: int) -> str:
    frame = f"OVER (w ROWS {bars - 1} PRECEDING)"
    return (
        f"CASE WHEN count({expr}) {frame} = {bars} THEN {agg_func}({expr}) {frame} END"
    )


def _ema_sql(span: int) -> str:
    weight = f"pow(1 - 2 / {span + 1}, len(closes) - i)"
    weighted_mean = (
        f"list_sum(list_transform(closes, lambda c, i: c * {weight})) / "
        f"list_sum(list_transform(closes, lambda c, i: (c * 0 + 1) * {weight}))"
    )
    ema_or_null = f"CASE WHEN close_price IS NOT NULL THEN {weighted_mean} END"
    return f"last_value({ema_or_null} IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING)"


def indicators_sql(
    bars: str, keys: str = "symbol", order: str = "bar_time, bar_id"
) -> str:
    """Build SQL for all indicators and outcomes over timestamped rows of the relation ``bars``."""
    window = f"WINDOW w AS (PARTITION BY {keys} ORDER BY {order})"
    return f"""
WITH dated AS (SELECT * REPLACE ({FINITE_PRICES_SQL}) FROM {bars} WHERE bar_time IS NOT NULL),
steps AS (
    SELECT *, close_price / nullif(lag(close_price) OVER w, 0) - 1 AS ret,
        close_price - lag(close_price) OVER w AS move,
        CASE WHEN move > 0 THEN move WHEN move <= 0 THEN 0 END AS gain,
        CASE WHEN move < 0 THEN -move WHEN move >= 0 THEN 0 END AS loss,
        list(close_price) OVER (w ROWS 600 PRECEDING) AS closes
    FROM dated {window})
SELECT * EXCLUDE (closes),
    row_number() OVER w AS bar_no,
    coalesce(bar_time = lag(bar_time) OVER w, false) AS is_repeat,
    (lead(close_price) OVER w > close_price)::INTEGER AS known_label,
    coalesce(known_label, 0) AS label,
    lead(ret) OVER w AS next_ret,
    lead(bar_time) OVER w AS next_time,
    {_rolling_sql("avg", "close_price", 5)} AS ma5,
    {_rolling_sql("avg", "close_price", 10)} AS ma10,
    ma5 / nullif(ma10, 0) AS ma_ratio,
    {_rolling_sql("stddev_samp", "ret", 5)} AS volatility,
    close_price / nullif(lag(close_price, 5) OVER w, 0) - 1 AS momentum,
    (high_price - low_price) / nullif(close_price, 0) AS price_range,
    volume / nullif(lag(volume) OVER w, 0) - 1 AS volume_change,
    lag(ret) OVER w AS lag1,
    lag(ret, 2) OVER w AS lag2,
    {_ema_sql(12)} AS ema12,
    {_ema_sql(26)} AS ema26,
    ema12 - ema26 AS macd,
    100 * {_rolling_sql("avg", "gain", 14)}
        / nullif({_rolling_sql("avg", "gain + loss", 14)}, 0) AS rsi,
    {_rolling_sql("avg", "close_price", 20)} AS band_middle,
    2 * {_rolling_sql("stddev_samp", "close_price", 20)} AS band_width,
    band_middle + band_width AS bb_upper,
    band_middle - band_width AS bb_lower,
    (open_price - close_price) / nullif(close_price, 0) AS oc_spread,
    price_range AS hl_spread
FROM steps {window}"""


STORED_INDICATORS_SQL = indicators_sql("price_bars")


def _per_bar_sql(columns: str) -> str:
    return f"SELECT bar_id, symbol, bar_time, {columns} FROM ({STORED_INDICATORS_SQL})"


def _compute_bar_indicators(
    spark: SparkSession, sf_dir: str, indicators: Mapping[str, Indicator]
) -> DataFrame:
    bars = load(spark, sf_dir, "price_bars")
    return with_indicators(bars, indicators).select(*BAR_KEY, *indicators)


def _get_indicators(*names: str) -> dict[str, Indicator]:
    return {name: (FEATURE_INDICATORS | OUTCOMES)[name] for name in names}


def order_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number each symbol's timestamped bars chronologically and flag duplicate timestamps."""
    return _compute_bar_indicators(spark, sf_dir, NUMBERING)


ORDER_SERIES_SQL = _per_bar_sql("bar_no, is_repeat")


def label_next_up(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each bar by whether the next close is higher.

    Unknown outcomes are 0 in ``label`` and null in ``known_label``.
    """
    return _compute_bar_indicators(
        spark, sf_dir, _get_indicators("label", "known_label")
    )


LABEL_NEXT_UP_SQL = _per_bar_sql("label, known_label")


def ind_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each bar's simple return and its one- and two-bar lags."""
    return _compute_bar_indicators(
        spark, sf_dir, _get_indicators("ret", "lag1", "lag2")
    )


IND_RETURNS_SQL = _per_bar_sql("ret, lag1, lag2")


def ind_moving_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 5-bar and 10-bar simple moving averages of the close, and their ratio."""
    return _compute_bar_indicators(
        spark, sf_dir, _get_indicators("ma5", "ma10", "ma_ratio")
    )


IND_MOVING_AVERAGES_SQL = _per_bar_sql("ma5, ma10, ma_ratio")


def ind_volatility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the rolling sample standard deviation of the last five returns."""
    return _compute_bar_indicators(spark, sf_dir, _get_indicators("volatility"))


IND_VOLATILITY_SQL = _per_bar_sql("volatility")


def ind_momentum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the relative change in close price over five bars."""
    return _compute_bar_indicators(spark, sf_dir, _get_indicators("momentum"))


IND_MOMENTUM_SQL = _per_bar_sql("momentum")


def ind_volume_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the relative change in volume since the previous bar."""
    return _compute_bar_indicators(spark, sf_dir, _get_indicators("volume_change"))


IND_VOLUME_CHANGE_SQL = _per_bar_sql("volume_change")


def ind_ema_macd(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 12-bar and 26-bar EMAs over the full history, and their difference (MACD)."""
    return _compute_bar_indicators(
        spark, sf_dir, _get_indicators("ema12", "ema26", "macd")
    )


IND_EMA_MACD_SQL = _per_bar_sql("ema12, ema26, macd")


def ind_rsi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute close-to-close gains and losses, and the 14-bar relative strength index (RSI)."""
    return _compute_bar_indicators(
        spark, sf_dir, {"gain": gain(), "loss": loss(), **_get_indicators("rsi")}
    )


IND_RSI_SQL = _per_bar_sql("gain, loss, rsi")


def ind_bollinger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 20-bar Bollinger bands at two standard deviations."""
    return _compute_bar_indicators(
        spark, sf_dir, _get_indicators("bb_upper", "bb_lower")
    )


IND_BOLLINGER_SQL = _per_bar_sql("bb_upper, bb_lower")


def ind_bar_spreads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each bar's range and open-close spread. These are row-level and need no shuffle."""
    bars = null_nonfinite(
        load(spark, sf_dir, "price_bars").filter("bar_time IS NOT NULL")
    )
    spreads = _get_indicators("price_range", "hl_spread", "oc_spread")
    return bars.selectExpr(
        *BAR_KEY, *(f"{i.sql} AS {name}" for name, i in spreads.items())
    )


IND_BAR_SPREADS_SQL = _per_bar_sql("price_range, hl_spread, oc_spread")
