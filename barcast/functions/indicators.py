"""Technical indicators and next-bar outcomes, as SQL expressions over lag and lead columns.

``operators.features.with_indicators`` supplies those columns. Rolling values are expanded over
lagged closes instead of using sliding window frames: that runs about twice as fast, and a missing
close or a short history yields null without a separate count. Periods count bars, not days.
"""

from dataclasses import dataclass

from barcast.functions.numeric import total

FAST_SPAN = 12
SLOW_SPAN = 26

PREVIOUS_VOLUME = "_previous_volume"
PREVIOUS_TIME = "_previous_time"
NEXT_CLOSE = "_next_close"
NEXT_TIME = "_next_time"


@dataclass(frozen=True)
class Indicator:
    """A SQL expression, its lookback in bars, and the EMA spans it depends on."""

    sql: str
    lookback: int = 0
    spans: tuple[int, ...] = ()


def close(back: int = 0) -> str:
    """Return the name of the column holding the close lagged by ``back`` bars.

    The column stores missing closes as NaN, as null checks would make the generated code five
    times longer.
    """
    return f"_close_{back}"


def _close_indicator(sql: str, lookback: int) -> Indicator:
    return Indicator(f"nanvl({sql}, NULL)", lookback)


def ema_term_columns(span: int) -> tuple[str, str]:
    """Return the names of the columns holding an EMA's weighted sum and total weight."""
    return f"_ema{span}_sum", f"_ema{span}_weight"


def _relative_change(current: str, previous: str) -> str:
    return f"(try_divide({current}, {previous}) - 1)"


def _return(back: int) -> str:
    return _relative_change(close(back), close(back + 1))


def _price_change(back: int = 0) -> str:
    return f"({close(back)} - {close(back + 1)})"


def _offsets_from_first(values: list[str]) -> list[str]:
    """Subtract the first value from the rest. Moments of the shifted values lose no precision at
    high prices, and equal values have a standard deviation of exactly 0."""
    return [f"({value} - {values[0]})" for value in values[1:]]


def _sample_stddev(values: list[str]) -> str:
    offsets = _offsets_from_first(values)
    n = len(values)
    sum_of_squares = total(f"pow({offset}, 2)" for offset in offsets)
    return f"sqrt(({sum_of_squares} - pow({total(offsets)}, 2) / {n}) / {n - 1})"


def bar_return(back: int = 0) -> Indicator:
    """The simple one-bar return, lagged by ``back`` bars."""
    return _close_indicator(_return(back), back + 1)


def momentum(period: int = 5) -> Indicator:
    """The relative change of the close over ``period`` bars."""
    return _close_indicator(_relative_change(close(), close(period)), period)


def volume_change() -> Indicator:
    """The relative change in volume since the previous bar."""
    return Indicator(_relative_change("volume", PREVIOUS_VOLUME), 1)


def moving_average(period: int) -> Indicator:
    """The simple moving average of the last ``period`` closes."""
    return _close_indicator(
        f"({total(map(close, range(period)))} / {period})", period - 1
    )


def moving_average_ratio(short_period: int = 5, long_period: int = 10) -> Indicator:
    """The ratio of the short moving average to the long moving average."""
    ratio = f"try_divide({moving_average(short_period).sql}, {moving_average(long_period).sql})"
    return Indicator(ratio, max(short_period, long_period) - 1)


def volatility(period: int = 5) -> Indicator:
    """The sample standard deviation of the last ``period`` returns."""
    return _close_indicator(
        _sample_stddev([_return(back) for back in range(period)]), period
    )


def ema(span: int) -> Indicator:
    """The exponential moving average of all closes so far, weighting lag k by (1 - 2/(span+1))**k.

    A bar with a missing close counts towards the lag but has zero weight, so the previous EMA
    carries forward.
    """
    return Indicator(f"_ema{span}", spans=(span,))


def macd(fast: int = FAST_SPAN, slow: int = SLOW_SPAN) -> Indicator:
    """The MACD line: the fast EMA minus the slow EMA."""
    return Indicator(f"({ema(fast).sql} - {ema(slow).sql})", spans=(fast, slow))


def gain() -> Indicator:
    """The increase in the close since the previous bar, or 0 if it did not rise."""
    return _close_indicator(f"((abs({_price_change()}) + {_price_change()}) / 2)", 1)


def loss() -> Indicator:
    """The decrease in the close since the previous bar, or 0 if it did not fall."""
    return _close_indicator(f"((abs({_price_change()}) - {_price_change()}) / 2)", 1)


def rsi(period: int = 14) -> Indicator:
    """The RSI: gains as a percentage of absolute changes over ``period`` bars; null if flat."""
    gains = total(f"greatest({_price_change(back)}, 0D)" for back in range(period))
    abs_changes = total(f"abs({_price_change(back)})" for back in range(period))
    return _close_indicator(f"(100 * try_divide({gains}, {abs_changes}))", period)


def bollinger_band(n_stddevs: float, period: int = 20) -> Indicator:
    """The mean of the last ``period`` closes plus ``n_stddevs`` sample standard deviations."""
    closes = [close(back) for back in range(period)]
    mean = f"{close()} + {total(_offsets_from_first(closes))} / {period}"
    return _close_indicator(
        f"({mean} + {n_stddevs}D * {_sample_stddev(closes)})", period - 1
    )


def spread(left_col: str, right_col: str) -> Indicator:
    """The price difference ``left_col - right_col``, divided by the close."""
    return Indicator(f"try_divide({left_col} - {right_col}, close_price)")


FEATURE_INDICATORS = {
    "ret": bar_return(),
    "ma5": moving_average(5),
    "ma10": moving_average(10),
    "ma_ratio": moving_average_ratio(),
    "volatility": volatility(),
    "momentum": momentum(),
    "price_range": spread("high_price", "low_price"),
    "volume_change": volume_change(),
    "lag1": bar_return(1),
    "lag2": bar_return(2),
    "ema12": ema(FAST_SPAN),
    "ema26": ema(SLOW_SPAN),
    "macd": macd(),
    "rsi": rsi(),
    "bb_upper": bollinger_band(2),
    "bb_lower": bollinger_band(-2),
    "oc_spread": spread("open_price", "close_price"),
    "hl_spread": spread("high_price", "low_price"),
}
WARM_UP_BARS = max(indicator.lookback for indicator in FEATURE_INDICATORS.values())

# Next-bar outcomes. When the outcome is unknown, ``label`` is 0 and ``known_label`` is null.
OUTCOMES = {
    "label": Indicator(f"coalesce(int({NEXT_CLOSE} > close_price), 0)"),
    "known_label": Indicator(f"int({NEXT_CLOSE} > close_price)"),
    "next_ret": Indicator(_relative_change(NEXT_CLOSE, "close_price")),
    "next_time": Indicator(NEXT_TIME),
}
