"""Column names, table schemas and time series key and ordering specs."""

from dataclasses import dataclass

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")

# Model features. Order matters: feature selection preserves it and requests are positional.
FEATURES = (
    "ret",
    "ma5",
    "ma10",
    "ma_ratio",
    "volatility",
    "momentum",
    "price_range",
    "volume_change",
    "lag1",
    "lag2",
    "ema12",
    "ema26",
    "macd",
    "rsi",
    "bb_upper",
    "bb_lower",
    "oc_spread",
    "hl_spread",
)
N_SELECTED_FEATURES = 15
CLIP_BOUNDS = (-10.0, 10.0)
SEED = 42
COMPRESSION = "zstd"

BAR_KEY = ("bar_id", "symbol", "bar_time")

_BAR_SCHEMA = (
    "symbol string, bar_time timestamp_ntz, open_price double, high_price double, "
    "low_price double, close_price double, volume bigint"
)
TABLE_SCHEMAS = {
    "price_bars": f"bar_id bigint, {_BAR_SCHEMA}",
    "bar_feed": f"feed_id bigint, received_at timestamp_ntz, {_BAR_SCHEMA}",
    "price_files": "file_path string, arrived_at timestamp_ntz, file_text string",
    "price_archives": "archive_name string, arrived_at timestamp_ntz, zip_bytes binary",
    "ticker_lookups": "lookup_id bigint, asked_at timestamp_ntz, ticker string",
    "api_requests": "request_id bigint, received_at timestamp_ntz, payload string",
    "prediction_log": "log_id bigint, model_name string, bar_id bigint, prediction int",
    "saved_models": (
        "model_name string, model_kind string, intercept double, features array<string>, "
        "means array<double>, scales array<double>, weights array<double>, "
        "nodes array<struct<tree_no int, node_no int, slot int, threshold double, "
        "left_no int, right_no int, gain double, leaf_value double>>"
    ),
}


@dataclass(frozen=True)
class SeriesSpec:
    """Defines time series partitioned by ``keys`` and sorted by ``order``.

    Together the columns must uniquely identify a row. Without keys, the whole table is one series.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """The global sort order: key columns followed by ordering columns."""
        return (*self.keys, *self.order)


STORED_SERIES = SeriesSpec(("symbol",), ("bar_time", "bar_id"))
MERGED_SERIES = SeriesSpec(("symbol",), ("bar_time",))
FILE_SERIES = SeriesSpec(("file_path",), ("bar_time", "line_no"))
MEMBER_SERIES = SeriesSpec(("archive_name", "file_path"), ("bar_time", "line_no"))
