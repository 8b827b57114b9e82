"""Naive reference implementations that follow the definitions directly."""

import csv
import io
import math
import re
import zipfile
from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal

import numpy as np

from barcast.schemas import FEATURES, PRICE_COLUMNS, STORED_SERIES, SeriesSpec

_HEADER_FIELDS = ["Date", "Open", "High", "Low", "Close", "Volume"]


def _finite_values(bars: list[dict], column: str) -> np.ndarray:
    values = np.array([bar[column] for bar in bars], dtype=float)
    return np.where(np.isfinite(values), values, np.nan)


def ema(closes: np.ndarray, span: int) -> float:
    """Return the EMA over the full history, with weights decaying from the last non-NaN close."""
    valid_idx = np.flatnonzero(~np.isnan(closes))
    if not len(valid_idx):
        return math.nan
    return np.average(
        closes[valid_idx], weights=(1 - 2 / (span + 1)) ** (valid_idx[-1] - valid_idx)
    )


def _compute_features(bars: list[dict]) -> Iterable[dict]:
    opens, highs, lows, closes = (_finite_values(bars, name) for name in PRICE_COLUMNS)
    volumes = np.r_[np.nan, _finite_values(bars, "volume")]
    padded = np.r_[[np.nan] * 19, closes, np.nan]
    for t, bar in enumerate(bars):
        window = padded[t : t + 20]
        close = closes[t]
        next_close = padded[t + 20]
        returns = window[1:] / window[:-1] - 1
        deltas = np.diff(window)[-14:]
        fast_ema = ema(closes[: t + 1], 12)
        slow_ema = ema(closes[: t + 1], 26)
        yield bar | {
            "label": int(next_close > close),
            "next_ret": next_close / close - 1,
            "next_time": bars[t + 1]["bar_time"] if t + 1 < len(bars) else None,
            "ret": returns[-1],
            "ma5": window[-5:].mean(),
            "ma10": window[-10:].mean(),
            "ma_ratio": window[-5:].mean() / window[-10:].mean(),
            "volatility": returns[-5:].std(ddof=1),
            "momentum": close / window[-6] - 1,
            "price_range": (highs[t] - lows[t]) / close,
            "volume_change": volumes[t + 1] / volumes[t] - 1,
            "lag1": returns[-2],
            "lag2": returns[-3],
            "ema12": fast_ema,
            "ema26": slow_ema,
            "macd": fast_ema - slow_ema,
            "rsi": 100 * deltas[deltas > 0].sum() / np.abs(deltas).sum(),
            "bb_upper": window.mean() + 2 * window.std(ddof=1),
            "bb_lower": window.mean() - 2 * window.std(ddof=1),
            "oc_spread": (opens[t] - close) / close,
            "hl_spread": (highs[t] - lows[t]) / close,
        }


def build_dataset(
    bars: Iterable[dict], series: SeriesSpec = STORED_SERIES
) -> list[dict]:
    """Add features and labels, and return the bars with all-finite features by series and time."""
    bars_by_series = defaultdict(list)
    timestamped_bars = (bar for bar in bars if bar["bar_time"] is not None)
    for bar in sorted(
        timestamped_bars, key=lambda bar: [bar[name] for name in series.columns]
    ):
        bars_by_series[tuple(bar[name] for name in series.keys)].append(bar)
    with np.errstate(all="ignore"):
        rows = [
            row for group in bars_by_series.values() for row in _compute_features(group)
        ]
    return [row for row in rows if np.isfinite([row[name] for name in FEATURES]).all()]


def to_matrix(rows: Iterable[dict], columns: Iterable[str]) -> np.ndarray:
    return np.array([[row[name] for name in columns] for row in rows], dtype=float)


def linear_margin(model, features: np.ndarray) -> np.ndarray:
    scaler = model.preprocessing
    return (
        model.intercept
        + (features - np.array(scaler.means)) / scaler.scales @ model.weights
    )


def backtest(returns: Iterable[float]) -> dict[str, float]:
    returns = np.array(list(returns))
    equity = returns.cumsum()
    return {
        "final_return": equity[-1],
        "sharpe": returns.mean() / returns.std() if np.ptp(returns) else 0.0,
        "max_drawdown": min(
            equity[t] - equity[: t + 1].max() for t in range(len(equity))
        ),
    }


def logistic_objective(
    features: np.ndarray, labels: np.ndarray, params: np.ndarray
) -> float:
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    margins = params[0] + features @ params[1:]
    return (
        weights @ np.logaddexp(0, (1 - 2 * labels) * margins)
        + params[1:] @ params[1:] / 2
    )


def logistic_optimum(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the intercept and coefficients that minimize the objective, using Newton's method."""
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    design = np.c_[np.ones(len(labels)), features]
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    params = np.zeros(design.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design @ params))
        gradient = design.T @ (weights * (probabilities - labels)) + penalty @ params
        hessian = (
            design.T * (weights * probabilities * (1 - probabilities)) @ design
            + penalty
        )
        params -= np.linalg.solve(hessian, gradient)
    return params


def _parse_time(field: str | None) -> datetime | None:
    try:
        valid = re.fullmatch(
            r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", field or "", re.ASCII
        )
        return datetime.fromisoformat(field) if valid else None
    except ValueError:
        return None


def read_price_file(text: str) -> tuple[str, int, list[dict]]:
    """Parse a price file into its status, data line count and bars (empty if rejected)."""
    lines = [line for line in re.split("\r?\n", text.removeprefix("\ufeff")) if line]
    if not lines:
        return "empty", 0, []
    header, *rows = (next(csv.reader([line])) for line in lines)
    if not set(_HEADER_FIELDS) <= set(header):
        return "missing_column", len(rows), []
    if any(len(row) > len(header) for row in rows):
        return "too_many_fields", len(rows), []
    bars = []
    for line_no, row in enumerate(rows, 1):
        date, *fields = (
            (row + [""] * len(header))[header.index(name)] for name in _HEADER_FIELDS
        )
        fields = [None if f in ("", "NA", "N/A", "NaN", "null") else f for f in fields]
        number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        if not all(
            field is None or re.fullmatch(number_pattern, field) for field in fields
        ):
            return "bad_number", len(rows), []
        prices = [
            float(f) if f and math.isfinite(float(f)) else None for f in fields[:4]
        ]
        fits_int64 = fields[4] and -(2**63) - 1 < Decimal(fields[4]) < 2**63
        values = dict(
            zip(PRICE_COLUMNS, prices),
            volume=int(Decimal(fields[4])) if fits_int64 else None,
        )
        bars.append({"line_no": line_no, "bar_time": _parse_time(date), **values})
    return "ok", len(rows), bars


def is_price_file(path: str) -> bool:
    return path.endswith(".txt") and not any(
        part.startswith(".") for part in path.split("/")
    )


def read_file_bars(files: dict[str, str]) -> list[dict]:
    """Return the bars of all valid price files in ``files``, a mapping of path to text."""
    return [
        {"file_path": path, "symbol": path.split("/")[-1].replace(".us.txt", ""), **bar}
        for path, text in files.items()
        if is_price_file(path)
        for bar in read_price_file(text)[2]
    ]


def read_archive_bars(archives: dict[str, bytes]) -> list[dict]:
    """Read bars from ZIP archives keyed by name, skipping corrupt archives and invalid members."""
    bars = []
    for name, content in archives.items():
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                members = {path: archive.read(path) for path in archive.namelist()}
        except zipfile.BadZipFile:
            continue
        decoded = {path: data.decode(errors="ignore") for path, data in members.items()}
        texts = {
            path: text
            for path, text in decoded.items()
            if text.encode() == members[path]
        }
        bars += [{"archive_name": name, **bar} for bar in read_file_bars(texts)]
    return bars
