"""Helpers for building small test inputs. All prices, symbols and files are synthetic."""

import io
import zipfile
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barcast.schemas import TABLE_SCHEMAS, OHLCV_COLUMNS

# Hourly bars starting here cross a daylight saving gap in the test session's time zone.
START = datetime(2024, 3, 9)
HEADER = "Date,Open,High,Low,Close,Volume"


def make_arrow_table(
    rows: Iterable[Mapping | tuple], schema: str | StructType
) -> pa.Table:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct.toNullable()))


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_records(df: DataFrame, *order_by: str) -> list[dict]:
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def series(
    symbol: str, closes: Iterable, step=timedelta(hours=1), start=START
) -> list[dict]:
    """Build bars with all OHLC prices set to the close and a volume of 100."""
    return [
        {
            "symbol": symbol,
            "bar_time": start + n * step,
            **dict.fromkeys(OHLCV_COLUMNS, c),
            "volume": 100,
        }
        for n, c in enumerate(closes)
    ]


def random_walk(
    symbol: str, length: int, seed: int, dirt: float = 0.0, **series_kwargs
) -> list[dict]:
    """Generate mean-reverting bars, each given one anomalous value with probability ``dirt``."""
    rng = np.random.default_rng(seed)
    shocks = rng.normal(0, 0.02, length + 1)
    closes = rng.uniform(2, 30) * np.exp(np.cumsum(shocks[1:] - 0.8 * shocks[:-1]))
    bars = series(symbol, closes.tolist(), **series_kwargs)
    anomalies = [
        {"close_price": None},
        {"close_price": float("nan")},
        {"close_price": 0.0},
        {"high_price": float("inf")},
        {"open_price": None},
        {"volume": 0},
        {"volume": None},
        {"bar_time": None},
    ]
    for index, bar in enumerate(bars):
        bar["open_price"] *= 1 + rng.normal(0, 0.01)
        bar["high_price"] *= 1 + rng.uniform(0, 0.02)
        bar["volume"] = int(rng.integers(100, 1000))
        if rng.random() < dirt:
            duplicate_timestamp = {"bar_time": bars[index - 1]["bar_time"]}
            bar |= rng.choice([*anomalies, duplicate_timestamp])
    return bars


def with_ids(bars: Iterable[dict]) -> list[dict]:
    return [{"bar_id": bar_id, **bar} for bar_id, bar in enumerate(bars, 1)]


def make_stored_bars(spark: SparkSession, bars: Iterable[dict]) -> DataFrame:
    """Assign bar IDs in input order and return a DataFrame with the rows in random order."""
    records = with_ids(bars)
    np.random.default_rng(0).shuffle(records)
    return make_dataframe(spark, records, TABLE_SCHEMAS["price_bars"])


def csv_text(bars: Iterable[dict]) -> str:
    rows = ([bar[name] for name in ("bar_time", *OHLCV_COLUMNS)] for bar in bars)
    lines = (
        ",".join("" if value is None else str(value) for value in row) for row in rows
    )
    return "\n".join([HEADER, *lines, ""])


def make_zip(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for path, content in members.items():
            archive.writestr(path, content)
    return buffer.getvalue()


def write_tree(root: Path, files: Mapping[str, str | bytes]) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def count_rows_on_disk(folder: str) -> int:
    """Count rows in all Parquet files under a folder, including files no table references."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("*.parquet")
    )
