"""Tests for catalog queries on small synthetic tables with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from barcast.queries.catalog import QUERIES
from barcast.schemas import TABLE_SCHEMAS
from tests.samples import (
    HEADER,
    START,
    make_arrow_table,
    collect_records,
    series,
    with_ids,
)

HOUR, DAY = timedelta(hours=1), timedelta(days=1)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query over the given rows, and return the named columns as sorted tuples."""

    def run_query(name, columns, price_bars=(), **other_tables):
        table_rows = other_tables | {"price_bars": with_ids(price_bars)}
        for table, schema in TABLE_SCHEMAS.items():
            pq.write_table(
                make_arrow_table(table_rows.get(table, []), schema),
                tmp_path / f"{table}.parquet",
            )
        result_df = QUERIES[name](spark, str(tmp_path)).select(columns.split())
        return [
            tuple(row.values())
            for row in collect_records(result_df, *result_df.columns)
        ]

    return run_query


def make_bar(symbol, bar_time, close_price=1.0):
    return {"symbol": symbol, "bar_time": bar_time, "close_price": close_price}


def test_order_series(run):
    bars = [make_bar("a", time) for time in (START + DAY, START, None, START)] + [
        make_bar("A", START)
    ]
    assert run("order_series", "bar_id bar_no is_repeat", bars) == [
        (1, 3, False),
        (2, 1, False),
        (4, 2, True),
        (5, 1, False),
    ]


def test_audit_series(run):
    bars = series("a", [*range(1, 23), None, 24])
    bars += [bars[0], make_bar("a", None), make_bar("b", None)]
    count_columns = (
        "symbol n_rows n_undated n_warm_up n_incomplete n_complete n_repeated"
    )
    assert run("audit_series", f"{count_columns} first_time last_time", bars) == [
        ("a", 26, 1, 19, 2, 4, 1, START, START + 23 * HOUR),
        ("b", 1, 1, 0, 0, 0, 0, None, None),
    ]


def test_clip_saturation(run):
    """The two complete bars of "edge" have five-bar moving averages of exactly 10 and 10.5."""
    bars = series("dear", range(101, 123)) + series(
        "edge", [1.5 + n / 2 for n in range(21)]
    )
    columns = "feature n_rows n_below n_above clipped_share n_flat_symbols"
    stats_by_feature = {
        feature: tuple(stats)
        for feature, *stats in run("clip_saturation", columns, bars)
    }
    assert len(stats_by_feature) == 18
    assert stats_by_feature["ma5"] == (5, 0, 4, 0.8, 1)
    assert stats_by_feature["rsi"] == (5, 0, 5, 1.0, 2)
    assert stats_by_feature["ret"] == (5, 0, 0, 0.0, 0)


def test_accuracy_by_fold(run):
    """The first 3 of 13 predictions have no fold. Label pairs per fold are 11, 10, 00, 11, 10."""
    bars = series("a", [9, 8, 7, 1, 2, 3, 4, 3, 2, 1, 2, 3, 4])
    predictions = [(n, "bull", n, 1) for n in range(1, 14)] + [
        (20 + n, "few", n, 1) for n in range(1, 6)
    ]
    columns = "model_name fold n_rows first_time accuracy mean_accuracy"
    assert run("accuracy_by_fold", columns, bars, prediction_log=predictions) == [
        ("bull", fold, 2, START + (3 + 2 * fold) * HOUR, accuracy, 0.6)
        for fold, accuracy in enumerate([1, 0.5, 0, 1, 0.5])
    ]


def test_backtest_by_day(run):
    """Bar 4's second prediction supersedes the first; a symbol's last bar has no forward return."""
    bars = series("a", [4, 6, 3], DAY) + series("b", [8, 16], DAY)
    predictions = [
        (1, "m", 1, 1),
        (2, "m", 2, 1),
        (3, "m", 3, 1),
        (4, "m", 4, 1),
        (5, "m", 4, 0),
    ]
    columns = "bar_day n_symbols day_return equity drawdown"
    assert run("backtest_by_day", columns, bars, prediction_log=predictions) == [
        (START.date(), 2, 0.25, 0.25, 0),
        (START.date() + DAY, 1, -0.5, -0.25, -0.5),
    ]


def test_compare_saved_models(run):
    """The complete bars close at 20, 40, 10 and 15: up, up, down and up from the previous close."""

    def make_model_row(name, intercept, weight):
        return name, "linear", intercept, ["ret"], [0.0], [1.0], [weight], []

    models = [
        make_model_row("linear_live", 0.0, -1.0),
        make_model_row("bull", 1.0, 0.0),
        make_model_row("bear", -1.0, 0.0),
    ]
    columns = "rank model_name n_rows accuracy f1 next_bar_return agreement"
    bars = series("a", [*range(1, 21), 40, 10, 15])
    assert run("compare_saved_models", columns, bars, saved_models=models) == [
        (1, "linear_live", 4, 0.75, 2 / 3, 0.5, 1),
        (2, "bear", 4, 0.5, 0, 0, 0.75),
        (3, "bull", 4, 0.5, 2 / 3, 0.75, 0.25),
    ]


def test_recent_history(run):
    """Six months before 31 August 2024 is 29 February."""
    times = [(2, 29, 23), (3, 1, 0), (8, 31, 23), (9, 1, 0)]
    bars = [make_bar("a", datetime(2024, *time), float("nan")) for time in times] + [
        make_bar("b", START)
    ]
    lookups = [(1, datetime(2024, 8, 31, 1), " A "), (2, START, "a"), (3, START, None)]
    assert run(
        "recent_history", "bar_id as_of close_price", bars, ticker_lookups=lookups
    ) == [
        (2, date(2024, 8, 31), None),
        (3, date(2024, 8, 31), None),
    ]


def test_symbol_readiness(run):
    bars = series("ready", range(1, 22)) + series("young", range(1, 20))
    bars += series("ended", range(1, 30), start=START - 200 * DAY)
    lookups = [
        (n, START, ticker)
        for n, ticker in enumerate(["READY", " ready", "new", "", None])
    ]
    columns = "symbol n_lookups n_bars n_complete status"
    assert run("symbol_readiness", columns, bars, ticker_lookups=lookups) == [
        ("ended", 0, 0, 0, "no_data"),
        ("new", 1, 0, 0, "no_data"),
        ("ready", 2, 21, 2, "ready"),
        ("young", 0, 19, 0, "too_short"),
    ]


def test_union_bar_sources(run):
    feed = [
        {"feed_id": 7, "received_at": START, **make_bar("a", START, float("inf"))}
    ] * 2
    files = [
        ("a.us.txt", START, f"{HEADER}\n2024-03-09,1,1,1,3,1"),
        ("bad.us.txt", START, "Date"),
    ]
    columns = "origin bar_id feed_id file_path bar_time close_price"
    rows = run(
        "union_bar_sources",
        columns,
        [make_bar("a", None)],
        bar_feed=feed,
        price_files=files,
    )
    assert rows == [
        ("feed", None, 7, None, START, None),
        ("feed", None, 7, None, START, None),
        ("file", None, None, "a.us.txt", START, 3),
        ("stored", 1, None, None, None, 1),
    ]


def test_store_file_bars(run):
    def make_file_row(path, *closes):
        return (
            path,
            START,
            "\n".join([HEADER, *(f"2024-03-09,1,1,1,{close},1" for close in closes)]),
        )

    files = [
        make_file_row("z/a.us.txt", 5),
        make_file_row("b.us.txt", 7, 6),
        make_file_row("c.us.txt", 8, "halted"),
    ]
    rows = run("store_file_bars", "bar_id symbol close_price", price_files=files)
    assert rows == [(0, "b", 7), (1, "b", 6), (2, "a", 5)]
