"""Tests for indicators, labels and the dataset, using known-answer series and dirty random data."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, exp, floor, rand, randn

from barcast.functions import indicators as ind
from barcast.operators.cleaning import clip, mark_complete_bars, narrowest_types
from barcast.operators.features import (
    labelled_dataset,
    get_latest_rows,
    with_indicators,
)
from barcast.operators.profiling import percentiles
from barcast.schemas import BAR_KEY, FEATURES, SeriesSpec
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.samples import (
    make_arrow_table,
    make_dataframe,
    random_walk,
    collect_records,
    series,
    make_stored_bars,
    with_ids,
)


def replace_close(closes, bar_no, value):
    return [
        value if position == bar_no else close
        for position, close in enumerate(closes, 1)
    ]


@pytest.fixture(scope="module")
def known(spark):
    """Build a dataset from handcrafted series and return a lookup of column values by symbol."""
    zero_volume_bars = series("zero_volume", range(1, 31))
    zero_volume_bars[24]["volume"] = 0
    bars = [
        *series("rising", range(1, 31)),
        *series("falling", range(30, 0, -1)),
        *series("flat", [7.1] * 30),
        *series("19 bars", range(1, 20)),
        *series("20 bars", range(1, 21)),
        *series("zero_close", replace_close(range(1, 41), 25, 0)),
        *series("null_close", replace_close(range(1, 61), 25, None)),
        *series("overflow", replace_close(range(1, 31), 25, 1e308)),
        *zero_volume_bars,
    ]
    rows = collect_records(labelled_dataset(make_stored_bars(spark, bars)), "bar_id")
    return lambda symbol, column="close_price": [
        r[column] for r in rows if r["symbol"] == symbol
    ]


def test_indicators_for_first_complete_bar_of_rising_series(known):
    expected = {
        "ret": 1 / 19,
        "ma5": 18,
        "ma10": 15.5,
        "momentum": 1 / 3,
        "lag1": 1 / 18,
        "lag2": 1 / 17,
        "bb_upper": 10.5 + 2 * math.sqrt(35),
        "bb_lower": 10.5 - 2 * math.sqrt(35),
    }
    assert {name: known("rising", name)[0] for name in expected} == pytest.approx(
        expected
    )


def test_last_bar_has_zero_label_and_null_known_label(known):
    assert known("rising", "label") == [1] * 10 + [0]
    assert known("rising", "known_label") == [1] * 10 + [None]


def test_rsi_saturates_for_monotonic_series_and_flat_series_are_dropped(known):
    assert known("rising", "rsi") == [100] * 11
    assert known("falling", "rsi") == [0] * 11
    assert known("flat") == []


def test_warm_up_takes_19_bars(known):
    assert (known("19 bars"), known("20 bars")) == ([], [20])


def test_drops_only_bars_that_depend_on_invalid_values(known):
    assert known("zero_volume") == [*range(20, 26), *range(27, 31)]
    assert known("zero_close") == [*range(20, 25), *range(31, 41)]
    assert known("null_close") == [*range(20, 25), *range(45, 61)]
    assert known("overflow") == [*range(20, 25)]


def test_constant_closes_have_zero_stddev_at_high_prices(spark):
    indicators = {
        "up": ind.bollinger_band(2),
        "down": ind.bollinger_band(-2),
        "v": ind.volatility(),
    }
    bars = make_stored_bars(spark, series("a", [99_999.99] * 20))
    last_row = collect_records(with_indicators(bars, indicators), "bar_id")[-1]
    assert (last_row["up"], last_row["down"], last_row["v"]) == (
        99_999.99,
        99_999.99,
        0,
    )


def test_dirty_series_match_brute_force(spark, either_layout):
    bars = random_walk("hot", 3000, 1, 0.01) + random_walk("HOT", 150, 2, 0.03)
    bars += random_walk("hot ", 1, 3)
    actual = labelled_dataset(make_stored_bars(spark, bars)).select(
        *BAR_KEY, "label", *FEATURES
    )
    assert_same_rows(
        actual,
        make_arrow_table(brute_force.build_dataset(with_ids(bars)), actual.schema),
    )


def test_ema_uses_full_history(spark, either_layout):
    """Check EMAs across block boundaries, a price crash and a null gap in which weights fully decay."""
    closes = [
        None,
        None,
        1,
        2,
        3,
        *np.linspace(1e9, 2e9, 1300),
        *np.linspace(0.01, 0.02, 1300),
    ]
    closes += [None] * 4000 + [5, None, 7]
    spans = (2, 12, 26, 200)
    indicators = {f"ema{span}": ind.ema(span) for span in spans}
    rows = collect_records(
        with_indicators(make_stored_bars(spark, series("a", closes)), indicators),
        "bar_id",
    )

    assert [row["ema12"] for row in rows[:5]] == pytest.approx(
        [None, None, 1, 37 / 24, 914 / 433]
    )
    history = np.array(closes, dtype=float)
    expected = [
        [brute_force.ema(history[: t + 1], s) for s in spans]
        for t in range(len(closes))
    ]
    np.testing.assert_allclose(
        brute_force.to_matrix(rows, indicators), expected, rtol=1e-12
    )


@pytest.mark.parametrize("spike", [1e60, 1e300])
def test_ema_retains_contribution_of_extreme_close(spark, either_layout, spike):
    closes = np.array([1.0] * 1190 + [spike] + [1.0] * 9000)
    indicators = {f"ema{span}": ind.ema(span) for span in (12, 26)}
    rows = collect_records(
        with_indicators(
            make_stored_bars(spark, series("a", closes.tolist())), indicators
        ),
        "bar_id",
    )
    expected = [
        [brute_force.ema(closes[: t + 1], s) for s in (12, 26)]
        for t in range(0, 10191, 7)
    ]
    np.testing.assert_allclose(
        brute_force.to_matrix(rows[::7], indicators), expected, rtol=1e-11
    )


def test_sliced_ema_scans_bars_only_twice(spark, tables, tiny_slices, capsys):
    bars = spark.read.parquet(f"{tables}/price_bars.parquet")
    with_indicators(bars, {"ema": ind.ema(12)}).explain()
    assert capsys.readouterr().out.count("FileScan") == 2


def test_feature_plan_has_one_shuffle_and_no_python_udfs(spark, tables, capsys):
    labelled_dataset(spark.read.parquet(f"{tables}/price_bars.parquet")).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("Sort ")) == (1, 2)
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("limit", [3, 1200])
def test_get_latest_rows_ranks_newest_first(spark, limit):
    df = spark.range(1502).selectExpr("IF(id < 2, 'short', 'long') AS key", "id")
    latest_df = get_latest_rows(df, limit, SeriesSpec(("key",), ("id",)))
    expected = [("long", 1502 - n, n) for n in range(1, limit + 1)]
    expected += [("short", 1, 1), ("short", 0, 2)]
    assert_same_rows(latest_df, make_arrow_table(expected, latest_df.schema))


def test_cleaning_and_clipping_are_idempotent(spark):
    cleaned_df = mark_complete_bars(
        make_stored_bars(spark, random_walk("a", 60, 4, dirt=0.5))
    )
    assert_same_rows(mark_complete_bars(cleaned_df.drop("is_complete")), cleaned_df)
    values_df = make_dataframe(
        spark, [(-11.0,), (10.0,), (0.5,), (None,), (1e300,)], "x double"
    )
    clipped_df = clip(clip(values_df, ["x"]), ["x"])
    assert [row.x for row in clipped_df.collect()] == [-10, 10, 0.5, None, 10]


def test_narrowest_types_at_boundary_values(spark):
    schema = "a bigint, b bigint, c bigint, d bigint, e double, f double"
    rows = [
        (-128, 128, -32769, 2**31, 3.4e38, -3.5e38),
        (127, 0, 2**31 - 1, 0, 0.0, 0.0),
    ]
    df = make_dataframe(spark, rows, schema)
    types = [row.narrow_type for row in narrowest_types(df, "abcdef").collect()]
    assert types == ["tinyint", "smallint", "int", "bigint", "float", "double"]
    empty_input_types = narrowest_types(df.limit(0), "df").collect()
    assert empty_input_types == [
        ("d", None, None, "tinyint"),
        ("f", None, None, "float"),
    ]


def test_percentiles_stay_within_rank_error(spark):
    df = spark.range(0, 200_000, 1, 40).select(
        col("id").cast("double").alias("sorted"),
        exp(randn(1) * 3).alias("heavy_tailed"),
        floor(rand(2) * 4).cast("double").alias("repeated"),
    )
    values = {
        name: np.sort(column) for name, column in df.toArrow().to_pydict().items()
    }
    estimates = percentiles(df, df.columns).collect()
    assert len(estimates) == 3 * 99
    for feature, pct, estimate, n in estimates:
        low, high = (
            values[feature][int((pct / 100 + rank_error) * n)]
            for rank_error in (-0.001, 0.001)
        )
        assert n == 200_000 and low <= estimate <= high
