"""Tests that slicing long series and salting skewed join keys do not change results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, when

from barcast.operators import slicing
from barcast.operators.skew import (
    TASK_ROWS_SETTING,
    fits_in_bytes,
    measure_groups,
    salted_join,
)
from barcast.operators.slicing import (
    POSITION,
    get_keys_at_positions,
    slice_series,
    with_position,
)
from barcast.schemas import SeriesSpec
from barcast.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.samples import make_dataframe

KEYED_SERIES = SeriesSpec(("key",), ("moment", "id"))


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half the rows share a key and two thirds of those tie on `moment`."""
    return spark.range(60_000).selectExpr(
        "IF(id % 2 = 0, 'hot', string(id % 997)) AS key",
        "IF(id % 6 IN (0, 2), 0, hash(id) % 5000) AS moment",
        "id",
    )


@pytest.fixture
def small_tasks(spark, tiny_slices):
    spark.conf.set(TASK_ROWS_SETTING, "1000")
    yield
    spark.conf.unset(TASK_ROWS_SETTING)


def max_partition_size(df):
    return df.rdd.glom().map(len).max()


def test_unskewed_input_is_not_sliced(skewed):
    slices = slice_series(skewed.filter("key != 'hot'"), KEYED_SERIES)
    assert slices.partition == ("key",)


@pytest.mark.parametrize("series", [KEYED_SERIES, SeriesSpec((), KEYED_SERIES.columns)])
def test_window_partition_size_is_bounded(skewed, series):
    slices = slice_series(skewed, series, before=20, after=1)
    max_rows = (
        slices.rows.groupBy(*slices.partition).count().agg(F.max("count")).first()[0]
    )
    assert slices.sizes.share == 5000
    assert max_rows < 1.5 * slices.sizes.share


@pytest.mark.parametrize("series", [KEYED_SERIES, SeriesSpec((), KEYED_SERIES.columns)])
@pytest.mark.parametrize(("before", "after"), [(1, 1), (7000, 300)])
def test_sliced_windows_match_unsliced_windows(skewed, series, before, after):
    window = Window.partitionBy(*series.keys).orderBy(*series.order)
    expected_df = skewed.select(
        "id",
        (row_number().over(window) - 1).cast("bigint").alias(POSITION),
        lag("id", before).over(window).alias("behind"),
        lead("id", after).over(window).alias("ahead"),
    )
    slices = slice_series(skewed, series, before, after)
    shifted_df = slices.rows.selectExpr(
        "*",
        f"lag(id, {before}) OVER ({slices.window()}) AS behind",
        f"lead(id, {after}) OVER ({slices.window()}) AS ahead",
    )
    assert_same_rows(slices.own(shifted_df).select(*expected_df.columns), expected_df)


@pytest.mark.parametrize("series", [KEYED_SERIES, SeriesSpec((), KEYED_SERIES.columns)])
def test_positions_are_unchanged_when_sampling_misses_long_series(
    skewed, series, monkeypatch
):
    expected_df = with_position(skewed, series, "position")
    original_sample = slicing._sample_marks
    monkeypatch.setattr(
        slicing, "_sample_marks", lambda *args: original_sample(*args).slice(0, 0)
    )
    assert_same_rows(with_position(skewed, series, "position"), expected_df)


def test_slice_planning_handles_many_shuffle_partitions(spark, tiny_slices):
    spark.conf.set("spark.sql.shuffle.partitions", "1000")
    try:
        df = spark.range(300_000).selectExpr("-id AS place")
        numbered_df = with_position(df, SeriesSpec((), ("place",)), "position")
        assert numbered_df.filter("position = place + 299999").count() == 300_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_strings_sort_by_code_point(spark, either_layout):
    names = ["", " a", "A", "a", "a\0", "a'b", "aa", "b\\", "é", "\uffff", "😀"]
    df = make_dataframe(spark, [(name,) for name in reversed(names)], "name string")
    key_cols = get_keys_at_positions(df, ["name"], lambda n: range(n + 1))
    assert [key.name for key in spark.range(1).select(*key_cols).first()] == [
        *names,
        None,
    ]


def test_position_lookup_sorts_only_a_fraction_of_a_slice(spark, tiny_slices):
    df = spark.range(100_000).selectExpr("-id AS place")
    positions = [0, 80_000, 99_999, 100_000]
    sizes = measure_groups(df, ())
    candidates_df = slicing._filter_cells_at_positions(
        df, SeriesSpec((), ("place",)), sizes, [80_000]
    )
    assert 0 < candidates_df.count() < sizes.share / 4
    keys = (
        spark.range(1)
        .select(*get_keys_at_positions(df, ["place"], lambda n: positions))
        .first()
    )
    assert [key.place for key in keys] == [-99_999, -19_999, 0, None]
    assert get_keys_at_positions(df, ["place"], lambda n: []) == []


def test_empty_input_has_no_positions(skewed):
    assert not measure_groups(skewed.limit(0), ["key"]).is_skewed
    assert (
        with_position(
            skewed.filter("id < 0"), SeriesSpec((), ("id",)), "position"
        ).count()
        == 0
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(skewed, how):
    df = skewed.withColumn("key", when(col("id") % 3 != 1, col("key")))
    lookup_df = (
        skewed.filter("key != '5'").groupBy("key").agg(F.min("id").alias("first_id"))
    )
    assert measure_groups(df, ["key"]).is_skewed
    assert_same_rows(
        salted_join(df, lookup_df, ["key"], "id", how), df.join(lookup_df, "key", how)
    )


def test_size_check_scans_data_only_when_files_are_small(spark, monkeypatch):
    compressed_df = materialize(
        spark.range(100).selectExpr("repeat('a', 10000) AS text")
    )
    assert fits_in_bytes(compressed_df, 1_100_000) and not fits_in_bytes(
        compressed_df, 900_000
    )
    monkeypatch.setattr(type(compressed_df), "agg", None)
    assert not fits_in_bytes(compressed_df, 1_000)


def test_large_join_scales_partition_count_to_limit_task_size(skewed, small_tasks):
    lookup_df = skewed.groupBy("key").agg(F.min("id").alias("first_id")).hint("merge")
    joined_df = salted_join(skewed, lookup_df, ["key"], "id")
    assert max_partition_size(joined_df) < 3000
    assert_same_rows(joined_df, skewed.join(lookup_df, "key"))


def test_large_window_scales_partition_count_to_limit_task_size(skewed, small_tasks):
    numbered_df = with_position(skewed, KEYED_SERIES, "position")
    position = (
        row_number().over(Window.partitionBy("key").orderBy(*KEYED_SERIES.order)) - 1
    )
    assert max_partition_size(numbered_df) < 3000
    assert_same_rows(
        numbered_df, skewed.withColumn("position", position.cast("bigint"))
    )
