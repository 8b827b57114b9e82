"""Queries for cleaning, auditing, unioning and merging bars."""

from pyspark.sql import DataFrame, SparkSession

from barcast.operators.cleaning import mark_complete_bars
from barcast.operators.merging import stack_sources
from barcast.operators.profiling import reconcile_bar_counts
from barcast.plans.dataset import merge_feed, start_history
from barcast.queries.files import FILE_BARS_SQL
from barcast.queries.indicators import FINITE_PRICES_SQL, STORED_INDICATORS_SQL
from barcast.schemas import FEATURES, OHLCV_COLUMNS
from barcast.sources.price_files import read_bars
from barcast.sources.scratch import create_scratch_folder
from barcast.sources.tables import load

__all__ = ["audit_series", "clean_bars", "merge_live_bars", "union_bar_sources"]

_OHLCV_SQL = ", ".join(OHLCV_COLUMNS)
IS_COMPLETE_SQL = (
    f"coalesce({' AND '.join(f'isfinite({name})' for name in FEATURES)}, false)"
)


def clean_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace NaN and infinite prices in the stored bars with null and flag complete rows."""
    return mark_complete_bars(load(spark, sf_dir, "price_bars"))


CLEAN_BARS_SQL = f"""
SELECT *, bar_time IS NOT NULL AND list_count([{_OHLCV_SQL}]) = 5 AS is_complete
FROM (SELECT * REPLACE ({FINITE_PRICES_SQL}) FROM price_bars)"""


def audit_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile row counts between the stored bars and the feature table for each symbol."""
    return reconcile_bar_counts(load(spark, sf_dir, "price_bars"))


AUDIT_SERIES_SQL = f"""
WITH fates AS (
    SELECT bar_id, bar_no, {IS_COMPLETE_SQL} AS is_complete FROM ({STORED_INDICATORS_SQL}))
SELECT symbol, count(*) AS n_rows,
    count(*) - count(bar_time) AS n_undated,
    least(count(bar_time), 19) AS n_warm_up,
    count(*) FILTER (bar_no > 19 AND NOT is_complete) AS n_incomplete,
    count(*) FILTER (is_complete) AS n_complete,
    count(bar_time) - count(DISTINCT bar_time) AS n_repeated,
    min(bar_time) AS first_time, max(bar_time) AS last_time
FROM price_bars LEFT JOIN fates USING (bar_id) GROUP BY symbol"""


def union_bar_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union stored bars, live feed bars and bars from new price files without deduplicating."""
    sources = {
        "stored": load(spark, sf_dir, "price_bars"),
        "feed": load(spark, sf_dir, "bar_feed"),
        "file": read_bars(load(spark, sf_dir, "price_files")),
    }
    return stack_sources(sources).select(
        "origin", "bar_id", "feed_id", "file_path", "symbol", "bar_time", *OHLCV_COLUMNS
    )


UNION_BAR_SOURCES_SQL = f"""
SELECT origin, bar_id, feed_id, file_path, symbol, bar_time, {FINITE_PRICES_SQL}, volume
FROM (SELECT 'stored' AS origin, * FROM price_bars
    UNION ALL BY NAME SELECT 'feed' AS origin, * FROM bar_feed
    UNION ALL BY NAME SELECT 'file' AS origin, * FROM ({FILE_BARS_SQL}))"""


def merge_live_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the live feed into a copy of the history, keeping one bar per symbol and timestamp."""
    output_dir = create_scratch_folder(spark)
    start_history(load(spark, sf_dir, "price_bars"), output_dir)
    return merge_feed(load(spark, sf_dir, "bar_feed"), output_dir)


MERGE_LIVE_BARS_SQL = f"""
SELECT symbol, bar_time, {FINITE_PRICES_SQL}, volume,
    CASE WHEN feed_id IS NULL THEN 'kept'
        WHEN count(bar_id) OVER same_bar > 0 THEN 'updated'
        ELSE 'inserted' END AS action
FROM (SELECT * FROM price_bars UNION ALL BY NAME SELECT * FROM bar_feed)
WHERE bar_time IS NOT NULL
WINDOW same_bar AS (PARTITION BY symbol, bar_time)
QUALIFY row_number() OVER (
    same_bar ORDER BY received_at DESC NULLS LAST, feed_id DESC, bar_id DESC) = 1"""
