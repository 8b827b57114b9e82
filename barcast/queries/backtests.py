"""Evaluation and backtest queries for retired models' logged predictions and the live model."""

from pyspark.sql import DataFrame, SparkSession

from barcast.operators import metrics
from barcast.operators.backtest import (
    align_calls,
    daily_portfolio,
    performance,
    with_equity,
)
from barcast.plans.reports import equity_over_files
from barcast.queries.dataset import FILE_DATASET_SQL
from barcast.queries.indicators import STORED_INDICATORS_SQL
from barcast.queries.scoring import linear_scores_sql, load_saved_model
from barcast.schemas import BAR_KEY, STORED_SERIES, SeriesSpec
from barcast.sources.price_files import read_bars
from barcast.sources.scratch import materialize
from barcast.sources.tables import load

__all__ = [
    "accuracy_by_fold",
    "align_predictions",
    "backtest_by_day",
    "backtest_by_symbol",
    "backtest_equity_curve",
    "backtest_metrics",
    "model_leaderboard",
    "strategy_equity_curve",
]

_PER_MODEL_SERIES = SeriesSpec(("model_name",), STORED_SERIES.columns)
_PER_SYMBOL_SERIES = SeriesSpec(("model_name", "symbol"), STORED_SERIES.order)


def align_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest valid prediction per model and bar, with its label and strategy returns."""
    return align_calls(
        load(spark, sf_dir, "prediction_log"), load(spark, sf_dir, "price_bars")
    )


ALIGN_PREDICTIONS_SQL = f"""
WITH calls AS (
    SELECT model_name, bar_id, arg_max(prediction, log_id) AS prediction
    FROM prediction_log WHERE prediction IN (0, 1) GROUP BY model_name, bar_id)
SELECT model_name, bar_id, symbol, bar_time, prediction, label, ret, next_ret,
    prediction * ret AS same_bar_return, prediction * next_ret AS next_bar_return
FROM calls JOIN ({STORED_INDICATORS_SQL}) USING (bar_id)"""


def _load_aligned_predictions(
    spark: SparkSession, sf_dir: str, column: str
) -> DataFrame:
    predictions = align_predictions(spark, sf_dir)
    return materialize(predictions.select("model_name", *BAR_KEY, "prediction", column))


def equity_sql(source_sql: str, return_expr: str, keys: str, order: str) -> str:
    """Build SQL that adds step, equity and drawdown columns to the query ``source_sql``."""
    window = f"WINDOW w AS (PARTITION BY {keys} ORDER BY {order})"
    return f"""
SELECT *, equity - max(equity) OVER w AS drawdown
FROM (SELECT *, {return_expr} AS earned, row_number() OVER w - 1 AS step, sum(earned) OVER w AS equity
    FROM ({source_sql}) WHERE {return_expr} IS NOT NULL {window}) {window}"""


PERFORMANCE_SQL = """sum(earned) AS final_return,
    if(min(earned) = max(earned), 0, avg(earned) / stddev_pop(earned)) AS sharpe,
    min(drawdown) AS max_drawdown"""


def model_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank models by the accuracy of their logged predictions, with confusion counts and F1."""
    by_model = align_predictions(spark, sf_dir).groupBy("model_name")
    scores = by_model.agg(*metrics.confusion_counts(), metrics.accuracy(), metrics.f1())
    return metrics.rank_models(scores, "model_name")


MODEL_LEADERBOARD_SQL = f"""
SELECT model_name,
    count(*) FILTER (prediction = 1 AND label = 1) AS tp,
    count(*) FILTER (prediction = 1 AND label = 0) AS fp,
    count(*) FILTER (prediction = 0 AND label = 1) AS fn,
    count(*) FILTER (prediction = 0 AND label = 0) AS tn,
    (tp + tn) / count(*) AS accuracy, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    (row_number() OVER (ORDER BY accuracy DESC, model_name))::INTEGER AS rank, rank = 1 AS is_best
FROM ({ALIGN_PREDICTIONS_SQL}) GROUP BY model_name"""


def accuracy_by_fold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the accuracy of each model's logged predictions over five consecutive time folds."""
    return metrics.accuracy_over_time(_load_aligned_predictions(spark, sf_dir, "label"))


ACCURACY_BY_FOLD_SQL = f"""
WITH placed AS (
    SELECT *, count(*) OVER (PARTITION BY model_name) AS n, n // 6 AS m,
        row_number() OVER (PARTITION BY model_name ORDER BY bar_time, bar_id) - 1 - (n - 5 * m)
            AS place
    FROM ({ALIGN_PREDICTIONS_SQL}))
SELECT model_name, (place // m)::INTEGER AS fold, count(*) AS n_rows,
    min(bar_time) AS first_time, max(bar_time) AS last_time,
    avg((prediction = label)::INTEGER) AS accuracy,
    avg(accuracy) OVER (PARTITION BY model_name) AS mean_accuracy
FROM placed WHERE place >= 0 GROUP BY model_name, fold"""


def backtest_equity_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's same-bar equity and drawdown over the concatenated symbol series."""
    predictions = _load_aligned_predictions(spark, sf_dir, "same_bar_return")
    curve = with_equity(predictions, _PER_MODEL_SERIES, "same_bar_return")
    return curve.select("model_name", "step", *BAR_KEY, "equity", "drawdown")


_SAME_BAR_CURVE_SQL = equity_sql(
    ALIGN_PREDICTIONS_SQL, "same_bar_return", "model_name", "symbol, bar_time, bar_id"
)
BACKTEST_EQUITY_CURVE_SQL = f"""
SELECT model_name, step, bar_id, symbol, bar_time, equity, drawdown FROM ({_SAME_BAR_CURVE_SQL})"""


def backtest_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute final return, Sharpe ratio and max drawdown for each model's same-bar backtest."""
    predictions = _load_aligned_predictions(spark, sf_dir, "same_bar_return")
    return performance(predictions, _PER_MODEL_SERIES, "same_bar_return").drop("n_long")


BACKTEST_METRICS_SQL = f"""
SELECT model_name, count(*) AS n_steps, {PERFORMANCE_SQL}
FROM ({_SAME_BAR_CURVE_SQL}) GROUP BY model_name"""


def backtest_by_symbol(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute backtest metrics per model and symbol using next-bar returns."""
    return performance(
        _load_aligned_predictions(spark, sf_dir, "next_bar_return"),
        _PER_SYMBOL_SERIES,
        "next_bar_return",
    )


_SYMBOL_CURVES_SQL = equity_sql(
    ALIGN_PREDICTIONS_SQL, "next_bar_return", "model_name, symbol", "bar_time, bar_id"
)
BACKTEST_BY_SYMBOL_SQL = f"""
SELECT model_name, symbol, count(*) AS n_steps, sum(prediction)::BIGINT AS n_long, {PERFORMANCE_SQL}
FROM ({_SYMBOL_CURVES_SQL}) GROUP BY model_name, symbol"""


def backtest_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's equal-weight portfolio equity by calendar day from next-bar returns."""
    return daily_portfolio(align_predictions(spark, sf_dir))


_DAILY_RETURNS_SQL = f"""
SELECT model_name, bar_time::DATE AS bar_day, count(DISTINCT symbol) AS n_symbols,
    sum(next_bar_return) / n_symbols AS day_return
FROM ({ALIGN_PREDICTIONS_SQL}) WHERE next_bar_return IS NOT NULL GROUP BY model_name, bar_day"""
BACKTEST_BY_DAY_SQL = f"""
SELECT model_name, bar_day, n_symbols, day_return, equity, drawdown
FROM ({equity_sql(_DAILY_RETURNS_SQL, "day_return", "model_name", "bar_day")})"""


def strategy_equity_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the live model's same-bar equity curve and drawdown over the raw price files."""
    bars = read_bars(load(spark, sf_dir, "price_files"))
    return equity_over_files(bars, load_saved_model(spark, sf_dir))


_FILE_PREDICTIONS_SQL = linear_scores_sql(FILE_DATASET_SQL)
_FILE_CURVE_SQL = equity_sql(
    _FILE_PREDICTIONS_SQL,
    "prediction * ret",
    "model_name",
    "file_path, bar_time, line_no",
)
STRATEGY_EQUITY_CURVE_SQL = f"""
SELECT file_path, bar_time, line_no, prediction, earned, step, equity, drawdown
FROM ({_FILE_CURVE_SQL})"""
