"""Scoring and explainability queries for the saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from barcast.models.base import Model
from barcast.models.explain import compare_models
from barcast.models.saved import LIVE_MODEL, gain_importances, load_model, load_models
from barcast.operators.recent import looked_up_bars, readiness
from barcast.operators.requests import parse_payloads
from barcast.plans import serving
from barcast.plans.reports import explain_model
from barcast.queries.bars import IS_COMPLETE_SQL
from barcast.queries.dataset import (
    FEATURES_SQL,
    STORED_DATASET_SQL,
    load_stored_dataset,
)
from barcast.queries.indicators import FINITE_PRICES_SQL, indicators_sql
from barcast.schemas import BAR_KEY, FEATURES, N_SELECTED_FEATURES, OHLCV_COLUMNS
from barcast.sources.scratch import create_scratch_folder
from barcast.sources.tables import load

__all__ = [
    "compare_saved_models",
    "importance_permutation",
    "latest_signal",
    "parse_requests",
    "recent_history",
    "saved_model_importance",
    "score_batch",
    "score_batch_trees",
    "score_requests",
    "symbol_readiness",
]

_SCALED_SQL = f"""list_transform(features, lambda name, slot:
    ([{FEATURES_SQL}][list_position({list(FEATURES)}, name)] - means[slot]) / scales[slot])"""
_PREDICTION_SQL = (
    "(margin > 0)::INTEGER AS prediction, ['DOWN', 'UP'][prediction + 1] AS signal"
)
_LOOKUPS_SQL = """
SELECT lookup_id, lower(trim(ticker, ' ')) AS symbol, asked_at::DATE AS as_of FROM ticker_lookups"""
_IN_LOOKBACK_SQL = (
    "bar_time::DATE <= as_of AND bar_time::DATE > as_of - INTERVAL 6 MONTH"
)


def linear_scores_sql(
    rows: str, model_filter: str = f"model_name = '{LIVE_MODEL}'"
) -> str:
    """Build SQL that scores the query ``rows`` with the linear models matching ``model_filter``."""
    return f"""
SELECT scored.*, model_name, intercept + list_dot_product(weights, {_SCALED_SQL}) AS margin,
    {_PREDICTION_SQL}
FROM ({rows}) scored JOIN (SELECT * EXCLUDE (nodes) FROM saved_models) ON {model_filter}"""


def _tree_scores_sql(model_filter: str) -> str:
    return f"""
WITH RECURSIVE
splits AS (SELECT model_name, unnest(nodes, recursive := true) FROM saved_models),
scaled AS (
    SELECT bar_id, symbol, bar_time, label, next_ret, model_name, intercept, {_SCALED_SQL} AS z
    FROM ({STORED_DATASET_SQL}) JOIN (SELECT * EXCLUDE (nodes) FROM saved_models) ON {model_filter}),
walk AS (
    SELECT bar_id, model_name, tree_no, node_no FROM scaled JOIN splits USING (model_name)
    WHERE node_no = 0
    UNION ALL
    SELECT bar_id, model_name, tree_no, if(z[slot] <= threshold, left_no, right_no)
    FROM walk JOIN splits USING (model_name, tree_no, node_no)
        JOIN scaled USING (model_name, bar_id)
    WHERE leaf_value IS NULL),
reached AS (
    SELECT bar_id, model_name, sum(leaf_value) AS leaves
    FROM walk JOIN splits USING (model_name, tree_no, node_no) GROUP BY ALL)
SELECT *, intercept + leaves AS margin, {_PREDICTION_SQL}
FROM scaled JOIN reached USING (model_name, bar_id)"""


def load_saved_model(spark: SparkSession, sf_dir: str, name: str = LIVE_MODEL) -> Model:
    """Load a model by name from the ``saved_models`` table in ``sf_dir``."""
    return load_model(load(spark, sf_dir, "saved_models"), name)


def score_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every complete bar with the live linear model."""
    bars = load(spark, sf_dir, "price_bars")
    return serving.score_bars(
        bars, load_saved_model(spark, sf_dir), create_scratch_folder(spark)
    )


SCORE_BATCH_SQL = f"""
SELECT bar_id, symbol, bar_time, margin, prediction, signal
FROM ({linear_scores_sql(STORED_DATASET_SQL)})"""


def score_batch_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every complete bar with the saved tree ensemble."""
    bars = load(spark, sf_dir, "price_bars")
    return serving.score_bars(
        bars, load_saved_model(spark, sf_dir, "boosted"), create_scratch_folder(spark)
    )


SCORE_BATCH_TREES_SQL = f"""
SELECT bar_id, symbol, bar_time, margin, prediction, signal
FROM ({_tree_scores_sql("model_name = 'boosted'")})"""


def compare_saved_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare saved models by accuracy, next-bar return and agreement with the live model."""
    models = load_models(load(spark, sf_dir, "saved_models"))
    return compare_models(load_stored_dataset(spark, sf_dir), models, LIVE_MODEL)


COMPARE_SAVED_MODELS_SQL = f"""
WITH calls AS (
    SELECT model_name, bar_id, label, next_ret, prediction
    FROM ({linear_scores_sql(STORED_DATASET_SQL, "model_kind = 'linear'")})
    UNION ALL
    SELECT model_name, bar_id, label, next_ret, prediction
    FROM ({_tree_scores_sql("model_kind = 'trees'")})),
live AS (SELECT bar_id, prediction AS live_call FROM calls WHERE model_name = '{LIVE_MODEL}')
SELECT model_name, count(*) AS n_rows, avg((prediction = label)::INTEGER) AS accuracy,
    coalesce(2 * sum(prediction * label) / nullif(sum(prediction) + sum(label), 0), 0) AS f1,
    sum(prediction * coalesce(next_ret, 0)) AS next_bar_return,
    avg((prediction = live_call)::INTEGER) AS agreement,
    (row_number() OVER (ORDER BY accuracy DESC, model_name))::INTEGER AS rank
FROM calls JOIN live USING (bar_id) GROUP BY model_name"""


def saved_model_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each saved tree model's features by split gain importance."""
    return gain_importances(load(spark, sf_dir, "saved_models"))


SAVED_MODEL_IMPORTANCE_SQL = """
WITH slots AS (
    SELECT model_name, unnest(features) AS feature,
        generate_subscripts(features, 1)::INTEGER AS slot
    FROM saved_models WHERE model_kind = 'trees'),
splits AS (SELECT model_name, unnest(nodes, recursive := true) FROM saved_models),
shares AS (
    SELECT model_name, feature, slot,
        coalesce(sum(gain) / sum(sum(gain)) OVER (PARTITION BY model_name), 0) AS importance
    FROM slots LEFT JOIN splits USING (model_name, slot) GROUP BY model_name, feature, slot)
SELECT *,
    (row_number() OVER (PARTITION BY model_name ORDER BY importance DESC, slot))::INTEGER AS rank
FROM shares"""


def importance_permutation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the live model's accuracy drop when each feature is permuted across all rows."""
    bars = load(spark, sf_dir, "price_bars")
    return explain_model(
        bars, load_saved_model(spark, sf_dir), create_scratch_folder(spark)
    )


def parse_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each request payload into 15 feature values, or report why it is invalid."""
    requests = load(spark, sf_dir, "api_requests").drop("received_at")
    parsed = parse_payloads(requests.dropDuplicates(["request_id"]))
    parsed = serving.set_rejected_aside(parsed, create_scratch_folder(spark))
    feature_cols = [
        get("features", i).alias(f"x{i + 1}") for i in range(N_SELECTED_FEATURES)
    ]
    return parsed.select("request_id", "status", "n_values", *feature_cols)


def score_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each request with the live model, or report why it was rejected."""
    requests = load(spark, sf_dir, "api_requests").drop("received_at")
    return serving.answer_requests(
        requests, load_saved_model(spark, sf_dir), create_scratch_folder(spark)
    )


def recent_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last six months of bars for each requested ticker, as of its latest lookup."""
    return looked_up_bars(
        load(spark, sf_dir, "ticker_lookups"), load(spark, sf_dir, "price_bars")
    ).select(*BAR_KEY, "as_of", *OHLCV_COLUMNS)


RECENT_HISTORY_SQL = f"""
WITH latest AS (SELECT symbol, max(as_of) AS as_of FROM ({_LOOKUPS_SQL}) GROUP BY symbol)
SELECT bar_id, symbol, bar_time, as_of, {FINITE_PRICES_SQL}, volume
FROM price_bars JOIN latest USING (symbol) WHERE {_IN_LOOKBACK_SQL}"""


def symbol_readiness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each stored or requested symbol has no recent data, too little, or enough."""
    return readiness(
        load(spark, sf_dir, "ticker_lookups"), load(spark, sf_dir, "price_bars")
    )


_CURRENT_LOOKBACK_SQL = f"""(
SELECT *, max(bar_time::DATE) OVER () AS as_of FROM price_bars QUALIFY {_IN_LOOKBACK_SQL})"""
SYMBOL_READINESS_SQL = f"""
WITH asked AS (
    SELECT symbol, count(*) AS n FROM ({_LOOKUPS_SQL}) WHERE symbol != '' GROUP BY symbol),
recent AS (
    SELECT symbol, count(*) AS n, count(*) FILTER ({IS_COMPLETE_SQL}) AS complete
    FROM ({indicators_sql(_CURRENT_LOOKBACK_SQL)}) GROUP BY symbol)
SELECT symbol, coalesce(asked.n, 0) AS n_lookups, coalesce(recent.n, 0) AS n_bars,
    coalesce(complete, 0) AS n_complete,
    CASE WHEN n_bars = 0 THEN 'no_data' WHEN n_complete = 0 THEN 'too_short' ELSE 'ready' END
        AS status
FROM (SELECT symbol FROM price_bars UNION SELECT symbol FROM asked)
    LEFT JOIN asked USING (symbol) LEFT JOIN recent USING (symbol)"""


def latest_signal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each lookup's latest UP or DOWN signal, using a six-month lookback window.

    When no signal is available, ``status`` gives the reason.
    """
    lookups = load(spark, sf_dir, "ticker_lookups")
    bars = load(spark, sf_dir, "price_bars")
    return serving.answer_lookups(
        lookups, bars, load_saved_model(spark, sf_dir), create_scratch_folder(spark)
    )


_LOOKUP_HISTORY_SQL = f"""(
SELECT * FROM ({_LOOKUPS_SQL}) JOIN price_bars USING (symbol) WHERE {_IN_LOOKBACK_SQL})"""
_LAST_COMPLETE_SQL = f"""
SELECT * FROM sliced WHERE {IS_COMPLETE_SQL}
QUALIFY bar_no = max(bar_no) OVER (PARTITION BY lookup_id)"""
LATEST_SIGNAL_SQL = f"""
WITH sliced AS ({indicators_sql(_LOOKUP_HISTORY_SQL, keys="lookup_id")}),
sizes AS (SELECT lookup_id, count(*) AS n FROM sliced GROUP BY lookup_id),
scores AS ({linear_scores_sql(_LAST_COMPLETE_SQL)})
SELECT lookup_id, lookups.symbol, coalesce(n, 0) AS n_bars,
    CASE WHEN n IS NULL THEN 'no_data' WHEN signal IS NULL THEN 'too_short' ELSE 'ready' END
        AS status,
    bar_time, close_price, prediction, signal
FROM ({_LOOKUPS_SQL}) lookups
    LEFT JOIN sizes USING (lookup_id) LEFT JOIN scores USING (lookup_id)"""
