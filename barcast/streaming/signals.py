"""Generate and settle live signals from a feed of bars in arrival order.

State is stored in a table with each symbol's last 19 bars. The latest bar also holds the EMA sums
over the full history and the unsettled signal. Each micro-batch extends the stored series of only
its own symbols, using the batch operators. Streaming and batch features therefore share the same
formulas, and a hot symbol is distributed across many tasks, whereas a per-key stateful function
would send all of its bars to a single task.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least, max_by
from pyspark.sql.streaming import StreamingQuery

from barcast.functions import indicators as ind
from barcast.models.base import Model
from barcast.operators.backtest import with_equity
from barcast.operators.features import get_latest_rows, with_features
from barcast.operators.merging import ARRIVAL_ORDER
from barcast.operators.slicing import PRECEDING_FRAME, slice_series
from barcast.operators.smoothing import carried_terms
from barcast.schemas import MERGED_SERIES, SeriesSpec
from barcast.sources.tables import TableLayout, Table
from barcast.streaming.runtime import cached, for_each_batch

_ARRIVAL_SERIES = SeriesSpec(("symbol",), ("is_new", *ARRIVAL_ORDER))
_SYMBOL_LAYOUT = TableLayout(["symbol"], "string(pmod(xxhash64(symbol), 16))")
_EMA_STATE = {
    state_column: ind.Indicator(term, spans=(span,))
    for span in (ind.FAST_SPAN, ind.SLOW_SPAN)
    for state_column, term in zip(carried_terms(span), ind.ema_term_columns(span))
}
_STATE_COLUMNS = ("symbol", "bar_time", *ARRIVAL_ORDER, "close_price", "volume")
_SIGNAL_COLUMNS = (
    "symbol",
    "bar_time",
    "feed_id",
    "close_price",
    "margin",
    "prediction",
    "signal",
)


def emit_signals(
    feed: DataFrame, model: Model, output: str, every: str | None = None
) -> StreamingQuery:
    """Emit a signal for each new, complete live bar. Emitted signals are immutable.

    Appends to ``signals`` and maintains the ``state`` table.
    """

    def append_signals(scored_df: DataFrame, batch: str) -> None:
        signals = scored_df.filter("is_new AND is_complete").select(*_SIGNAL_COLUMNS)
        Table(scored_df.sparkSession, f"{output}/signals").append(signals, batch)

    return _start_scoring_stream(feed, model, append_signals, output, every)


def settle_signals(
    feed: DataFrame, model: Model, output: str, every: str | None = None
) -> StreamingQuery:
    """Settle each live signal against its symbol's next bar, and keep running totals per symbol.

    Updates ``performance`` and maintains the ``state`` table. A signal is discarded if the next
    bar has no close price.
    """

    def update_performance(scored_df: DataFrame, batch: str) -> None:
        table = Table(scored_df.sparkSession, f"{output}/performance")
        if batch != table.last_batch():
            settled = scored_df.filter("call IS NOT NULL AND known_label IS NOT NULL")
            totals = _update_totals(
                settled, table.lookup(settled) if table.exists() else None
            )
            table.upsert(totals, _SYMBOL_LAYOUT, batch=batch)

    return _start_scoring_stream(feed, model, update_performance, output, every)


def _start_scoring_stream(
    feed: DataFrame,
    model: Model,
    write_batch: Callable[[DataFrame, str], None],
    output: str,
    every: str | None,
) -> StreamingQuery:
    """Score each micro-batch and pass it to ``write_batch``.

    State is committed last, which marks the batch as complete.
    """

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        state = Table(batch_df.sparkSession, f"{output}/state")
        if batch == state.last_batch():
            return
        rows = batch_df.dropDuplicates(["feed_id"]).selectExpr(
            "*", "true AS is_new", "CAST(NULL AS int) AS call"
        )
        if state.exists():
            rows = rows.unionByName(state.lookup(batch_df), allowMissingColumns=True)
        with cached(rows), cached(_drop_late_rows(rows)) as bars, cached(
            _score(bars, model)
        ) as scored_df:
            write_batch(scored_df, batch)
            state.upsert(_build_next_state(scored_df), _SYMBOL_LAYOUT, batch=batch)

    return for_each_batch(feed, process_batch, output, every)


def _drop_late_rows(rows: DataFrame) -> DataFrame:
    """Keep rows whose ``bar_time`` is later than that of all earlier arrivals for their symbol."""
    slices = slice_series(rows.filter("bar_time IS NOT NULL"), _ARRIVAL_SERIES)
    preceding_window = f"{slices.window()} {PRECEDING_FRAME}"
    local_max_df = slices.own(slices.rows).selectExpr(
        "*", f"max(bar_time) OVER ({preceding_window}) AS _latest"
    )
    running_max_df = slices.with_carry(
        local_max_df,
        [F.max("bar_time").alias("_end")],
        lambda slice_max_df, window: slice_max_df.withColumn(
            "_latest_before", F.max("_end").over(window)
        ),
    )
    is_in_order = "coalesce(bar_time > greatest(_latest, _latest_before), true)"
    return running_max_df.filter(is_in_order).select(*rows.columns)


def _score(bars: DataFrame, model: Model) -> DataFrame:
    """Add features, scores and ``call``, the bar's signal from this or an earlier batch."""
    scored_df = model.score(
        with_features(bars, MERGED_SERIES, ind.OUTCOMES | _EMA_STATE)
    )
    return scored_df.withColumn(
        "call", expr("IF(is_new AND is_complete, prediction, call)")
    )


def _build_next_state(scored_df: DataFrame) -> DataFrame:
    """Build the next batch's state from each symbol's most recent bars.

    Only the latest bar keeps its EMA sums, since they already include the earlier bars.
    """
    return get_latest_rows(scored_df, ind.WARM_UP_BARS, MERGED_SERIES).selectExpr(
        *_STATE_COLUMNS,
        "false AS is_new",
        "IF(recency = 1, call, NULL) AS call",
        *(f"IF(recency = 1, {name}, 0D) AS {name}" for name in _EMA_STATE),
    )


def _update_totals(settled: DataFrame, totals: DataFrame | None) -> DataFrame:
    """Update each symbol's running totals with newly settled signals.

    Previous totals are included as an opening balance row, timestamped at the last settled signal,
    whose return equals the accumulated equity.
    """
    returns_df = settled.selectExpr(
        "symbol",
        "bar_time",
        "call * next_ret AS earned",
        "1L AS n_settled",
        "bigint(call = known_label) AS n_correct",
        "double(NULL) AS peak",
        "0D AS max_drawdown",
    )
    if totals is not None:
        opening_balances = totals.withColumnsRenamed(
            {"equity": "earned", "settled_until": "bar_time"}
        )
        returns_df = returns_df.unionByName(opening_balances.drop("accuracy"))
    prior_peak_drawdown = F.min("equity") - F.max("peak")
    return (
        with_equity(returns_df, MERGED_SERIES, "earned")
        .groupBy("symbol")
        .agg(
            F.sum("n_settled").alias("n_settled"),
            (F.sum("n_correct") / F.sum("n_settled")).alias("accuracy"),
            max_by("equity", "step").alias("equity"),
            least(F.min("max_drawdown"), F.min("drawdown"), prior_peak_drawdown).alias(
                "max_drawdown"
            ),
            F.sum("n_correct").alias("n_correct"),
            greatest(F.max("peak"), F.max("equity")).alias("peak"),
            F.max("bar_time").alias("settled_until"),
        )
    )
