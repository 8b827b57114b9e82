"""Exponential moving averages (EMAs) computed with built-in window sums.

With decay q, the EMA at step t is sum(close_k * q**-k) / sum(q**-k) over k <= t, a ratio of two
running sums. Because q**-k overflows quickly, the sums restart in each block and carry over the
totals of earlier blocks. Weights decay by 1e-40 across a block. The number of earlier blocks that
matter at double precision depends on the measured range of a series' close prices: one, unless they
span more than 22 orders of magnitude. The result therefore matches the full-history EMA at any
price range.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    last,
    log10,
    max_by,
    try_divide,
    when,
)

from barcast.functions.indicators import ema, ema_term_columns
from barcast.functions.numeric import double
from barcast.operators.slicing import POSITION, CUMULATIVE_FRAME, Slices
from barcast.schemas import SeriesSpec

_DECADES_PER_BLOCK = 40
_DECADES_OF_PRECISION = 18


def decay_factor(span: int) -> float:
    """Return the factor by which the weight of a close price decays with each later bar."""
    if span < 2:
        raise ValueError(f"an exponential mean needs a span of at least 2, not {span}")
    return 1 - 2 / (span + 1)


def log_magnitude(bars: DataFrame, spans: Sequence[int]) -> Column:
    """Return log10 of a bar's absolute contribution to the sums, or null if it has none."""
    carry_cols = [name for name, _ in map(carried_terms, spans) if name in bars.columns]
    return log10(F.abs(coalesce(*carry_cols[-1:], "close_price")))


def horizon(span: int, log10_range: float) -> int:
    """Return the number of bars until a close is negligible, given the log10 range of closes."""
    return _count_significant_blocks(log10_range) * _block_length(span)


def carried_terms(span: int) -> tuple[str, str]:
    """Return the names of the optional input columns holding the EMA state as of a row.

    Where they are not null, they replace the row's own close price and its weight of 1.
    """
    return f"ema{span}_sum", f"ema{span}_weight"


def _count_significant_blocks(log10_range: float) -> int:
    return math.ceil((log10_range + _DECADES_OF_PRECISION) / _DECADES_PER_BLOCK)


def _block_length(span: int) -> int:
    return math.ceil(-_DECADES_PER_BLOCK / math.log10(decay_factor(span)))


def _block_lengths(spans: Iterable[int]) -> dict[int, int]:
    """Map each span to a block length.

    Similar spans share a length, and therefore a sort, as long as q**k stays above 1e-120.
    """
    lengths, length = {}, math.inf
    for span in sorted(spans, reverse=True):
        if length > 3 * _block_length(span):
            length = _block_length(span)
        lengths[span] = length
    return lengths


def with_ema_terms(slices: Slices, spans: Sequence[int]) -> Slices:
    """Add the running weighted sum of close prices and running total weight for each span.

    ``slices.sizes.spread`` must have been measured on ``log_magnitude``.
    """
    lengths = _block_lengths(spans)
    inputs = [f"{POSITION} div {n} AS _block{n}" for n in set(lengths.values())]
    # Equivalent to the original ordering, but lets later windows reuse the sort by block.
    block_order = (f"_block{min(lengths.values())}", *slices.series.order)
    by_block = replace(slices, series=SeriesSpec(slices.series.keys, block_order))
    block_sums, totals = [], []
    for span, length in lengths.items():
        step = f"{POSITION} % {length}"
        growth = f"_growth{span}"
        inputs.append(
            f"exp({double(-math.log(decay_factor(span)))} * ({step} - {length})) AS {growth}"
        )
        row_terms = ("coalesce(close_price, 0D)", "IF(close_price IS NULL, 0D, 1D)")
        for name, carry_col, term in zip(
            ema_term_columns(span), carried_terms(span), row_terms
        ):
            if carry_col in slices.rows.columns:
                term = f"coalesce({carry_col}, {term})"
            sum_col = f"{name}_local"
            window = slices.window(f"_block{length}")
            block_sums.append(
                f"sum({term} * {growth}) OVER ({window} {CUMULATIVE_FRAME}) AS {sum_col}"
            )
            block_total = f"IF({step} = {length - 1}, {sum_col}, NULL)"
            decayed = "0D"
            for lag in range(_count_significant_blocks(slices.sizes.spread), 0, -1):
                lagged = (
                    f"lag({block_total}, {lag}) IGNORE NULLS OVER ({by_block.window()})"
                )
                decayed = f"(coalesce({lagged}, 0D) + {decayed}) * {double(decay_factor(span) ** length)}"
            totals.append(f"({sum_col} + {decayed}) / {growth} AS {name}")
    df = (
        slices.rows.selectExpr("*", *inputs)
        .selectExpr("*", *block_sums)
        .selectExpr("*", *totals)
    )
    return replace(by_block, rows=df)


def with_emas(
    slices: Slices, df: DataFrame, spans: Sequence[int], forward_fill: bool
) -> DataFrame:
    """Add the EMA for each span by dividing its terms. ``df`` must exclude slice overlap rows.

    If ``forward_fill`` is set, a bar without a close price gets the latest EMA, however old.
    """
    has_close = col("close_price").isNotNull()
    emas = {
        ema(span).sql: when(has_close, try_divide(*ema_term_columns(span)))
        for span in spans
    }
    df = df.withColumns(emas)
    if not forward_fill:
        return df

    over_clause = f"OVER ({slices.window()} {CUMULATIVE_FRAME})"
    df = df.withColumns(
        {name: expr(f"last({name}, true) {over_clause}") for name in emas}
    )
    df = slices.with_carry(
        df,
        [max_by(name, POSITION).alias(name) for name in emas],
        lambda summary_df, preceding_window: summary_df.withColumns(
            {
                f"{name}_before": last(name, ignorenulls=True).over(preceding_window)
                for name in emas
            }
        ),
    )
    return df.withColumns({name: coalesce(name, f"{name}_before") for name in emas})
