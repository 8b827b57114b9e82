"""Exact window functions over series that are too long for one task.

A plain ``PARTITION BY symbol`` sends a symbol's entire history to one task. This module splits
series that exceed the per-task row limit into equal-length slices. Each slice also receives the
overlapping rows from neighbouring slices that its window frames need:

1. a small sample of sort keys (``marks``) divides each long series into range buckets (cells);
2. the row counts of the cells give each cell's exact start position;
3. each cell is replicated to every slice that needs any of its rows.

The sample only affects load balance, never results. Steps 1 and 2 read only the sort keys and are
skipped when there is no skew. In both cases, the full rows are shuffled once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from barcast.functions.numeric import optimizer_barrier
from barcast.operators.skew import GroupSizes, repartition_if_needed, measure_groups
from barcast.schemas import SeriesSpec

POSITION = "_position"
LENGTH = "_length"
_SLICE = "_slice"
_ROUTE = (_SLICE, "_first", "_total")
_CELLS_PER_SLICE = 32

# Window frames.
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class Slices:
    """Series partitioned into slices for window functions.

    ``rows`` has the input columns, each row's zero-based ``POSITION`` in its series, and the series
    ``LENGTH``. It includes overlap rows from neighbouring slices: compute the windows, then call
    ``own`` to drop them.
    """

    rows: DataFrame
    series: SeriesSpec
    sizes: GroupSizes

    @property
    def is_split(self) -> bool:
        return self.sizes.is_skewed

    @property
    def partition(self) -> tuple[str, ...]:
        return (*self.series.keys, _SLICE) if self.is_split else self.series.keys

    def window(self, *extra_keys: str) -> str:
        """Return the SQL window spec for a slice, with optional extra partition columns."""
        partition = ", ".join((*self.partition, *extra_keys))
        order = ", ".join(self.series.order)
        return (
            f"PARTITION BY {partition} ORDER BY {order}"
            if partition
            else f"ORDER BY {order}"
        )

    def own(self, rows: DataFrame) -> DataFrame:
        """Drop the overlap rows so that each input row appears exactly once."""
        return rows.filter(
            f"{_SLICE} IS NULL OR {_SLICE} = {POSITION} div {self.sizes.share}"
        )

    def with_carry(
        self,
        rows: DataFrame,
        agg_exprs: Sequence[Column],
        carry_fn: Callable[[DataFrame, WindowSpec], DataFrame],
    ) -> DataFrame:
        """Propagate running values across slice boundaries.

        Each slice of ``rows`` is aggregated with ``agg_exprs``. ``carry_fn`` receives these
        aggregates and a window over the preceding slices of the series. The columns it adds are
        joined back to ``rows``, and are null where there is no preceding slice.
        """
        sliced_df = rows.filter(col(_SLICE).isNotNull())
        summary_df = sliced_df.groupBy(*self.series.keys, _SLICE).agg(*agg_exprs)
        slice_window = Window.partitionBy(*self.series.keys).orderBy(_SLICE)
        carry_df = carry_fn(
            summary_df, slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        new_fields = carry_df.schema.fields[len(summary_df.columns) :]
        if not self.is_split:
            return rows.withColumns(
                {f.name: lit(None).cast(f.dataType) for f in new_fields}
            )
        # Safe to broadcast: one row per slice of a long series, so a few per shuffle partition.
        carry_df = broadcast(
            carry_df.select(*self.partition, *(f.name for f in new_fields))
        )
        return rows.join(carry_df, list(self.partition), "left")


def slice_series(
    rows: DataFrame,
    series: SeriesSpec,
    before: int = 0,
    after: int = 0,
    sizes: GroupSizes | None = None,
) -> Slices:
    """Slice series for windows of up to ``before`` preceding and ``after`` following rows.

    The sort keys of ``rows`` are scanned more than once, so materialize expensive input first. Pass
    ``sizes`` to reuse existing group statistics.
    """
    sizes = sizes or measure_groups(rows, series.keys)
    if sizes.is_skewed:
        routed_df = _route_to_slices(rows, series, sizes, before, after)
    else:
        routed_df = rows.selectExpr(
            "*", *(f"bigint(NULL) AS {name}" for name in _ROUTE)
        )
    slices = Slices(routed_df, series, sizes)
    window = slices.window()
    numbered_df = repartition_if_needed(
        routed_df, slices.partition, sizes.total
    ).selectExpr(
        "*",
        f"coalesce(_first, 0) + row_number() OVER ({window}) - 1 AS {POSITION}",
        f"coalesce(_total, count(*) OVER ({window} {_UNBOUNDED_FRAME})) AS {LENGTH}",
    )
    return Slices(numbered_df, series, sizes)


def with_position(rows: DataFrame, series: SeriesSpec, name: str) -> DataFrame:
    """Add a consecutive, zero-based row number within each series."""
    slices = slice_series(rows, series)
    return slices.own(slices.rows).select(*rows.columns, col(POSITION).alias(name))


def get_keys_at_positions(
    rows: DataFrame, order: Sequence[str], positions_fn: Callable[[int], Sequence[int]]
) -> list[Column]:
    """Return the sort keys at the given positions (exact order statistics) as struct literals.

    ``positions_fn`` maps the row count to the requested positions. Only the cells containing them
    are shuffled and sorted. A position past the last row yields a struct of nulls.
    """
    sizes = measure_groups(rows, ())
    positions = list(positions_fn(sizes.total))
    cells_df = _filter_cells_at_positions(
        rows.select(*order), SeriesSpec((), tuple(order)), sizes, positions
    )
    offset_in_cell = row_number().over(Window.partitionBy("_start").orderBy(*order)) - 1
    numbered_df = cells_df.withColumn(POSITION, col("_start") + offset_in_cell)
    # Collect keys as strings to avoid Python's time zone conversion of timestamps.
    matched_df = numbered_df.filter(col(POSITION).isin(positions))
    matched_df = matched_df.select(
        POSITION, *(col(name).cast("string") for name in order)
    )
    keys = {row[POSITION]: row.asDict() for row in matched_df.collect()}

    def to_literal(key: dict) -> Column:
        return struct(
            *(lit(key.get(n)).cast(rows.schema[n].dataType).alias(n) for n in order)
        )

    return [to_literal(keys.get(position, {})) for position in positions]


def _filter_cells_at_positions(
    rows: DataFrame, series: SeriesSpec, sizes: GroupSizes, positions: Sequence[int]
) -> DataFrame:
    """Filter a single series to the cells containing ``positions``, adding their ``_start``."""
    if not sizes.is_skewed:
        return rows.selectExpr("*", "0L AS _start")
    marks = _sample_marks(rows, series, sizes)
    # Safe to collect: there is one cell per sampled boundary, and the sample size is bounded.
    histogram = (
        _with_cell(rows, series, marks)
        .groupBy("_cell")
        .count()
        .toArrow()
        .sort_by("_cell")
    )
    cells, counts = (column.to_numpy() for column in histogram.columns)
    starts = np.cumsum(counts) - counts
    cell_idx = np.unique(starts.searchsorted(positions, "right") - 1)
    # Only the lower and upper boundaries of the target cells are needed to identify their rows.
    bounds = marks["_marks"].combine_chunks().flatten()
    target_cells = cells[cell_idx]
    edges = np.intersect1d(
        np.concatenate([target_cells - 1, target_cells]), np.arange(len(bounds))
    )
    edge_marks = pa.table(
        {"_marks": pa.ListArray.from_arrays([0, len(edges)], bounds.take(edges))}
    )
    bucketed_df = _with_cell(rows, series, edge_marks)
    map_entries = ", ".join(
        f"{edges.searchsorted(cells[i])}, {starts[i]}L" for i in cell_idx
    )
    start_sql = (
        f"try_element_at(CAST(map({map_entries}) AS map<int, bigint>), _cell) AS _start"
    )
    return bucketed_df.selectExpr(*series.order, start_sql).filter("_start IS NOT NULL")


def _route_to_slices(
    rows: DataFrame, series: SeriesSpec, sizes: GroupSizes, before: int, after: int
) -> DataFrame:
    """Replicate each row to every slice that needs it.

    Adds the slice number, the position of the first row the slice receives, and the series length.
    All three are null for a series that is not split.
    """
    bucketed_df = _with_cell(rows, series, _sample_marks(rows, series, sizes))
    counts_df = (
        bucketed_df.filter("_long_no IS NOT NULL").groupBy("_long_no", "_cell").count()
    )
    cumulative_window = Window.partitionBy("_long_no").orderBy("_cell")
    cells_df = counts_df.withColumn(
        "_start", F.sum("count").over(cumulative_window) - col("count")
    )
    target_slices = sequence(
        expr(f"greatest(_start - {after}, 0) div {sizes.share}"),
        expr(f"(_start + count - 1 + {before}) div {sizes.share}"),
    )
    routes_df = (
        cells_df.withColumn(
            "_total", F.sum("count").over(Window.partitionBy("_long_no"))
        )
        .withColumn(_SLICE, explode(target_slices))
        .withColumn(
            "_first", F.min("_start").over(Window.partitionBy("_long_no", _SLICE))
        )
        .select("_long_no", "_cell", *_ROUTE)
    )
    # Collect the routes so they are not recomputed each time the slices are read. There are only a
    # few per sampled boundary, and the sample size is bounded.
    routes_df = rows.sparkSession.createDataFrame(routes_df.toArrow(), routes_df.schema)
    return bucketed_df.join(broadcast(routes_df), ["_long_no", "_cell"], "left")


def _sample_marks(rows: DataFrame, series: SeriesSpec, sizes: GroupSizes) -> pa.Table:
    """Return the keys of each long series, with a sorted sample of its sort keys as ``_marks``."""
    stride = max(1, sizes.share // _CELLS_PER_SLICE)
    # The limit is twice the expected sample size, which bounds the result in terms of the slice
    # count. A boundary dropped by the limit only makes one cell larger.
    return (
        rows.filter(pmod(xxhash64(*series.columns), lit(stride)) == 0)
        .limit(2 * (sizes.total // stride + _CELLS_PER_SLICE))
        .groupBy(*series.keys)
        .agg(sort_array(collect_list(struct(*series.order))).alias("_marks"))
        .filter(size("_marks") * stride > sizes.share // 2)
        .toArrow()
    )


def _with_cell(rows: DataFrame, series: SeriesSpec, marks: pa.Table) -> DataFrame:
    """Add each row's long-series index and cell (the count of boundaries <= its sort key)."""
    spark, n_long = rows.sparkSession, marks.num_rows
    if series.keys:
        key_table = marks.drop("_marks").append_column(
            "_long_no", pa.array(range(n_long), "int32")
        )
        schema = rows.select(*series.keys, lit(0).alias("_long_no")).schema
        long_series_df = broadcast(spark.createDataFrame(key_table, schema))
        rows = rows.join(long_series_df, list(series.keys), "left")
    else:
        rows = rows.withColumn("_long_no", lit(0))
    df = rows.withColumns({"_sort_key": struct(*series.order), "_cell": lit(0)})

    # A scalar subquery sends the boundaries to each task once, without copying them into every row.
    bounds = marks["_marks"].combine_chunks()
    bounds_df = spark.createDataFrame(
        pa.table({"marks": pa.ListArray.from_arrays([0, n_long], bounds)}),
        StructType().add(
            "marks", ArrayType(ArrayType(df.schema["_sort_key"].dataType))
        ),
    )
    series_bounds = get(bounds_df.scalar(), col("_long_no"))
    cell = col("_cell")
    # Binary search, with one projection per step.
    for bit in reversed(range(max(map(len, bounds), default=0).bit_length())):
        in_upper_half = get(series_bounds, cell + ((1 << bit) - 1)) <= col("_sort_key")
        df = df.withColumn(
            "_cell", when(in_upper_half, cell + (1 << bit)).otherwise(cell)
        )
    return df.withColumn("_cell", expr(optimizer_barrier("_cell"))).drop("_sort_key")
