"""Hold-out splits, walk-forward folds and exact-size samples.

A split is a pair of predicates that compare rows against exact boundary keys. Applying one is a
simple filter, which avoids shuffling wide rows to assign row numbers.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, posexplode, struct, when, xxhash64

from barcast.operators.slicing import get_keys_at_positions, with_position
from barcast.schemas import SEED, SeriesSpec

TRAIN_SHARE = Fraction(4, 5)
FOLDS = 5

SplitStartsFn = Callable[[int], list[int]]


@dataclass(frozen=True)
class Split:
    """Predicates that select the train and test rows. A row may match neither."""

    train: Column
    test: Column

    def role(self, otherwise: str | None = None) -> Column:
        return (
            when(self.train, "train").when(self.test, "test").otherwise(lit(otherwise))
        )


def holdout_start(n_rows: int, train_share: Fraction = TRAIN_SHARE) -> list[int]:
    """Return the start position of the hold-out test set as a single-element list."""
    return [int(n_rows * train_share)]


def fold_starts(n_rows: int, folds: int = FOLDS) -> list[int]:
    """Return the start positions of equal-size test sets, or ``[]`` if they would be empty."""
    test_size = n_rows // (folds + 1)
    return (
        list(range(n_rows - folds * test_size, n_rows, test_size)) if test_size else []
    )


def expanding_splits(
    sort_key: Column, starts: Sequence[Column | int], settled: Column | None = None
) -> list[Split]:
    """Build expanding-window splits, each testing from its start up to the next start.

    A split trains on the rows whose label was known before its start. ``settled`` is the point at
    which a row's label became known, and defaults to ``sort_key``.
    """
    settled = sort_key if settled is None else settled
    before_end = [*(sort_key < start for start in starts[1:]), lit(True)]
    return [
        Split(settled < s, (sort_key >= s) & cond)
        for s, cond in zip(starts, before_end)
    ]


def splits_by_position(
    df: DataFrame, order: Sequence[str], starts_fn: SplitStartsFn
) -> list[Split]:
    """Split rows sorted by ``order`` at the positions ``starts_fn`` returns for the row count."""
    keys = get_keys_at_positions(df, order, starts_fn)
    before = [*(_sorts_before(order, key) for key in keys), lit(True)]
    return [
        Split(before[i], _sorts_from(order, key) & before[i + 1])
        for i, key in enumerate(keys)
    ]


def _sorts_before(order: Sequence[str], key: Column) -> Column:
    """Return a predicate for rows that sort before ``key``, with nulls first.

    Comparing the first column separately resolves most rows and lets the scan skip pages.
    """
    first_col, bound = col(order[0]), key[order[0]]
    is_before = when(first_col < bound, True).otherwise(struct(*order) < key)
    return (first_col.isNull() | (first_col <= bound)) & is_before


def _sorts_from(order: Sequence[str], key: Column) -> Column:
    first_col, bound = col(order[0]), key[order[0]]
    is_at_or_after = when(first_col > bound, True).otherwise(struct(*order) >= key)
    return (bound.isNull() | (first_col >= bound)) & is_at_or_after


def start_times(
    df: DataFrame, starts_fn: SplitStartsFn, row_id: str = "bar_id"
) -> list[Column]:
    """Return the bar times at the positions given by ``starts_fn``, with rows sorted by time."""
    return [
        key["bar_time"]
        for key in get_keys_at_positions(df, ("bar_time", row_id), starts_fn)
    ]


def splits_by_time(times: Sequence[Column]) -> list[Split]:
    """Build chronological splits, purging train rows whose next bar is in the test period."""
    return expanding_splits(col("bar_time"), times, settled=col("next_time"))


def assign_folds(df: DataFrame, folds: Sequence[Split]) -> DataFrame:
    """Replicate each row for every fold that uses it, adding ``fold`` and ``role`` columns."""
    roles = array(*(fold.role() for fold in folds)).cast("array<string>")
    return df.select("*", posexplode(roles).alias("fold", "role")).filter(
        "role IS NOT NULL"
    )


def sample_rows(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` rows, or all if there are fewer, adding a one-based ``draw_no``.

    Rows are selected in order of a seeded hash of ``keys``, so the result does not depend on input
    order or partitioning, and any prefix of the sample is itself a uniform sample.
    """
    hashed_df = df.withColumn("_lot", xxhash64(lit(seed), *keys) / 2.0**64 + 0.5)
    n_rows = df.count()
    # Only the lowest hashes can be selected. Double the cutoff until it covers enough rows.
    cutoff = 1.5 * (size + 1) / max(n_rows, 1)
    while cutoff < 1 and hashed_df.filter(col("_lot") <= cutoff).count() < size:
        cutoff *= 2
    ranked_df = with_position(
        hashed_df.filter(col("_lot") <= cutoff),
        SeriesSpec((), ("_lot", *keys)),
        "_draw",
    )
    draw_no = (col("_draw") + 1).alias("draw_no")
    return ranked_df.filter(col("_draw") < size).select(*df.columns, draw_no)
