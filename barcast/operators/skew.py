"""Data skew detection and skew-tolerant joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    expr,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from barcast.session import get_shuffle_partitions
from barcast.sources.scratch import materialize

MIN_SLICE_ROWS_SETTING = "spark.barcast.minRowsPerSlice"
DEFAULT_MIN_SLICE_ROWS = 5_000
TASK_ROWS_SETTING = "spark.barcast.rowsPerTask"
DEFAULT_TASK_ROWS = 1_000_000
_SLICES_PER_PARTITION = 4
_MAX_SLICES = 20_000
# Splitting costs two passes over the keys. That is not worthwhile for a group that is smaller than
# both this many minimum-size slices and this fraction of its table.
_SMALL_GROUP_SLICES = 10
_SMALL_GROUP_FRACTION = 0.2
_BROADCAST_BYTES = 64 << 20


@dataclass(frozen=True)
class GroupSizes:
    """Group size statistics used to detect and handle skew.

    ``total`` is the table's row count, ``share`` is the maximum number of rows a group should send
    to one task, and ``is_skewed`` indicates whether any group is large enough to need splitting.
    For any input, ``total / share`` is at most four per task and 20,000 overall.
    ``spread`` is the largest range (max - min) of the measured column within any group.
    """

    total: int
    share: int
    is_skewed: bool
    spread: float


def choose_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the shuffle partition count, increased if partitions would be too large to sort."""
    max_task_rows = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(get_shuffle_partitions(spark), math.ceil(n_rows / max_task_rows))


def repartition_if_needed(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys`` ahead of a window or join if ``n_rows`` needs more partitions."""
    n_partitions = choose_partition_count(df.sparkSession, n_rows)
    needs_repartition = keys and n_partitions > get_shuffle_partitions(df.sparkSession)
    return df.repartition(n_partitions, *keys) if needs_repartition else df


def measure_groups(
    df: DataFrame, keys: Sequence[str], spread_col: Column | None = None
) -> GroupSizes:
    """Compute group statistics in one pre-aggregated pass over ``keys`` and ``spread_col``."""
    value = lit(0) if spread_col is None else spread_col
    groups_df = df.groupBy(*keys).agg(
        count("*").alias("count"), (F.max(value) - F.min(value)).alias("spread")
    )
    summary_df = groups_df.agg(F.sum("count"), F.max("count"), F.max("spread"))
    total, max_count, spread = summary_df.fillna(0).collect()[0]
    min_rows = int(
        df.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    n_slices = min(
        _SLICES_PER_PARTITION * choose_partition_count(df.sparkSession, total),
        _MAX_SLICES,
    )
    slice_rows = max(min_rows, total // n_slices + 1)
    cutoff = min(_SMALL_GROUP_SLICES * min_rows, _SMALL_GROUP_FRACTION * total)
    return GroupSizes(
        total, slice_rows, is_skewed=max_count > max(slice_rows, cutoff), spread=spread
    )


def fits_in_bytes(df: DataFrame, max_bytes: int) -> bool:
    """Check whether a materialized table fits in ``max_bytes``, both on disk and as JSON.

    The file size is available without running a job, so large tables are never scanned.
    """
    if df._jdf.queryExecution().analyzed().stats().sizeInBytes() > max_bytes:
        return False
    json_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).collect()[0][0]
    return (json_bytes or 0) <= max_bytes


def join_per_key(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join to a lookup table of any size that has one row per join key.

    The lookup table is measured and, if small enough, broadcast to avoid shuffling ``df``.
    """
    lookup_df = materialize(lookup_df)
    if fits_in_bytes(lookup_df, _BROADCAST_BYTES):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, row_id, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join, salting hot keys (including null) with a hash of ``row_id``."""
    sizes = measure_groups(df, keys)

    def shuffle_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return repartition_if_needed(left, on, sizes.total).join(
            repartition_if_needed(right, on, sizes.total), on, how
        )

    if not sizes.is_skewed:
        return shuffle_join(df, lookup_df, list(keys))

    key_hash = xxhash64(*keys).alias("_key_hash")
    # Fewer than total / share keys can be hot, which bounds the broadcast size.
    hot_keys_df = (
        df.groupBy(key_hash)
        .agg(ceil(count("*") / sizes.share).alias("_salts"))
        .filter("_salts > 1")
    )

    def add_salt(side: DataFrame, salt: str) -> DataFrame:
        joined_df = side.select("*", key_hash).join(
            broadcast(hot_keys_df), "_key_hash", "left"
        )
        return joined_df.fillna({"_salts": 1}).select(
            *side.columns, expr(salt).alias("_salt")
        )

    salted_df = add_salt(df, f"pmod(xxhash64({row_id}), _salts)")
    replicated_df = add_salt(lookup_df, "explode(sequence(0, _salts - 1))")
    return shuffle_join(salted_df, replicated_df, [*keys, "_salt"]).drop("_salt")
