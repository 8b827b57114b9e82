"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from barcast.operators.skew import fits_in_bytes, salted_join
from barcast.sources.scratch import materialize

BROADCAST_SETTING = "spark.barcast.llm.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 16 << 20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 2 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size, as the JVM and Python worker each hold several copies of a batch.

    This does not affect results or override a value set by the user.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def text_or_empty(text_col: str) -> Column:
    """Return the text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(text_col), lit("")))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a document join key that also works for null or duplicate ids."""
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash"))


def pack_columns(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``temp_cols``."""
    aliased_cols = (column.alias(name) for name, column in temp_cols.items())
    return rows.select(struct("*").alias("row"), *aliased_cols)


def unpack_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the input columns and append ``results``, replacing columns of the same name."""
    input_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in input_cols),
        *(column.alias(name) for name, column in results.items()),
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame fits within the broadcast size limit."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    return fits_in_bytes(df, limit)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Join a lookup table of any size that has one row per key.

    The lookup table is broadcast if it fits. Otherwise both sides are shuffled, and hot keys are
    salted by the ``salt_by`` column to spread them across tasks. The result is the same either way.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, salt_by, how)
