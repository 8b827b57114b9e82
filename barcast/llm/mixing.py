"""Mix data sources to target weights using Poisson resampling."""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    least,
    length,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from barcast.llm.frames import join_lookup, pack_columns, text_or_empty, unpack_columns
from barcast.sources.scratch import materialize

# Maximum copies of a document per batch, so heavy upsampling can be spread across tasks.
_COPIES_PER_BATCH = 32
_TAIL_DEVIATIONS = 10


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Upsample or downsample documents so each source has its target share of characters.

    Shares are proportional to ``weights``, where omitted sources have weight 0, or by default to
    ``size ** (1 / temperature)``. The expected output size is ``epochs`` times the input character
    count, which determines each source's ``repetition_rate``. A document's ``n_copies`` is drawn
    from a Poisson distribution with that mean by evaluating the inverse CDF at a hash of the seed,
    id and text. Each copy is a row with a zero-based ``copy_no``, and the output is sorted by
    ``shuffle_key``. The result is deterministic regardless of partitioning or task retries.

    Null is treated as a separate source. Null or empty text has size 0 and is sampled at its
    source's rate. A source with no characters produces no rows, and its weight is redistributed.
    Duplicate rows are counted separately and get the same number of copies. Ids may be null.
    """
    if temperature <= 0 or not all(
        0 <= x < math.inf for x in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "temperature must be positive; epochs and weights finite and not negative"
        )
    packed = pack_columns(
        docs,
        source=struct(col(source_col).cast("string").alias("name")),
        size=length(text_or_empty(text_col)),
        draw=xxhash64(lit(seed), id_col, text_col),
    )
    rates = _repetition_rates(packed, weights, temperature, epochs)
    uniform = (shiftrightunsigned("draw", 12) + 0.5) / 2.0**52
    quantile_udf = arrow_udf(_poisson_quantiles, "bigint")
    sampled = unpack_columns(
        join_lookup(packed, rates, ["source"], "draw", "inner"),
        repetition_rate=col("repetition_rate"),
        n_copies=quantile_udf(uniform, "repetition_rate"),
        shuffle_key=col("draw"),
    )

    is_high_rate = col("repetition_rate") > _COPIES_PER_BATCH
    batches = _explode_copy_batches(sampled.filter(~is_high_rate))
    if not rates.filter(is_high_rate).isEmpty():
        batches = batches.union(
            _explode_copy_batches(sampled.filter(is_high_rate)).repartition(
                "shuffle_key", "copy_no"
            )
        )
    last_copy = least(col("copy_no") + _COPIES_PER_BATCH, col("n_copies")) - 1
    return (
        batches.withColumn("copy_no", explode(sequence("copy_no", last_copy)))
        .withColumn("shuffle_key", xxhash64("shuffle_key", "copy_no"))
        .orderBy("shuffle_key")
    )


def _repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    """Return (source, repetition_rate) for each source with nonzero size and weight."""
    sizes = docs.groupBy("source").agg(F.sum("size").alias("size")).filter("size > 0")
    if weights is None:
        targets = sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        source_weights = docs.sparkSession.createDataFrame(
            [((name,), float(weight)) for name, weight in weights.items()],
            "source struct<name: string>, weight double",
        )
        targets = sizes.join(source_weights, "source", "left")
    targets = materialize(targets)
    size_per_weight = (
        targets.agg(try_divide(F.sum("size"), F.sum("weight"))).collect()[0][0] or 0
    )
    rate = epochs * size_per_weight * col("weight") / col("size")
    return targets.select("source", rate.alias("repetition_rate")).filter(
        "repetition_rate > 0"
    )


def _explode_copy_batches(sampled: DataFrame) -> DataFrame:
    """Explode each document into one row per batch of copies, with its starting ``copy_no``."""
    batch_starts = sequence(
        lit(0).cast("long"), col("n_copies") - 1, lit(_COPIES_PER_BATCH)
    )
    return sampled.withColumn(
        "copy_no", explode(when(col("n_copies") > 0, batch_starts))
    )


def poisson_quantile(probabilities: np.ndarray, mean: float) -> np.ndarray:
    """Return the smallest count at which the Poisson CDF reaches each probability.

    The PMF is computed in log space over a window around the mean, so large means remain stable.
    """
    half_width = _TAIL_DEVIATIONS * (math.sqrt(mean) + 2)
    counts = np.arange(
        max(0, math.floor(mean - half_width)), math.ceil(mean + half_width)
    )
    log_masses = np.append(0, np.cumsum(math.log(mean) - np.log(counts[1:])))
    cumulative = np.cumsum(np.exp(log_masses - log_masses.max()))
    return counts[np.searchsorted(cumulative / cumulative[-1], probabilities)]


def _poisson_quantiles(probabilities: pa.Array, means: pa.Array) -> pa.Array:
    probabilities = probabilities.to_numpy()
    means = means.to_numpy()
    counts = np.zeros(len(means), np.int64)
    for mean in np.unique(means):
        mask = means == mean
        counts[mask] = poisson_quantile(probabilities[mask], mean)
    return pa.array(counts)
