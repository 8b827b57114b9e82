"""Exact Jaccard similarity join on word shingles, using grouped prefix filtering.

Shingles are ordered rarest first. Two similar sets must then share one of their first few shingles,
their *prefix*. Sets with the same prefix and size form a group; pairs of groups are filtered, and
the members of those that pass are verified (see ``barcast.llm.prefix_groups``). Before that,
identical sets are deduplicated, and sets whose prefix cannot overlap another set are pruned.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    floor,
    log2,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from barcast.llm.components import connected_components
from barcast.llm.frames import (
    join_lookup,
    limit_arrow_batch_size,
    pack_columns,
    row_key,
    text_or_empty,
    unpack_columns,
)
from barcast.llm.prefix_groups import link_sets
from barcast.llm.words import (
    iter_text_blocks,
    run_starts,
    shingle_hashes,
    tokenize_whitespace,
)
from barcast.session import get_shuffle_partitions
from barcast.sources.scratch import materialize

# The pruning pass counts a fraction of each set's shingles: the prefix fraction times this margin.
_PROBE_MARGIN = 1.5
# A shingle is hot if its row count exceeds the average partition size divided by this value.
_HOT_SHINGLES_PER_PARTITION = 16


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the Jaccard similarity join.

    Documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``min_percent`` percent. ``tile_sets`` is the approximate maximum number of sets
    that a task compares at once, and does not affect results.
    """

    shingle_words: int = 5
    min_percent: int = 80
    tile_sets: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.min_percent, self.tile_sets) < 1
            or self.min_percent > 100
        ):
            raise ValueError("settings must be positive, and min_percent at most 100")


def jaccard_classes(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, near-duplicate ``component_id`` and ``n_links``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's set is its distinct shingles,
    compared by hash; a text with fewer words than a shingle is one shingle. ``n_links`` counts the
    other rows that a row links to, and ``component_id`` is the smallest id in its connected
    component, including its own. No link is missed, regardless of group size.

    A null or blank text has an empty set and no links. Duplicate rows, and rows with a null or
    duplicate id, are treated as ordinary documents; a component with only null ids has a null id.
    Other columns are ignored.
    """
    return _assign_components(docs, settings, id_col, text_col).select(
        col("key.id").alias(id_col),
        col("size").alias("n_shingles"),
        col("leader.id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_classes`` component.

    Null ids sort last. Rows with the same id and text are deduplicated, even if the text is blank.
    All columns are preserved.
    """
    key_counts = (
        _assign_components(docs, settings, id_col, text_col)
        .groupBy("key", (col("key") == col("leader")).alias("leads"))
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter("NOT leads OR count > 1").drop("count")
    )
    rows = pack_columns(docs, key=row_key(id_col, text_col))
    rows = join_lookup(rows, duplicate_keys, ["key"], "key")
    deduped = unpack_columns(rows.filter("leads IS NULL"))
    if not duplicate_keys.filter("leads").isEmpty():
        deduped = deduped.union(
            unpack_columns(rows.filter("leads").dropDuplicates(["key"]))
        )
    return deduped


def _assign_components(
    docs: DataFrame, settings: JoinSettings, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``key``, ``size``, ``n_links`` and the key of its component's ``leader``."""
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        row_key(id_col, text_col).alias("key"), text_or_empty(text_col).alias("text")
    )
    doc_digests = materialize(
        texts.select("key", _shingle_set(settings, 0)).select(
            "key", "set.size", "set.digest"
        )
    )
    min_key = F.min(struct(col("key.id").isNull().alias("unnamed"), "key"))
    sets = materialize(
        doc_digests.filter("size > 0")
        .groupBy("digest", "size")
        .agg(count("*").alias("copies"), min_key.alias("first"))
        .withColumn("set_id", monotonically_increasing_id())
    )

    ordered_sets = _order_shingles(
        texts, _find_candidate_sets(texts, sets, settings), settings
    )
    links = link_sets(ordered_sets, settings.min_percent, settings.tile_sets)
    roots = connected_components(links.select("set_id", "joined_to")).toDF(
        "set_id", "root"
    )
    linked = materialize(
        sets.join(
            links.groupBy("set_id").agg(F.sum("n_links").alias("n_links")),
            "set_id",
            "left",
        )
        .join(roots, "set_id", "left")
        .select(
            "digest",
            "first",
            coalesce("root", "set_id").alias("root"),
            (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    leaders = linked.groupBy("root").agg(F.min("first")["key"].alias("leader"))
    components = join_lookup(linked, leaders, ["root"], "digest").select(
        "digest", "leader", "n_links"
    )
    return join_lookup(doc_digests, components, ["digest"], "key").select(
        "key",
        "size",
        coalesce("leader", "key").alias("leader"),
        zeroifnull("n_links").alias("n_links"),
    )


def _shingle_set(settings: JoinSettings, fraction: float) -> Column:
    """Build the ``set`` column: the size and digest of a text's shingle set, and those of its
    hashes that fall in the lowest ``fraction`` of the hash range."""
    width = settings.shingle_words
    max_hash = int(min(fraction, 1) * 2**63) - 1

    def get_distinct_shingles(words: np.ndarray) -> np.ndarray:
        hashes = shingle_hashes(words, min(width, max(len(words), 1)))
        hashes = np.sort((hashes >> np.uint64(1)).view(np.int64))
        return hashes[run_starts(hashes)]

    def shingle_block(texts: pa.Array) -> pa.Array:
        words = tokenize_whitespace(texts, lower_ascii=True)
        sets = [get_distinct_shingles(text) for text in words.by_text(words.hashes())]
        sampled = [hashes[: hashes.searchsorted(max_hash, "right")] for hashes in sets]
        fields = {
            "size": pa.array([len(hashes) for hashes in sets], pa.int64()),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(hashes) for hashes in sets], pa.binary()
            ),
            "shingles": pa.array(sampled, pa.list_(pa.int64())),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    @arrow_udf("size bigint, digest binary, shingles array<bigint>")
    def shingle_set(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [shingle_block(block) for block in iter_text_blocks(texts)]
        )

    return shingle_set("text").alias("set")


def _find_candidate_sets(
    texts: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Find the sets that may have a link, without shuffling most of the shingles.

    A set has no links if the shingles unique to it fill its prefix. Exact counts over one hash
    range prove that for most sets; the remaining candidates are later counted in full.
    """
    fraction = _PROBE_MARGIN * (100 - settings.min_percent) / 100
    unique_counts = (
        texts.select(_shingle_set(settings, fraction))
        .select(xxhash64("set.digest").alias("owner"), "set.shingles")
        .select("owner", explode_outer("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter("owner = last_owner")
        .groupBy("owner")
        .agg(count("shingle").alias("n_own"))
    )
    max_overlap = col("size") - zeroifnull("n_own")
    return (
        sets.withColumn("owner", xxhash64("digest"))
        .join(unique_counts, "owner", "left")
        .filter(100 * max_overlap >= settings.min_percent * col("size"))
        .select("first.key", "set_id", "copies")
    )


def _order_shingles(
    texts: DataFrame, candidates: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return (set_id, copies, size, ranked), with each set's shared shingles ordered rarest first.

    ``ranked`` holds sorted (level, shingle) entries, where level is the floored log2 of the number
    of sets containing the shingle. Shingles unique to a set would sort first and cannot match, so
    they only count towards its size.
    """
    sets = materialize(
        join_lookup(texts, candidates, ["key"], "key", "inner")
        .dropDuplicates(["set_id"])
        .select("set_id", "copies", _shingle_set(settings, 1))
        .select("set_id", "copies", "set.size", "set.shingles")
    )
    postings = sets.select("set_id", explode("shingles").alias("shingle"))
    counts = materialize(postings.groupBy("shingle").count().filter("count > 1"))

    # To avoid skew, broadcast the hot shingles (at most a fixed number per partition) and salt
    # their join keys.
    max_hot = _HOT_SHINGLES_PER_PARTITION * get_shuffle_partitions(sets.sparkSession)
    is_hot = col("count") > (sets.agg(F.sum("size")).collect()[0][0] or 0) / max_hot
    hot_shingles = counts.filter(is_hot).withColumnRenamed("count", "hot_count")
    salted = when(col("hot_count").isNull(), col("shingle")).otherwise(
        -1 - col("set_id")
    )
    level = floor(log2(coalesce("hot_count", "count"))).cast("int")
    entry = struct(level.alias("level"), "shingle")
    ranked = (
        postings.join(broadcast(hot_shingles), "shingle", "left")
        .join(counts.toDF("salted", "count"), salted == col("salted"), "left")
        .filter(level.isNotNull())
        .groupBy("set_id")
        .agg(sort_array(collect_list(entry)).alias("ranked"))
    )
    return sets.drop("shingles").join(ranked, "set_id")
