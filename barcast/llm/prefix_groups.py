"""Grouped prefix-filter similarity join: group sets, filter group pairs, then verify members.

Millions of near-duplicates produce too many pairs to enumerate, so set pairs are never
materialized as rows. Groups that share a leading prefix shingle are assigned to one *cell*. Spark
finds cells with overlapping prefixes, and tasks join them in bounded-size *tiles*, emitting only
link counts and a spanning forest. Two oversized cells skip pairwise verification when an overlap
bound proves that all their members match.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    expr,
    first,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from barcast.llm.frames import join_lookup
from barcast.llm.words import expand_counts, run_starts
from barcast.sources.scratch import materialize

_TILE_SHINGLES_PER_SET = 512
_SHINGLES_PER_PRODUCT = 4096
_LINK_COLUMNS = ["set_id", "n_links", "joined_to"]


def link_sets(sets: DataFrame, min_percent: int, tile_sets: int) -> DataFrame:
    """Self-join ``sets`` (set_id, copies, size, ranked) on Jaccard similarity.

    Returns (set_id, n_links, joined_to). A set's ``n_links`` values sum to the total copies of the
    sets it matches. The edges (set_id, joined_to) have the same connected components as the full
    similarity graph.
    """
    members, cells = _assign_cells(
        _with_prefixes(sets, min_percent), min_percent, tile_sets
    )
    pairs = _find_candidate_cell_pairs(members, min_percent)
    for side, other in ("ab", "ba"):
        cell_stats = cells.select(
            col("cell").alias(f"cell_{side}"), struct("*").alias(side)
        )
        pairs = join_lookup(pairs, cell_stats, [f"cell_{side}"], f"cell_{other}")
    core_overlap = size(array_intersect("a.core", "b.core")).cast("long")
    all_match = (100 + min_percent) * core_overlap >= col("a.burden") + col("b.burden")
    sides = (col(side).dropFields("core").alias(side) for side in "ab")
    pairs = materialize(
        pairs.select(*sides, all_match.eqNullSafe(True).alias("all_link"))
    )

    links = _verify_candidates(
        members, cells, pairs.filter("NOT all_link"), min_percent
    )
    if not pairs.filter("all_link").isEmpty():
        links = links.union(_link_wholesale(members, pairs.filter("all_link")))
    return materialize(links)


def _with_prefixes(sets: DataFrame, min_percent: int) -> DataFrame:
    """Add each set's prefix length, ``group`` hash and ``family`` (a prefix shingle for blocking)."""
    min_overlap = expr(f"({min_percent} * size + 99) div 100")
    n_prefix = (size("ranked") - min_overlap + 1).cast("int")
    prefix = F.slice("ranked", 1, col("n_prefix"))
    # Near-duplicates differ in their rarest shingles, but share the first shingle at the prefix's
    # highest frequency level.
    max_level = element_at("ranked", col("n_prefix")).level
    return materialize(
        sets.withColumn("n_prefix", n_prefix)
        .filter("n_prefix > 0")
        .select(
            "set_id",
            "copies",
            "size",
            "n_prefix",
            col("ranked.shingle").alias("shingles"),
            xxhash64("size", prefix.shingle).alias("group"),
            F.filter(prefix, lambda entry: entry.level == max_level)[0].shingle.alias(
                "family"
            ),
        )
    )


def _assign_cells(
    sets: DataFrame, min_percent: int, tile_sets: int
) -> tuple[DataFrame, DataFrame]:
    """Return the sets with their assigned ``cell``, and summary statistics for each cell.

    Each family maps to one cell unless it exceeds the tile size. An oversized family gets a
    ``core``, the shingles found in a majority of its sets, and sets close to the core move to a
    separate cell. The overlap of two sets is at least the overlap of their cores minus the core
    shingles each is missing. A set's ``burden`` is its missing shingle count plus its share of the
    required overlap, scaled by ``100 + min_percent``.
    """
    oversized_families = (
        sets.groupBy("family").agg(count("*").alias("n")).filter(col("n") > tile_sets)
    )
    cores = (
        join_lookup(sets, oversized_families, ["family"], "set_id", "inner")
        .select("family", "n", explode("shingles").alias("shingle"))
        .groupBy("family", "n", "shingle")
        .count()
        .filter("2 * count > n")
        .groupBy("family")
        .agg(collect_list("shingle").alias("core"))
    )
    n_missing = size(array_except("core", "shingles")).cast("long")
    scaled_missing = when(col("core").isNotNull(), (100 + min_percent) * n_missing)
    is_near_core = 2 * col("burden") <= (100 + min_percent) * size("core").cast("long")
    cell = when(is_near_core, bitwise_not("family")).otherwise(col("family"))
    members = (
        join_lookup(sets, cores, ["family"], "set_id")
        .withColumn("burden", scaled_missing + min_percent * col("size"))
        .withColumn("cell", cell)
    )
    set_cost = least(ceil(size("shingles") / _TILE_SHINGLES_PER_SET), lit(tile_sets))
    cells = members.groupBy("cell").agg(
        ceil(F.sum(set_cost) / tile_sets).alias("n_tiles"),
        F.sum("copies").alias("copies"),
        F.min("set_id").alias("anchor"),
        F.max("burden").alias("burden"),
        first("core").alias("core"),
    )
    return members.drop("core", "burden"), materialize(cells)


def _find_candidate_cell_pairs(members: DataFrame, min_percent: int) -> DataFrame:
    """Return (cell_a, cell_b) for cells with groups that pass the prefix and positional filters.

    The overlap of two sets is bounded by the number of shingles from their first shared one
    onward. This gives an upper bound, ``reach``, on the size of a matching set.
    """
    prefix = F.slice("shingles", 1, col("n_prefix")).alias("prefix")
    groups = members.select(
        "cell", "size", size("shingles").alias("n"), prefix
    ).distinct()
    max_match_size = expr(
        f"({100 + min_percent}L * (n - position)) div {min_percent} - size"
    )
    postings = materialize(
        groups.select(
            "cell", "size", "n", posexplode("prefix").alias("position", "shingle")
        )
        .groupBy("shingle", "cell")
        .agg(F.min("size").alias("smallest"), F.max(max_match_size).alias("reach"))
    )
    candidates = postings.alias("a").join(postings.alias("b"), "shingle")
    return materialize(
        candidates.filter(
            "a.cell <= b.cell AND a.smallest <= b.reach AND b.smallest <= a.reach"
        )
        .select(col("a.cell").alias("cell_a"), col("b.cell").alias("cell_b"))
        .distinct()
    )


def _link_wholesale(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return links for cell pairs in which every set matches every set in the other cell."""
    symmetric_pairs = pairs.select("a", "b").union(
        pairs.filter("a != b").select("b", "a")
    )
    match_counts = symmetric_pairs.groupBy("a.cell", "a.anchor").agg(
        F.sum("b.copies").alias("partners"),
        count_if(expr("a = b")).alias("with_itself"),
    )
    n_links = col("partners") - col("with_itself") * col("copies")
    return (
        join_lookup(members, match_counts, ["cell"], "set_id", "inner")
        .select("set_id", n_links, "anchor")
        .union(pairs.select("a.anchor", lit(0), "b.anchor"))
    )


def _verify_candidates(
    members: DataFrame, cells: DataFrame, pairs: DataFrame, min_percent: int
) -> DataFrame:
    """Expand candidate cell pairs into tile pairs and verify each one on the executors."""
    multi_tile_cells = cells.filter("n_tiles > 1").select("cell", "n_tiles")
    tile_idx = pmod(xxhash64("set_id"), coalesce("n_tiles", lit(1))).alias("no")
    member = struct("set_id", "copies", "size", "n_prefix", "group", "shingles")
    tiles = (
        join_lookup(members, multi_tile_cells, ["cell"], "set_id")
        .groupBy("cell", tile_idx)
        .agg(collect_list(member))
    )
    tile_pairs = (
        pairs.withColumn("no_a", explode(sequence(lit(0), col("a.n_tiles") - 1)))
        .withColumn("no_b", explode(sequence(lit(0), col("b.n_tiles") - 1)))
        .selectExpr("a.cell AS cell_a", "no_a", "b.cell AS cell_b", "no_b")
        .filter("cell_a < cell_b OR no_a <= no_b")
    )
    for side in "ab":
        join_keys = [f"cell_{side}", f"no_{side}"]
        tile_pairs = tile_pairs.join(tiles.toDF(*join_keys, side), join_keys)

    def join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [
                _join_tiles(_Tile.of(a.values), _Tile.of(b.values), min_percent)
                for a, b in zip(batch["a"], batch["b"])
            ]
            if links:
                yield pa.record_batch(list(np.hstack(links)), _LINK_COLUMNS)

    schema = ", ".join(f"{name} bigint" for name in _LINK_COLUMNS)
    return tile_pairs.select("a", "b").mapInArrow(join_tiles, schema)


@dataclass(frozen=True)
class _Sets:
    """Sets stored as parallel arrays sorted by shingle: set ``owners[i]`` contains ``shingles[i]``."""

    n_sets: int
    owners: np.ndarray
    shingles: np.ndarray

    def only(self, set_mask: np.ndarray) -> "_Sets":
        entry_mask = set_mask[self.owners]
        return _Sets(self.n_sets, self.owners[entry_mask], self.shingles[entry_mask])

    def overlaps(self, other: "_Sets") -> np.ndarray:
        """Return the matrix of pairwise intersection sizes between these sets and ``other``."""
        common = np.intersect1d(self._distinct(), other._distinct(), assume_unique=True)
        sizes = np.zeros((self.n_sets, other.n_sets), np.int64)
        for start in range(0, len(common), _SHINGLES_PER_PRODUCT):
            chunk = common[start : start + _SHINGLES_PER_PRODUCT]
            sizes += (self._incidence(chunk) @ other._incidence(chunk).T).astype(
                np.int64
            )
        return sizes

    def _distinct(self) -> np.ndarray:
        return self.shingles[run_starts(self.shingles)]

    def _incidence(self, vocabulary: np.ndarray) -> np.ndarray:
        span = slice(
            *self.shingles.searchsorted([vocabulary[0] - 1, vocabulary[-1]], "right")
        )
        columns = vocabulary.searchsorted(self.shingles[span])
        in_vocabulary = vocabulary[columns] == self.shingles[span]
        matrix = np.zeros((self.n_sets, len(vocabulary)), np.float32)
        matrix[self.owners[span][in_vocabulary], columns[in_vocabulary]] = 1
        return matrix


@dataclass(frozen=True)
class _Tile:
    """A batch of sets from one cell, grouped by size and prefix."""

    ids: np.ndarray
    copies: np.ndarray
    members: _Sets
    group_of: np.ndarray
    group_sizes: np.ndarray
    prefixes: _Sets

    @staticmethod
    def of(rows: pa.StructArray) -> "_Tile":
        ids, copies, sizes, n_prefix, groups = (
            rows.field(i).to_numpy() for i in range(5)
        )
        shingle_lists = rows.field("shingles")
        set_idx, positions = expand_counts(shingle_lists.value_lengths().to_numpy())
        shingles = shingle_lists.flatten().to_numpy()
        order = np.argsort(shingles)
        set_idx = set_idx[order]
        positions = positions[order]
        shingles = shingles[order]
        _, representatives, group_of = np.unique(
            groups, return_index=True, return_inverse=True
        )
        prefix_mask = (representatives[group_of[set_idx]] == set_idx) & (
            positions < n_prefix[set_idx]
        )
        prefixes = _Sets(
            len(representatives), group_of[set_idx[prefix_mask]], shingles[prefix_mask]
        )
        members = _Sets(len(ids), set_idx, shingles)
        return _Tile(ids, copies, members, group_of, sizes[representatives], prefixes)


def _join_tiles(a: _Tile, b: _Tile, min_percent: int) -> np.ndarray:
    """Join two tiles into a matrix with a row per ``_LINK_COLUMNS`` field and a column per matched set."""
    size_a = a.group_sizes[:, None]
    size_b = b.group_sizes[None, :]
    min_overlap = -(-min_percent * (size_a + size_b) // (100 + min_percent))
    group_candidates = (np.minimum(size_a, size_b) >= min_overlap) & (
        a.prefixes.overlaps(b.prefixes) > 0
    )

    group_idx = np.ix_(a.group_of, b.group_of)
    candidates = group_candidates[group_idx] & (a.ids[:, None] != b.ids[None, :])
    overlaps = a.members.only(candidates.any(1)).overlaps(
        b.members.only(candidates.any(0))
    )
    linked = candidates & (overlaps >= min_overlap[group_idx])

    root_a = a.ids
    root_b = b.ids
    sentinel = np.iinfo(np.int64).max
    while True:
        root_b = np.minimum(
            root_b, np.where(linked, root_a[:, None], sentinel).min(axis=0)
        )
        next_root_a = np.minimum(
            root_a, np.where(linked, root_b[None, :], sentinel).min(axis=1)
        )
        if (next_root_a == root_a).all():
            break
        root_a = next_root_a

    # Avoid double counting: a tile self-join already includes each link in both directions.
    tiles_differ = a.ids.min() != b.ids.min()
    links_a = np.array([a.ids, linked @ b.copies, root_a])
    links_b = np.array([b.ids, tiles_differ * a.copies @ linked, root_b])
    return np.hstack([links_a[:, linked.any(1)], links_b[:, linked.any(0)]])
