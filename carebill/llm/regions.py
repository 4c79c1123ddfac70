"""Metric-space similarity join of shingle sets by recursive Voronoi partitioning around pivots.

See Jacox and Samet, "Metric Space Similarity Joins" (TODS 2008), and Silva and Reed, "Exploiting
MapReduce-based Similarity Joins" (SIGMOD 2012). Two sets are *linked* if their Jaccard distance is
at most the threshold ``e``:

- Each set is assigned to the region of its nearest pivot, its *home* region.
- It is replicated as a *partner* to the region of each pivot that is at most ``2e`` further away.
  By the triangle inequality, it cannot link to a set whose home is in any other region.
- Sets within ``e/2`` of a pivot (its *core*) all link to each other, for the same reason. They are
  counted in aggregate, so the cost of a large group of near-duplicates is linear in its size.

Once a region fits in one task, or splitting no longer shrinks it, its sets are compared pairwise in
tiles. Each tile returns link counts and a spanning forest, never the individual pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from carebill.llm.arrays import RaggedArray
from carebill.operators.joins import skew_safe_join, union_all
from carebill.runtime import materialize

PIVOTS = 8

# A region is split again only if its partner load is at most this fraction of its parent's.
_PROGRESS = 0.75

# Minimum load per set, so that a task's load bounds its number of sets as well as their total size.
_MIN_LOAD = 2048
_MATRIX_CELLS = 2**22

_SET = ["doc_id", "copies", "shingles", "earlier"]

# Output schema of a split, with three row types: members; links from a core set to its pivot, which
# carry the inner region if that is the set's home; and the ``core_copies`` such a set links to.
_ROWS = (
    "doc_id long, copies long, shingles array<long>, earlier array<long>, region string, "
    "home boolean, partner boolean, parent_load long, core_pivot long, core_copies long"
)


def join_within_regions(members: DataFrame, percent: int, task_load: int) -> DataFrame:
    """Find the similarity links between the distinct sets in each ``region``.

    Each member has ``doc_id``, ``shingles``, ``copies`` (the number of duplicates it represents)
    and ``earlier`` (its regions before this one). A pair is counted only in the first region it
    shares. Returns rows of ``doc_id``, ``linked_to`` (a set in the same connected component) and
    ``links``, which sums per ``doc_id`` to the total ``copies`` of all the sets it links to.
    """
    members = members.withColumns(
        dict.fromkeys(("home", "partner"), lit(True))
        | dict.fromkeys(
            ("parent_load", "core_pivot", "core_copies"), lit(None).cast("long")
        )
    )
    link_dfs = []
    while True:
        members = materialize(members)
        region_stats = materialize(_compute_region_stats(members, task_load))
        members = members.drop("parent_load", "core_copies")
        if link_dfs:
            link_dfs.append(_build_core_links(members, region_stats))
        leaf_members = skew_safe_join(
            members,
            region_stats.where("has_pairs AND NOT crowded"),
            ["region"],
            "inner",
        )
        link_dfs.append(_compare(leaf_members, percent))
        oversized_regions = region_stats.where("has_pairs AND crowded")
        if oversized_regions.isEmpty():
            return union_all(link_dfs)
        members = _split_regions(
            skew_safe_join(members, oversized_regions, ["region"], "inner"), percent
        )


def _compute_region_stats(members: DataFrame, task_load: int) -> DataFrame:
    def sum_load(role: str) -> Column:
        return F.sum(when(col(role), greatest(size("shingles"), lit(_MIN_LOAD))))

    home_load = sum_load("home")
    partner_load = sum_load("partner")
    has_shrunk = coalesce(partner_load <= _PROGRESS * F.max("parent_load"), lit(True))
    return members.groupBy("region").agg(
        ((home_load > 0) & (partner_load > 0) & (count("shingles") > 1)).alias(
            "has_pairs"
        ),
        ((home_load > task_load) & (count_if("home") > 1) & has_shrunk).alias(
            "crowded"
        ),
        ceil(home_load / task_load).alias("home_slices"),
        ceil(partner_load / task_load).alias("partner_slices"),
        partner_load.alias("load"),
        F.sum("core_copies").alias("core_copies"),
    )


def _build_core_links(members: DataFrame, region_stats: DataFrame) -> DataFrame:
    return skew_safe_join(
        members.where("core_pivot IS NOT NULL"), region_stats, ["region"]
    ).select(
        "doc_id",
        col("core_pivot").alias("linked_to"),
        zeroifnull(col("core_copies") - col("copies")).alias("links"),
    )


def _split_regions(members: DataFrame, percent: int) -> DataFrame:
    """Split each region by sampling pivots and cogrouping them with every slice of its members."""
    n_slices = greatest("home_slices", "partner_slices")
    sample_window = Window.partitionBy("region").orderBy(
        xxhash64("region", "doc_id"), "doc_id"
    )
    pivots = (
        members.where("home")
        .withColumn("number", row_number().over(sample_window))
        .where(col("number") <= PIVOTS)
        .select("region", explode(sequence(lit(0), n_slices - 1)), "number", *_SET)
        .toDF("region", "slice", "number", *_SET)
    )
    sliced = members.where("home OR partner").select(
        "region", _slice_id(n_slices).alias("slice"), "home", "partner", "load", *_SET
    )
    cogrouped = sliced.groupBy("region", "slice").cogroup(
        pivots.groupBy("region", "slice")
    )
    return cogrouped.applyInArrow(
        lambda member_table, pivot_table: _assign_to_pivots(
            member_table, pivot_table, percent
        ),
        _ROWS,
    )


def _assign_to_pivots(members: pa.Table, pivots: pa.Table, percent: int) -> pa.Table:
    """Partition the members into an inner and an outer region per pivot.

    Pairs of inner sets need no comparison: either they are in the pivot's core and guaranteed to
    link, or they were already compared in the pivot's first ``earlier`` region. Inner sets are
    therefore not partners in the inner region.
    """
    pivots = pivots.sort_by("number")
    intersection, union = _compute_intersection_and_union_sizes(members, pivots)
    distance = 1 - intersection / union
    excess_distance = distance - distance.min(axis=1, keepdims=True)
    # Break ties by ID, so that sets far from every pivot don't skew the first pivot's region.
    tie_breaker = (
        members["doc_id"].to_numpy()[:, None] + np.arange(len(pivots))
    ) % len(pivots)
    nearest = np.where(excess_distance == 0, tie_breaker, len(pivots)).argmin(axis=1)
    is_home = _to_column_vector(members, "home") & (
        nearest[:, None] == np.arange(len(pivots))
    )
    is_partner = _to_column_vector(members, "partner") & (
        excess_distance <= 2 * (1 - percent / 100) + 1e-9
    )

    member_earlier, pivot_earlier = (
        RaggedArray.from_arrow(table["earlier"]) for table in (members, pivots)
    )
    in_first_region = (member_earlier.sizes == 0)[:, None] & (pivot_earlier.sizes == 0)
    is_core = in_first_region & (200 * intersection >= (100 + percent) * union)
    already_compared = (
        compute_intersection_sizes(
            member_earlier, pivot_earlier.heads(np.minimum(pivot_earlier.sizes, 1))
        )
        > 0
    )
    is_inner = is_core | already_compared

    partner_copies = members["copies"].to_numpy() * members["partner"].to_numpy()
    parts = []
    for i, pivot_id in enumerate(pivots["doc_id"]):
        prefix = f"{pivots['region'][0].as_py()}/{i}"
        inner_mask = is_inner[:, i]
        core_links = {
            "doc_id": members["doc_id"],
            "copies": partner_copies,
            "region": pc.if_else(is_home[:, i], f"{prefix}i", None),
            "core_pivot": pa.repeat(pivot_id, len(members)),
        }
        parts += [
            _build_region_members(
                members,
                f"{prefix}i",
                is_home[:, i] & inner_mask,
                is_partner[:, i] & ~inner_mask,
            ),
            _build_region_members(
                members, f"{prefix}o", is_home[:, i] & ~inner_mask, is_partner[:, i]
            ),
            pa.table(core_links).filter(is_core[:, i]),
            pa.table(
                {
                    "region": [f"{prefix}i"],
                    "core_copies": [partner_copies[is_core[:, i]].sum()],
                }
            ),
        ]
    return pa.concat_tables(parts, promote_options="default").combine_chunks()


def _build_region_members(
    members: pa.Table, region: str, home: np.ndarray, partner: np.ndarray
) -> pa.Table:
    role_columns = {
        "region": pa.repeat(region, len(members)),
        "home": home,
        "partner": partner,
    }
    set_columns = {column: members[column] for column in _SET}
    return pa.table(
        set_columns | role_columns | {"parent_load": members["load"]}
    ).filter(home | partner)


def _compare(members: DataFrame, percent: int) -> DataFrame:
    """Compare each region's sets pairwise in a grid of tiles (home slices by partner slices)."""
    n_rows = col("home_slices")
    n_columns = col("partner_slices")
    row = _slice_id(n_rows)
    column = _slice_id(n_columns)
    empty_array = array().cast("array<long>")
    home_tiles = when(col("home"), sequence(row * n_columns, (row + 1) * n_columns - 1))
    partner_tiles = when(
        col("partner"), sequence(column, n_rows * n_columns - 1, n_columns)
    )
    tiles = array_union(
        home_tiles.otherwise(empty_array), partner_tiles.otherwise(empty_array)
    )
    tile = col("tile")
    return (
        members.withColumn("tile", explode(tiles))
        .select(
            "region",
            "tile",
            (col("home") & (floor(tile / n_columns) == row)).alias("home"),
            (col("partner") & (tile % n_columns == column)).alias("partner"),
            *_SET,
        )
        .groupBy("region", "tile")
        .applyInArrow(
            lambda table: _find_tile_links(table, percent),
            "doc_id long, linked_to long, links long",
        )
    )


def _find_tile_links(tile: pa.Table, percent: int) -> pa.Table:
    homes = tile.filter(tile["home"])
    partners = tile.filter(tile["partner"])
    home_ids = homes["doc_id"].to_numpy()
    partner_ids = partners["doc_id"].to_numpy()
    intersection, union = _compute_intersection_and_union_sizes(homes, partners)
    already_compared = (
        compute_intersection_sizes(
            RaggedArray.from_arrow(homes["earlier"]),
            RaggedArray.from_arrow(partners["earlier"]),
        )
        > 0
    )
    is_linked = (
        (100 * intersection >= percent * union)
        & ~already_compared
        & (home_ids[:, None] != partner_ids)
    )

    sentinel = np.iinfo(np.int64).max
    home_labels, prev_labels = home_ids, None
    while not np.array_equal(home_labels, prev_labels):
        partner_labels = np.where(is_linked, home_labels[:, None], sentinel).min(
            axis=0, initial=sentinel
        )
        prev_labels = home_labels
        home_labels = np.where(is_linked, partner_labels, sentinel).min(
            axis=1, initial=sentinel
        )
    link_counts = is_linked @ partners["copies"].to_numpy()
    forest = {
        "doc_id": np.concatenate([home_ids, partner_ids]),
        "linked_to": np.concatenate([home_labels, partner_labels]),
        "links": np.concatenate([link_counts, np.zeros(len(partners), np.int64)]),
    }
    return pa.table(forest).filter(
        np.concatenate([is_linked.any(axis=1), is_linked.any(axis=0)])
    )


def compute_intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the intersection size of every left-right pair of sets, using matrix products."""
    counts = np.zeros((len(left), len(right)), np.int64)
    values, codes = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    codes = np.split(codes, [len(left.values)])
    is_shared = np.logical_and(
        *(np.bincount(side_codes, minlength=len(values)) for side_codes in codes)
    )
    code_to_column = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    n_columns = is_shared.sum()
    block_width = _MATRIX_CELLS // max(len(left), len(right), 1) + 1
    for block_start in range(0, n_columns, block_width):
        matrices = []
        for sets, side_codes in zip((left, right), codes, strict=True):
            column = code_to_column[side_codes] - block_start
            in_block = (column >= 0) & (column < block_width)
            matrices.append(
                np.zeros(
                    (len(sets), min(block_width, n_columns - block_start)), np.float32
                )
            )
            matrices[-1][sets.rows[in_block], column[in_block]] = 1
        counts += (matrices[0] @ matrices[1].T).astype(np.int64)
    return counts


def _compute_intersection_and_union_sizes(
    left: pa.Table, right: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of every left-right pair of shingle sets."""
    left_sets, right_sets = (
        RaggedArray.from_arrow(table["shingles"]) for table in (left, right)
    )
    intersection = compute_intersection_sizes(left_sets, right_sets)
    return intersection, left_sets.sizes[:, None] + right_sets.sizes - intersection


def _slice_id(n_slices: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_slices)


def _to_column_vector(members: pa.Table, name: str) -> np.ndarray:
    return members[name].to_numpy()[:, None]
