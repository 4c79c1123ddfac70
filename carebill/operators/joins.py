"""Joins that stay balanced when the join key is skewed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, greatest, isnotnull, lit
from pyspark.sql.types import IntegralType

from carebill.functions.bitmasks import (
    block_index,
    is_in_mask,
    bitmask_agg,
    block_range_bounds,
)
from carebill.operators.ranges import KeyRanges
from carebill.runtime import estimated_bytes, materialize

# Id sets above this size are joined as bitmasks. Smaller sets would yield too few join keys to
# distribute evenly.
MASKED_IDS_BYTES = 1024 * 1024

# Broadcast up to this many bitmasks (64 ids each). Above that, Spark picks the join by size.
BROADCAST_MASKS = 2**21

# Filter a table by individual keys only if it is at least this many times their size.
_SELECTIVE = 4


def skew_safe_join(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join in a way that Spark can always parallelize when ``rows`` has a hot key.

    Spark broadcasts ``table`` if it is small enough, and otherwise splits the skewed partitions.
    But AQE only splits them when both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. A ``table`` aggregated on the key, or a later step on the
    same key, would silently disable it. Recomputing the key before and after the join avoids
    both cases. Unlike fixed salting, this replicates only the skewed partitions.
    """
    recomputed_keys = {name: greatest(name, name) for name in key}
    return rows.join(table.withColumns(recomputed_keys), list(key), how).withColumns(
        recomputed_keys
    )


def add_membership_flag(rows: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """Add boolean column ``name``: whether the row's id is in ``ids``, one column of distinct ids.

    Ids are sequential, so a large set is packed into bitmasks of 64 ids per row. These are usually
    small enough to broadcast, which avoids shuffling ``rows``.
    """
    [key] = ids.columns
    if not _can_use_bitmasks(rows, ids):
        joined = skew_safe_join(rows, ids.withColumn(name, lit(True)), [key])
        return joined.withColumn(name, isnotnull(name))
    masks = _broadcast_if_small(_build_bitmasks(ids))
    joined = skew_safe_join(
        rows.withColumn("_block", block_index(key)), masks, ["_block"]
    )
    return joined.withColumn(name, is_in_mask(key, "_mask")).drop("_block", "_mask")


def split(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into ``(matched, unmatched)`` by the distinct ``keys``. Nulls never match.

    Large id sets are packed into bitmasks, as in ``add_membership_flag``.
    """
    if _can_use_bitmasks(rows, keys):
        return _split_by_bitmasks(rows, *keys.columns, _build_bitmasks(keys))
    matched, unmatched = (
        skew_safe_join(rows, keys, keys.columns, how) for how in ("semi", "anti")
    )
    return matched.select(*rows.columns), unmatched.select(*rows.columns)


def split_for_join(
    table: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``table`` into the rows a join with ``ids`` needs and a remainder that skips the shuffle.

    Each part scans ``table`` once, so the remainder is ``None`` when splitting isn't worth the
    cost: if there are few ids, or they are no smaller than the table.
    """
    if _can_use_bitmasks(table, ids) and estimated_bytes(ids) < estimated_bytes(table):
        return split(table, ids)
    return table, None


def prefilter_by_keys(
    table: DataFrame,
    rows: DataFrame,
    key: Sequence[str],
    bound: DataFrame | None = None,
) -> DataFrame:
    """Drop rows of ``table`` whose key isn't in ``rows``, when filtering early is worth the cost.

    An outer join can't broadcast its preserved side, so looking up a small batch of requests
    would scan and shuffle an entire large table. Instead, the batch's key ranges are pushed down
    to the scan and its distinct keys filter the rest; Spark broadcasts them only if they are small.
    Large id sets are applied as bitmasks, and other large key sets filter by range only.
    If given, ``bound`` supplies the size estimate; the keys must be known to be no larger than it.
    """
    if fits_broadcast(table):
        return table
    keys = rows.select(*key).dropna()
    batch_bytes = estimated_bytes(keys if bound is None else bound)
    if batch_bytes >= estimated_bytes(table):
        return table
    if batch_bytes > MASKED_IDS_BYTES and _can_use_bitmasks(table, keys):
        masks = _build_bitmasks(keys)
        block_spans = KeyRanges.covering(masks, "_block").spans
        ranges = KeyRanges(tuple(block_range_bounds(*span) for span in block_spans))
        return _split_by_bitmasks(ranges.keep(table, *key), *key, masks)[0]
    if batch_bytes * _SELECTIVE > estimated_bytes(table):
        return _filter_to_key_ranges(table, keys)
    keys = materialize(keys.distinct())
    table = _filter_to_key_ranges(table, keys)
    if not fits_broadcast(keys):
        return table
    return skew_safe_join(table, keys, key, "left_semi").select(*table.columns)


def materialize_unless_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` unless Spark already estimates them to be small enough to broadcast.

    Spark estimates a filtered aggregate to be as large as its input, so a join would shuffle its
    entire other side before discovering that a broadcast is possible.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` measure no more than ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def _filter_to_key_ranges(table: DataFrame, keys: DataFrame) -> DataFrame:
    for column in keys.columns:
        table = KeyRanges.covering(keys, column).keep(table, column)
    return table


def _can_use_bitmasks(rows: DataFrame, keys: DataFrame) -> bool:
    """Return whether ``keys`` is large and has a single column that is integral on both sides."""
    key, *extra_columns = keys.columns
    is_integral = all(
        isinstance(side.schema[key].dataType, IntegralType) for side in (rows, keys)
    )
    return (
        is_integral and not extra_columns and estimated_bytes(keys) > MASKED_IDS_BYTES
    )


def _build_bitmasks(ids: DataFrame) -> DataFrame:
    [key] = ids.columns
    blocks = ids.where(isnotnull(key)).groupBy(block_index(key).alias("_block"))
    return materialize(blocks.agg(bitmask_agg(key).alias("_mask")))


def _broadcast_if_small(masks: DataFrame) -> DataFrame:
    """Broadcast few enough masks if the session allows it. Fixed width means count bounds memory."""
    broadcast_enabled = masks.sparkSession._jconf.autoBroadcastJoinThreshold() >= 0
    if (
        broadcast_enabled
        and not fits_broadcast(masks)
        and masks.count() <= BROADCAST_MASKS
    ):
        return broadcast(masks)
    return masks


def _split_by_bitmasks(
    rows: DataFrame, key: str, masks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    masks = _broadcast_if_small(masks)
    join_condition = (block_index(key) == col("_block")) & is_in_mask(key, "_mask")
    return rows.join(masks, join_condition, "semi"), rows.join(
        masks, join_condition, "anti"
    )
