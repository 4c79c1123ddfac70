"""Exact item co-occurrence counts that avoid enumerating every pair in an oversized basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from carebill.operators.joins import skew_safe_join, union_all
from carebill.runtime import materialize

SMALL_BASKET_MAX_ITEMS = 32


def frequent_pairs(
    rows: DataFrame, min_support: int, small_basket_limit: int = SMALL_BASKET_MAX_ITEMS
) -> DataFrame:
    """Return the item pairs ``a < b`` that co-occur in at least ``min_support`` baskets.

    ``together`` counts the baskets containing both items, ``with_a`` and ``with_b`` those
    containing each item, and ``baskets`` is the total number of baskets.

    ``rows`` is ``(basket, item)`` and may contain duplicates. Baskets of up to
    ``small_basket_limit`` rows, normally all of them, are aggregated into distinct item sets whose
    pairs are generated from a single row each. Larger baskets are never collected into arrays;
    they are counted with joins, so the threshold does not affect the result.
    """
    large_baskets = materialize(
        rows.groupBy("basket").count().where(col("count") > small_basket_limit)
    )
    item_sets = materialize(
        _count_item_sets(skew_safe_join(rows, large_baskets, ["basket"], "left_anti"))
    )
    pairs = _count_small_basket_pairs(item_sets)
    occurrences = item_sets.select(explode("items").alias("item"), "count")
    if not large_baskets.isEmpty():
        basket_items = _large_basket_items(
            skew_safe_join(rows, large_baskets, ["basket"], "left_semi"), min_support
        )
        pairs = _add_large_basket_counts(materialize(pairs), basket_items)
        occurrences = occurrences.union(basket_items.select("item", lit(1)))

    frequent = pairs.where(col("together") >= min_support)
    item_counts = occurrences.groupBy("item").agg(F.sum("count"))
    for item_col in ("a", "b"):
        frequent = skew_safe_join(
            frequent, item_counts.toDF(item_col, f"with_{item_col}"), [item_col]
        )
    basket_count = (
        item_sets.select("count")
        .union(large_baskets.select(lit(1)))
        .agg(F.sum("count"))
        .scalar()
    )
    return frequent.select(
        "a", "b", "together", "with_a", "with_b", basket_count.alias("baskets")
    )


def _count_item_sets(rows: DataFrame) -> DataFrame:
    """Return ``(items, count)``: the number of baskets with each distinct item set."""
    baskets = rows.groupBy("basket").agg(sort_array(collect_set("item")).alias("items"))
    return baskets.groupBy("items").count()


def _count_small_basket_pairs(item_sets: DataFrame) -> DataFrame:
    later_items = F.slice("items", col("position") + 2, size("items"))
    return (
        item_sets.select("*", posexplode("items").alias("position", "a"))
        .select("count", "a", explode(later_items).alias("b"))
        .groupBy("a", "b")
        .agg(F.sum("count").alias("together"))
    )


def _large_basket_items(rows: DataFrame, min_support: int) -> DataFrame:
    """Deduplicate large-basket rows and flag items in ``min_support`` or more as ``widespread``."""
    basket_items = rows.distinct()
    item_flags = basket_items.groupBy("item").agg(
        (count("*") >= min_support).alias("widespread")
    )
    return materialize(skew_safe_join(basket_items, item_flags, ["item"]))


def _add_large_basket_counts(
    small_basket_pairs: DataFrame, basket_items: DataFrame
) -> DataFrame:
    counts = union_all(
        [
            small_basket_pairs,
            _count_candidate_pairs(small_basket_pairs, basket_items),
            _count_frequent_item_pairs(basket_items),
        ]
    )
    return counts.groupBy("a", "b").agg(F.sum("together").alias("together"))


def _count_candidate_pairs(candidates: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Count large-basket pairs in which an item is below minimum support in the large baskets.

    Such a pair can only be frequent if it also occurs in a small basket, so the ``candidates``
    from the small baskets are looked up in that item's few large baskets. A single oversized
    basket costs no more than this lookup.
    """
    directed_pairs = candidates.selectExpr("stack(2, a, b, b, a) AS (item, other)")
    other_items = basket_items.selectExpr("basket", "item AS other", "widespread")
    return (
        directed_pairs.join(
            basket_items.where("NOT widespread").drop("widespread"), "item"
        )
        .join(other_items, ["basket", "other"])
        .where("widespread OR item < other")
        .selectExpr(
            "least(item, other) AS a", "greatest(item, other) AS b", "1L AS together"
        )
    )


def _count_frequent_item_pairs(basket_items: DataFrame) -> DataFrame:
    """Count pairs in which both items reach minimum support in the large baskets alone.

    Each basket's items are hashed into tiles of about ``SMALL_BASKET_MAX_ITEMS``. The tile is part
    of the join key, so one basket's self-join is distributed across many tasks.
    """
    frequent_items = basket_items.where("widespread")
    tile_counts = frequent_items.groupBy("basket").agg(
        ceil(count("*") / SMALL_BASKET_MAX_ITEMS).alias("tiles")
    )
    tiled = skew_safe_join(frequent_items, tile_counts, ["basket"])
    left = tiled.selectExpr(
        "basket", "pmod(xxhash64(item), tiles) AS tile", "item AS a"
    )
    right = tiled.selectExpr(
        "basket", "explode(sequence(0, tiles - 1)) AS tile", "item AS b"
    )
    pairs = left.join(right.hint("merge"), ["basket", "tile"]).where("a < b")
    return pairs.selectExpr("a", "b", "1L AS together")
