"""Order-dependent operators that avoid a window over an entire table or skewed group."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from carebill.operators.joins import (
    skew_safe_join,
    materialize_unless_small,
    prefilter_by_keys,
)
from carebill.runtime import materialize

Order = Sequence[str | Column]

# monotonically_increasing_id() starts each partition's ids at a multiple of this.
_PARTITION_STRIDE = 2**33


def flag_key_conflicts(
    rows: DataFrame,
    key: Sequence[str],
    order: str,
    is_valid: Column,
    existing: DataFrame | None = None,
    owner: str | None = None,
) -> DataFrame:
    """Flag key conflicts as if rows were processed sequentially: the first valid row per key wins.

    Adds ``too_late``: true when the row's key is in ``existing``, or a row satisfying ``is_valid``
    has the same key and a lower ``order``. Null keys never conflict, and rows with the same
    ``owner`` as the winning row don't conflict with it.

    Winners are found with an aggregate rather than a window, so hot keys are reduced before the
    shuffle, and only conflicting keys are joined back. ``rows`` is read more than once.
    """
    order_col = col(order)
    owner_col = col(owner or order)
    claims = rows.select(
        *key,
        when(is_valid, order_col).alias("_winner"),
        owner_col.alias("_owner"),
        order_col.alias("_last"),
        lit(False).alias("_held"),
    )
    if existing is not None:
        existing_keys = prefilter_by_keys(existing.select(*key), rows, key).withColumn(
            "_held", lit(True)
        )
        claims = claims.unionByName(existing_keys, allowMissingColumns=True)
    conflicts = (
        claims.groupBy(*key)
        .agg(
            F.min("_winner").alias("_winner"),
            min_by("_owner", "_winner").alias("_owner"),
            F.max("_last").alias("_last"),
            bool_or("_held").alias("_held"),
        )
        .where("(_held AND _last IS NOT NULL) OR _last > _winner")
    )
    has_batch_conflict = order_col > col("_winner")
    if owner:
        has_batch_conflict &= owner_col != col("_owner")
    has_conflict = coalesce(col("_held") | has_batch_conflict, lit(False))
    return skew_safe_join(rows, materialize_unless_small(conflicts), key).select(
        *rows.columns, has_conflict.alias("too_late")
    )


def assign_ids(
    rows: DataFrame, name: str, last_id: int, order: Order, only: Column | None = None
) -> DataFrame:
    """Add column ``name`` with consecutive ids after ``last_id``. ``order`` must have no ties.

    If ``only`` is given, rows for which it isn't true get null and consume no id. The rows are
    range-partitioned, sorted by ``order`` and materialized, so the ids are stable. A row's id is
    its index within its partition plus the row counts of the preceding partitions.
    """
    needs_id = lit(True) if only is None else only.eqNullSafe(True)
    row_index = monotonically_increasing_id() % _PARTITION_STRIDE
    partitioned = materialize(
        rows.repartitionByRange(*order)
        .withColumn("_numbered", needs_id)
        .sortWithinPartitions(desc("_numbered"), *order)
        .withColumns({"_range": spark_partition_id(), "_place": row_index})
    )
    new_id = (
        _partition_row_offset(partitioned.where("_numbered"))
        + col("_place")
        + (last_id + 1)
    )
    return partitioned.select(*rows.columns, when(col("_numbered"), new_id).alias(name))


def running_sums(
    rows: DataFrame, group: Sequence[str], order: Order, sums: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum within ``group``, including the current row, for each entry of ``sums``.

    Nulls count as 0 and ``order`` must have no ties within a group. A group of any size is
    distributed across many tasks, and the result is partitioned by ``group`` and ``order``.
    """
    exprs = {name: zeroifnull(expr) for name, expr in sums.items()}
    return _running_aggregate(
        rows, group, order, exprs, F.sum, lambda local, carry: local + zeroifnull(carry)
    )


def running_maxima(
    rows: DataFrame, group: Sequence[str], order: Order, maxima: Mapping[str, Column]
) -> DataFrame:
    """Like ``running_sums``, but for the running maximum. Null until the first non-null value."""
    return _running_aggregate(rows, group, order, maxima, F.max, greatest)


def running_minima(
    rows: DataFrame, group: Sequence[str], order: Order, minima: Mapping[str, Column]
) -> DataFrame:
    """Like ``running_maxima``, but for the running minimum."""
    return _running_aggregate(rows, group, order, minima, F.min, least)


def _running_aggregate(
    rows: DataFrame,
    group: Sequence[str],
    order: Order,
    exprs: Mapping[str, Column],
    agg_fn: Callable[[Column | str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Range-partition the rows, splitting large groups, and aggregate each partition independently.

    A group that continues from earlier partitions is then combined with their aggregate. At most
    one group continues into each partition, which bounds the broadcast size.
    """
    agg_exprs = {name: agg_fn(expr) for name, expr in exprs.items()}
    partitioned = materialize(
        rows.repartitionByRange(*group, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    join_key = struct("_range", *group).alias("_part")

    preceding_partitions = (
        Window.partitionBy(*group)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        partitioned.groupBy("_range", *group)
        .agg(*(agg_expr.alias(name) for name, agg_expr in agg_exprs.items()))
        .select(
            join_key,
            *(agg_fn(name).over(preceding_partitions).alias(name) for name in exprs),
        )
        .dropna("all", subset=list(exprs))
        .select("_part", struct(*exprs).alias("_carried"))
    )

    local_window = (
        Window.partitionBy("_range", *group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.repartitionById(
            _initial_shuffle_partitions(rows.sparkSession), "_range"
        )
        .select(
            "*",
            join_key,
            *(
                agg_expr.over(local_window).alias(name)
                for name, agg_expr in agg_exprs.items()
            ),
        )
        .join(broadcast(carryover), "_part", "left")
        .withColumns(
            {name: combine_fn(col(name), col("_carried")[name]) for name in exprs}
        )
        .select(*rows.columns, *exprs)
    )


def _partition_row_offset(partitioned: DataFrame) -> Column:
    """Return the row count of all preceding partitions. Collects only one count per partition."""
    if len(partitioned.inputFiles()) <= 1:
        return lit(0)
    row_counts = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (row_counts.get(n, 0) for n in range(max(row_counts, default=0))), initial=0
    )
    # Use a single JSON literal, because F.lit on a list would make one JVM call per partition.
    return from_json(lit(json.dumps(list(offsets))), "array<bigint>")[col("_range")]


def _initial_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces the small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
