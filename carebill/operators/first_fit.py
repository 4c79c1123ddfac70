"""First-fit allocation of numbered slots in arrival order, parallelized even within one queue."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lead, least, pmod, xxhash64

from carebill.operators.joins import skew_safe_join
from carebill.operators.ordering import assign_ids

BLOCK_ROWS = 100_000

# A block can contain many short queues. Hashing it into this many buckets (bundles) prevents the
# occupied slots of all those queues from accumulating in one task.
_NUM_BUNDLES = 64

# Queues in a bundle share one integer index space, offset from each other by this stride.
_QUEUE_STRIDE = 2**42

# Pickle this module's functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def first_fit(
    claims: DataFrame, occupied: DataFrame, block_size: int = BLOCK_ROWS
) -> DataFrame:
    """Allocate slots to ``(queue, claim, place)`` rows in ``claim`` order; return ``(claim, place)``.

    Each claim gets the lowest slot in its queue, at or after the requested ``place``, that is
    neither in ``occupied`` (distinct ``(queue, place)`` rows) nor allocated to an earlier claim.

    Individual allocations depend on the order, but the set of slots filled by a group of claims
    depends only on the request count per slot. The claims are therefore split into blocks of
    ``block_size`` rows, and each block is processed independently from the cumulative counts
    before it. A task holds one block and one count per distinct requested slot.
    """
    numbered_claims = assign_ids(claims, "turn", -1, ["queue", "claim"])
    blocks = numbered_claims.select(
        floor(col("turn") / block_size).alias("block"), *claims.columns
    )
    claims_and_demand = blocks.unionByName(
        _prior_block_demand(blocks, occupied), allowMissingColumns=True
    )
    return (
        claims_and_demand.withColumn("bundle", pmod(xxhash64("queue"), _NUM_BUNDLES))
        .groupBy("block", "bundle")
        .applyInArrow(_allocate_claims, "claim long, place long")
    )


def _prior_block_demand(blocks: DataFrame, occupied: DataFrame) -> DataFrame:
    """Return ``(block, queue, place, ahead)``: slot counts from earlier blocks and ``occupied``."""
    block_ranges = blocks.groupBy("queue").agg(
        F.min("block").alias("first_block"), F.max("block").alias("last_block")
    )
    demand = blocks.selectExpr("queue", "place", "block + 1 AS known_from").unionByName(
        occupied.selectExpr("queue", "place", "0L AS known_from")
    )
    slot_window = Window.partitionBy("queue", "place").orderBy("known_from")
    return (
        skew_safe_join(
            demand.groupBy("queue", "place", "known_from").count(),
            block_ranges,
            ["queue"],
            "inner",
        )
        .select(
            "queue",
            "place",
            F.sum("count").over(slot_window).alias("ahead"),
            greatest("known_from", "first_block").alias("from_block"),
            least(lead("known_from").over(slot_window) - 1, "last_block").alias(
                "to_block"
            ),
        )
        .where("from_block <= to_block")
        .selectExpr(
            "explode(sequence(from_block, to_block)) AS block",
            "queue",
            "place",
            "ahead",
        )
    )


def _allocate_claims(rows: pa.Table) -> pa.Table:
    """Allocate slots to the claims in ``rows``, after the prior demand given by the other rows."""
    _, queue_index = np.unique(rows["queue"].to_numpy(), return_inverse=True)
    rows = rows.append_column(
        "line", pa.array(queue_index * _QUEUE_STRIDE + rows["place"].to_numpy())
    )
    claims = rows.filter(rows["claim"].is_valid()).sort_by("claim")
    demand = rows.filter(rows["claim"].is_null()).sort_by("line")

    # Demand for the i-th slot fills a contiguous run with free_before[i] free slots before it and
    # cumulative_filled[i] filled slots up to its end. Index 0 is a sentinel before the first run.
    demand_slots = demand["line"].to_numpy()
    cumulative_filled = np.concatenate([[0], np.cumsum(demand["ahead"].to_numpy())])
    free_before = np.maximum.accumulate(
        np.concatenate([[0], demand_slots - cumulative_filled[:-1]])
    )

    requested_slots = claims["line"].to_numpy()
    run_index = np.searchsorted(demand_slots, requested_slots, side="right")
    ranks = _assign_next_unused(
        np.maximum(
            requested_slots - cumulative_filled[run_index], free_before[run_index]
        )
    )
    allocated_slots = (
        ranks + cumulative_filled[np.searchsorted(free_before, ranks, side="right") - 1]
    )
    return pa.table(
        {"claim": claims["claim"], "place": allocated_slots % _QUEUE_STRIDE}
    )


def _assign_next_unused(requested: np.ndarray) -> np.ndarray:
    """Assign each requested number, in order, the lowest unused number at or above it."""
    next_candidate: dict[int, int] = {}
    assigned = []
    for number in requested.tolist():
        path = [number]
        while path[-1] in next_candidate:
            path.append(next_candidate[path[-1]])
        next_candidate.update(dict.fromkeys(path, path[-1] + 1))
        assigned.append(path[-1])
    return np.array(assigned, dtype=np.int64)
