"""Balanced, stable sharding by Maglev consistent hashing, with a round-robin lookup table.

See Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (NSDI 2016).
Slot counts differ by at most one between shards, and adding or removing a shard moves few rows
besides its own, so a growing corpus doesn't need a full reshard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import cycle, islice
from math import isqrt

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

# Capped because the lookup table is broadcast. 100 slots per shard balance the shards to within 1%.
MAX_SLOTS = 2**21


def build_lookup_table(shards: Sequence[int], slots: int) -> list[int]:
    """Return the shard for each slot. Shards claim their most preferred free slot round-robin."""
    shards = sorted(set(shards))
    if not 1 <= len(shards) <= slots <= MAX_SLOTS:
        raise ValueError(
            f"Give at least one shard, a slot for each and at most {MAX_SLOTS} slots"
        )
    if slots < 2 or any(slots % divisor == 0 for divisor in range(2, isqrt(slots) + 1)):
        raise ValueError(f"The number of slots must be prime, which {slots} is not")
    slot_to_shard: dict[int, int] = {}
    round_robin = cycle(
        [(shard, _iter_preferred_slots(shard, slots)) for shard in shards]
    )
    for shard, preferred_slots in islice(round_robin, slots):
        slot_to_shard[
            next(slot for slot in preferred_slots if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(slots)]


def assign_shards(
    df: DataFrame, shards: Sequence[int], key: str = "doc_id", slots: int = 65_537
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns by hashing ``key``, without a shuffle.

    ``shards`` are shard numbers in any order. All rows are kept and no other column is read. Rows
    with the same key go to the same shard, as do all rows with a null key. Existing ``slot`` and
    ``shard`` columns are overwritten, and empty input gives an empty result.
    """
    lookup_columns = {
        "slot": range(slots),
        "shard": pa.array(build_lookup_table(shards, slots), pa.int32()),
    }
    lookup_df = df.sparkSession.createDataFrame(pa.table(lookup_columns))
    slotted = df.withColumn("slot", pmod(xxhash64(key), lit(slots))).drop("shard")
    return slotted.join(broadcast(lookup_df), "slot")


def write_shards(sharded: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """Write the result of ``assign_shards`` to a new folder and read it back.

    Each shard is a partition directory ``shard=N``. Large shards are split across several tasks
    and files. Rows within a file are sorted by slot, which puts them in pseudo-random order.
    """
    balanced = sharded.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "slot", key
    )
    balanced.write.parquet(folder, partitionBy="shard")
    return sharded.sparkSession.read.schema(sharded.schema).parquet(folder)


def _iter_preferred_slots(shard: int, slots: int) -> Iterator[int]:
    """Return the shard's slot permutation. ``slots`` is prime, so any step visits every slot."""
    offset, step = (
        xxhash.xxh64_intdigest(str(shard).encode(), seed) for seed in (0, 1)
    )
    return ((offset + i * (step % (slots - 1) + 1)) % slots for i in range(slots))
