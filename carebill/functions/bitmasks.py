"""Bitmasks for exact set membership and distinct counts over dense integers, such as ids.

``distinct`` and ``count_distinct`` shuffle every value. Here values are grouped into blocks of 64
consecutive integers, and each block is aggregated into one bitmask before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    when,
    zeroifnull,
)

_BLOCK_BITS = 6
_BLOCK_SIZE = 2**_BLOCK_BITS


def block_index(column: str | Column) -> Column:
    """Return the index of the block containing the value in ``column``."""
    return shiftright(column, _BLOCK_BITS)


def block_range_bounds(first_block: int, last_block: int) -> tuple[int, int]:
    """Return the inclusive value range covered by ``first_block`` through ``last_block``."""
    return first_block * _BLOCK_SIZE, (last_block + 1) * _BLOCK_SIZE - 1


def bitmask_agg(column: str | Column) -> Column:
    """Aggregate a group's non-null values into a bitmask. They must all be in one block."""
    return bit_or(call_function("shiftleft", lit(1).cast("bigint"), _place(column)))


def is_in_mask(column: str, mask: str) -> Column:
    """Check whether the value is set in ``mask``, its block's bitmask. False if either is null."""
    return bit_get(mask, _place(column)).eqNullSafe(1)


def count_distinct_in_block(column: str | Column) -> Column:
    """Count a group's distinct values. They must all be in one block."""
    return zeroifnull(bit_count(bitmask_agg(column))).cast("bigint")


def count_distinct_in_span(column: str, span: int) -> Column:
    """Count a group's distinct values. They must all be within ``span`` consecutive integers."""
    num_blocks = span // _BLOCK_SIZE + 2
    bucket = pmod(block_index(column), num_blocks)
    value = col(column)
    return sum(
        (count_distinct_in_block(when(bucket == n, value)) for n in range(num_blocks)),
        lit(0),
    )


def _place(column: str | Column) -> Column:
    return pmod(column, _BLOCK_SIZE).cast("int")
