"""Pack documents into fixed-length training sequences with little padding.

Uses best-fit decreasing (Ding et al., "Fewer Truncations Improve Language Modeling", ICML 2024)
with conflicts: a sequence, or bin, holds at most one piece per source and per duplicate cluster.
This keeps sequences diverse and prevents a model from copying one piece from another.

Pieces of the most frequent source or cluster always need separate bins, so they are placed first
and the others fill the remaining space (Gendreau et al., "Heuristics and Lower Bounds for the Bin
Packing Problem with Conflicts", 2004). If placed last, each would open an almost empty bin.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from carebill.llm.frames import add_package_to_worker_path
from carebill.runtime import materialize

# Each group's bin ids start at a multiple of this value.
_GROUP_STRIDE = 2**24


class _Bin(NamedTuple):
    residual: int
    number: int
    sources: int
    clusters: int


def pack_best_fit(
    pieces: Iterable[tuple[int, int, int]], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin id and offset of each ``(size, source_bit, cluster_bit)`` piece.

    Bins are sorted by residual capacity. The search starts at the first bin with enough space and
    scans forward until it finds one whose bitmasks don't conflict with the piece.
    """
    bins: list[_Bin] = []
    n_bins = 0
    for size, source_bit, cluster_bit in pieces:
        for i in range(bisect_left(bins, (size,)), len(bins)):
            if not (bins[i].sources & source_bit or bins[i].clusters & cluster_bit):
                residual, bin_id, source_mask, cluster_mask = bins.pop(i)
                break
        else:
            residual, bin_id, source_mask, cluster_mask = _Bin(capacity, n_bins, 0, 0)
            n_bins += 1
        if residual > size:
            insort(
                bins,
                _Bin(
                    residual - size,
                    bin_id,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )
        yield bin_id, capacity - residual


def pack_sequences(
    docs: DataFrame, capacity: int = 2048, group_pieces: int = 4096
) -> DataFrame:
    """Pack ``doc_id``, ``n_tokens``, ``source`` and ``cluster`` rows into bins of ``capacity``.

    Returns one row per piece: ``doc_id``, ``source``, ``cluster``, ``token_start`` and
    ``n_tokens`` (its span of the document), ``bin_id`` and ``bin_offset``. Only documents longer
    than a bin are split, into full pieces and a remainder. Pieces are hash-partitioned into groups
    of about ``group_pieces`` that are packed independently, so a hot source or cluster is spread
    across all groups.

    A document with a null, zero or negative length yields one empty piece with no bin. A null source
    or cluster never conflicts, and a null id is packed like any other. Rows are deduplicated on the
    four input columns, and other columns are ignored. Equal-length pieces are placed in id order,
    and ties between bins go to the oldest. Empty input gives an empty result.
    """
    if capacity < 1 or not 1 <= group_pieces <= _GROUP_STRIDE // 2:
        raise ValueError(
            "capacity and group_pieces must be positive, and groups of modest size"
        )
    add_package_to_worker_path(docs.sparkSession)
    length = greatest(col("n_tokens").cast("long"), lit(0))
    lengths_df = docs.select(
        "doc_id", "source", "cluster", length.alias("length")
    ).distinct()
    starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(capacity))
    pieces_df = materialize(
        lengths_df.withColumn("token_start", explode(starts))
        .withColumn(
            "n_tokens", least(col("length") - col("token_start"), lit(capacity))
        )
        .drop("length")
    )
    group_id = pmod(
        xxhash64(*pieces_df.columns), lit(pieces_df.count() // group_pieces + 1)
    )
    unassigned_df = pieces_df.withColumns(
        dict.fromkeys(("bin_id", "bin_offset"), lit(None).cast("long"))
    )
    return (
        pieces_df.where("n_tokens > 0")
        .withColumn("group", group_id)
        .groupBy("group")
        .applyInArrow(
            lambda pieces: _pack_group(pieces, capacity), unassigned_df.schema
        )
        .unionByName(unassigned_df.where("n_tokens = 0"))
    )


def _pack_group(pieces: pa.Table, capacity: int) -> pa.Table:
    tiebreakers = [
        (name, "ascending") for name in ("doc_id", "token_start", "source", "cluster")
    ]
    pieces = _prioritize_by_conflicts(
        pieces.sort_by([("n_tokens", "descending"), *tiebreakers])
    )
    columns = (
        pieces["n_tokens"].to_pylist(),
        _assign_bit_flags(pieces["source"]),
        _assign_bit_flags(pieces["cluster"]),
    )
    local_ids, offsets = zip(
        *pack_best_fit(zip(*columns, strict=True), capacity), strict=True
    )
    base_bin_id = pieces["group"][0].as_py() * _GROUP_STRIDE
    return (
        pieces.drop_columns("group")
        .append_column(
            "bin_id", pa.array([base_bin_id + local_id for local_id in local_ids])
        )
        .append_column("bin_offset", pa.array(offsets))
    )


def _prioritize_by_conflicts(pieces: pa.Table) -> pa.Table:
    """Move the pieces of the most frequent source or cluster to the front, preserving their order."""
    columns = {name: pieces[name].to_pylist() for name in ("source", "cluster")}
    counts = Counter(
        (name, value)
        for name in columns
        for value in columns[name]
        if value is not None
    )
    if not counts:
        return pieces
    [((name, most_frequent), _)] = counts.most_common(1)
    return pieces.take(
        sorted(range(len(pieces)), key=lambda row: columns[name][row] != most_frequent)
    )


def _assign_bit_flags(values: pa.ChunkedArray) -> list[int]:
    """Map each distinct value in the group to a unique bit flag, and null to 0."""
    bits = {None: 0}
    return [bits.setdefault(value, 1 << len(bits)) for value in values.to_pylist()]
