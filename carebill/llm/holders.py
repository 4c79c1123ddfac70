"""Count the shingles each set shares with other sets, without exploding to one row per shingle.

Each block of sets hash-partitions its shingles into buckets, packed as one row per bucket, and each
bucket computes the document frequency of its shingles. To avoid skew, a shingle that is frequent in
a block is pre-aggregated into one entry. The block's sets that contain it get the total via a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebill.llm.arrays import RaggedArray, find_run_starts, splitmix64, spans
from carebill.llm.frames import add_package_to_worker_path
from carebill.operators.joins import skew_safe_join
from carebill.runtime import materialize

# Use at least this many buckets, even for a small corpus, to balance the load across tasks.
_MIN_BUCKETS = 256

# A shingle is frequent in a block if it occurs in more than this many of the block's sets.
_RARE_SHINGLE_THRESHOLD = 4

# ``holders`` is 1 for a single occurrence, the block's count for a pre-aggregated frequent shingle
# (stored under the lowest doc_id), or 0 for a placeholder whose set needs that shingle's total.
_ENTRY_DTYPE = np.dtype(
    [("shingle", "<i8"), ("doc_id", "<i8"), ("size", "<i4"), ("holders", "<i4")]
)

_SHINGLE_COUNT_COLUMNS = ["doc_id", "n_shingles", "shingle", "holders", "anchor"]


def count_shared_shingles(
    sets_df: DataFrame, total_shingles: int, percent: int, shingles_per_task: int
) -> DataFrame:
    """Count the shingles each set may share with a similar set, by ``holders`` and ``anchor``.

    Each set has ``doc_id``, its size ``n_shingles``, and some or all of its ``shingles`` as bytes,
    about ``total_shingles`` across all sets. ``holders`` is a shingle's document frequency and
    ``anchor`` is the lowest id containing it. The smaller of two similar sets has at least
    ``percent`` of the other's size, so a shingle may be omitted from a set's ``count`` unless it
    occurs in another set that close in size. Duplicate sets may be counted more than once.
    Blocks and buckets are limited to about ``shingles_per_task`` shingles.
    """
    add_package_to_worker_path(sets_df.sparkSession)
    n_buckets = max(total_shingles // shingles_per_task + 1, _MIN_BUCKETS)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_rows = find_run_starts(batch["doc_id"].to_numpy())
            shingle_counts = (
                pc.binary_length(batch["shingles"]).to_numpy()[distinct_rows] // 8
            )
            for start, stop in spans(shingle_counts, shingles_per_task):
                yield _partition_entries(
                    batch.take(distinct_rows[start:stop]), n_buckets
                )

    # Sort so that a retried task produces the same blocks and its entries stay consistent.
    counts_df = materialize(
        sets_df.select("doc_id", "n_shingles", "shingles")
        .sortWithinPartitions("doc_id")
        .mapInArrow(partition_batches, "bucket long, entries binary")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _count_bucket_shingles(bucket, percent),
            ", ".join(f"{c} long" for c in _SHINGLE_COUNT_COLUMNS),
        )
        .groupBy(*_SHINGLE_COUNT_COLUMNS)
        .count()
    )
    placeholders_df = counts_df.where("holders IS NULL").drop("holders", "anchor")
    totals_df = counts_df.where("doc_id IS NULL").select("shingle", "holders", "anchor")
    return (
        counts_df.where("shingle IS NULL")
        .unionByName(skew_safe_join(placeholders_df, totals_df, ["shingle"], "inner"))
        .groupBy("doc_id", "n_shingles", "holders", "anchor")
        .agg(F.sum("count").alias("count"))
    )


def _partition_entries(block: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
    """Hash-partition the entries of id-sorted sets into buckets, salting placeholders by ``doc_id``."""
    sets = RaggedArray.from_bytes(block["shingles"], np.int64)
    sorted_shingles = np.sort(sets.values)
    frequent = np.unique(
        sorted_shingles[_RARE_SHINGLE_THRESHOLD:][
            sorted_shingles[_RARE_SHINGLE_THRESHOLD:]
            == sorted_shingles[:-_RARE_SHINGLE_THRESHOLD]
        ]
    )
    placeholder_idx = np.flatnonzero(pc.is_in(sets.values, pa.array(frequent)))
    _, first_idx, counts = np.unique(
        sets.values[placeholder_idx], return_index=True, return_counts=True
    )

    entries = np.empty(len(sets.values) + len(frequent), _ENTRY_DTYPE)
    occurrences, aggregated = np.split(entries, [len(sets.values)])
    occurrences["shingle"], occurrences["holders"] = sets.values, 1
    occurrences["doc_id"] = np.repeat(block["doc_id"].to_numpy(), sets.sizes)
    occurrences["size"] = np.repeat(block["n_shingles"].to_numpy(), sets.sizes)
    aggregated[:] = occurrences[placeholder_idx[first_idx]]
    aggregated["holders"], occurrences["holders"][placeholder_idx] = counts, 0

    keys = entries["shingle"].copy()
    keys[placeholder_idx] += occurrences["doc_id"][placeholder_idx]
    buckets = (splitmix64(keys.view(np.uint64)) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    starts = find_run_starts(buckets[order])
    packed = RaggedArray(entries.take(order), np.append(starts, len(order))).to_bytes()
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int64), "entries": packed}
    )


def _count_bucket_shingles(bucket: pa.Table, percent: int) -> pa.Table:
    """Return rows for a bucket's placeholders, frequent shingle totals and shared entries."""
    entries = RaggedArray.from_bytes(
        bucket["entries"].combine_chunks(), _ENTRY_DTYPE
    ).values
    is_placeholder = entries["holders"] == 0
    placeholders = entries.compress(is_placeholder)
    entries = entries.compress(~is_placeholder)
    shingles, shingle_ids = np.unique(entries["shingle"], return_inverse=True)
    order = np.argsort(shingle_ids << 32 | entries["size"])
    entries = entries.take(order)
    shingle_ids = shingle_ids[order]

    starts = find_run_starts(shingle_ids)
    sizes = entries["size"].astype(np.int64)
    doc_freqs = np.add.reduceat(entries["holders"], starts, dtype=np.int64)
    anchors = np.minimum.reduceat(entries["doc_id"], starts)
    is_frequent = doc_freqs > np.diff(starts, append=len(entries))
    is_similar_size = (shingle_ids[:-1] == shingle_ids[1:]) & (
        100 * sizes[:-1] >= percent * sizes[1:]
    )
    is_shared = is_frequent[shingle_ids]
    is_shared[:-1] |= is_similar_size
    is_shared[1:] |= is_similar_size
    is_shared &= entries["holders"] == 1
    outputs = [
        {
            "doc_id": placeholders["doc_id"],
            "n_shingles": placeholders["size"],
            "shingle": placeholders["shingle"],
        },
        {
            "shingle": shingles[is_frequent],
            "holders": doc_freqs[is_frequent],
            "anchor": anchors[is_frequent],
        },
        {
            "doc_id": entries["doc_id"][is_shared],
            "n_shingles": sizes[is_shared],
            "holders": doc_freqs[shingle_ids[is_shared]],
            "anchor": anchors[shingle_ids[is_shared]],
        },
    ]
    return pa.concat_tables(
        map(pa.table, outputs), promote_options="permissive"
    ).combine_chunks()
