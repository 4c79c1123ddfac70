"""Exact similarity self-join of documents on the Jaccard distance of their word shingles.

Identical shingle sets are deduplicated, then joined with the pivot-based method in ``regions``.
Pivots can't separate documents that are all at distance 1 from them, as unrelated texts are. The
top-level regions therefore come from a lossless prefix filter (Chaudhuri et al., "A Primitive
Operator for Similarity Joins in Data Cleaning", ICDE 2006), which only generates candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from carebill.functions.bitmasks import block_index, is_in_mask, bitmask_agg
from carebill.llm.arrays import RaggedArray, to_struct_array
from carebill.llm.frames import attach, apply_text_udf, run_with_cleanup, sanitize_text
from carebill.llm.holders import count_shared_shingles
from carebill.llm.regions import join_within_regions
from carebill.llm.words import build_shingle_sets
from carebill.operators.components import connected_components
from carebill.operators.joins import skew_safe_join
from carebill.runtime import materialize

# The first filter pass reads a set's lowest hashes: as many as a similar set may lack, plus a margin
# of the set size divided by this value. The filter has no false negatives for any value.
_PREFIX_MARGIN_DIVISOR = 16

_BITMAP_BITS = 2**26


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    region_shingles: int = 2**19,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    A document's shingle set is the distinct ``shingle_words``-word n-grams of its full text, split
    on ASCII whitespace and with A-Z lowercased; a shorter text is one shingle. Two documents are
    linked if their intersection is at least ``percent`` of their union (inclusive). ``n_links``
    counts linked documents, including exact duplicates, and ``component_id`` is the lowest id in
    the connected component. ``region_shingles`` limits the work per task without affecting results.

    Null text or text without words has no shingles and no links. Rows with the same id are one
    document, whose text is chosen by hash if they differ. A row with a null id has no links and a
    null component. Other columns are ignored, and empty input gives an empty result.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be positive and percent between 1 and 100")
    texts_df = docs.select(
        col("doc_id").cast("long"), "text", _text_hash().alias("version")
    )
    return run_with_cleanup(
        docs.sparkSession,
        lambda: _run_similarity_join(texts_df, shingle_words, percent, region_shingles),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row per ``jaccard_join`` component, the one with the lowest id, with all columns.

    Documents without words and rows with a null id are never treated as duplicates and are kept.
    """
    components_df = jaccard_join(docs, shingle_words, percent)
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("version"))
    )
    return (
        docs.select("doc_id", _text_hash().alias("version"), struct("*").alias("row"))
        .withColumn("place", row_number)
        .where("place = 1")
        .join(components_df.where("doc_id = component_id"), "doc_id", "left_semi")
        .select("row.*")
        .union(docs.where("doc_id IS NULL"))
    )


def _run_similarity_join(
    texts_df: DataFrame, shingle_words: int, percent: int, region_shingles: int
) -> DataFrame:
    profiles_df = materialize(_build_shingle_profiles(texts_df, shingle_words, percent))
    unique_docs_df = materialize(
        profiles_df.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(struct("version", "digest", "n_shingles")).alias("chosen"))
        .select("doc_id", "chosen.*")
    )
    distinct_sets_df = materialize(
        unique_docs_df.where("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("doc_id").alias("doc_id"),
            min_by("version", "doc_id").alias("version"),
            count("*").alias("copies"),
        )
    )
    members_df = _assign_initial_regions(
        texts_df, profiles_df, distinct_sets_df, shingle_words, percent, region_shingles
    )
    links_df = materialize(join_within_regions(members_df, percent, region_shingles))

    edges_df = links_df.where("doc_id != linked_to").select(
        greatest("doc_id", "linked_to").alias("high"),
        least("doc_id", "linked_to").alias("low"),
    )
    roots_df = connected_components(edges_df).select(col("high").alias("doc_id"), "low")
    set_results_df = (
        distinct_sets_df.join(roots_df, "doc_id", "left")
        .join(
            links_df.groupBy("doc_id").agg(F.sum("links").alias("links")),
            "doc_id",
            "left",
        )
        .select(
            "digest",
            coalesce("low", "doc_id").alias("root"),
            (zeroifnull("links") + col("copies") - 1).alias("links"),
        )
    )
    null_id_df = profiles_df.where("doc_id IS NULL").select("doc_id", "n_shingles")
    result_df = skew_safe_join(unique_docs_df, set_results_df, ["digest"]).unionByName(
        null_id_df, True
    )
    return result_df.select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        zeroifnull("links").alias("n_links"),
    )


def _build_shingle_profiles(
    texts_df: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Replace each text with its shingle set's 128-bit ``digest``, size and prefix ``shingles``."""

    def compute_profiles(texts: pa.Array) -> pa.StructArray:
        sets = build_shingle_sets(texts, shingle_words)
        return to_struct_array(
            digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            n_shingles=sets.sizes,
            shingles=sets.heads(
                np.minimum(_prefix_length(sets.sizes, percent), sets.sizes)
            ).to_bytes(),
        )

    schema = "digest binary, n_shingles long, shingles binary"
    profile_col = apply_text_udf(texts_df.sparkSession, compute_profiles, schema)
    return attach(texts_df, profile_col, ["digest", "n_shingles", "shingles"]).drop(
        "text"
    )


def _prefix_length(n_shingles: np.ndarray | int, percent: int) -> np.ndarray | int:
    return (
        n_shingles * (100 - percent) // 100
        + (n_shingles + _PREFIX_MARGIN_DIVISOR - 1) // _PREFIX_MARGIN_DIVISOR
    )


def _assign_initial_regions(
    texts_df: DataFrame,
    profiles_df: DataFrame,
    distinct_sets_df: DataFrame,
    shingle_words: int,
    percent: int,
    shingles_per_task: int,
) -> DataFrame:
    """Assign sets to regions so that every linked pair shares at least one region.

    The prefix filter runs twice. The first pass uses only the lowest hashes to cheaply prune sets
    that are mostly unique. The second uses the full remaining sets to also prune those that share
    only boilerplate.
    """
    join_keys = ["doc_id", "version"]
    min_overlap = expr(f"(n_shingles * {percent} + 99) DIV 100")
    prefixes_df = profiles_df.join(distinct_sets_df, join_keys, "left_semi")
    shared_df = count_shared_shingles(
        prefixes_df,
        _prefix_length(_total(distinct_sets_df), percent),
        percent,
        shingles_per_task,
    )
    prefix_anchors_df = _select_anchors(
        shared_df, ceil(min_overlap / _PREFIX_MARGIN_DIVISOR)
    )
    candidates_df = materialize(
        distinct_sets_df.join(prefix_anchors_df, "doc_id", "left_semi")
    )

    def build_packed_sets(texts: pa.Array) -> pa.Array:
        return build_shingle_sets(texts, shingle_words).to_bytes()

    @arrow_udf("array<long>")
    def unpack_shingles(packed: pa.Array) -> pa.Array:
        return RaggedArray.from_bytes(packed, np.int64).to_arrow()

    shingles = apply_text_udf(texts_df.sparkSession, build_packed_sets, "binary").alias(
        "shingles"
    )
    candidate_texts_df = (
        _prefilter_by_bitmap(texts_df, candidates_df)
        .dropDuplicates(join_keys)
        .join(candidates_df, join_keys)
    )
    sets_df = materialize(
        candidate_texts_df.select("doc_id", "copies", "n_shingles", shingles)
    )
    anchors_df = _select_anchors(
        count_shared_shingles(
            sets_df, _total(candidates_df), percent, shingles_per_task
        ),
        min_overlap,
    )
    anchored_df = sets_df.join(materialize(anchors_df), "doc_id")
    anchored_df = anchored_df.withColumn("shingles", unpack_shingles("shingles"))
    return anchored_df.select(
        "*", posexplode("anchors").alias("place", "anchor")
    ).select(
        col("anchor").cast("string").alias("region"),
        "doc_id",
        "copies",
        "shingles",
        F.slice("anchors", 1, col("place")).alias("earlier"),
    )


def _total(sets_df: DataFrame) -> int:
    return sets_df.agg(F.sum("n_shingles")).first()[0] or 0


def _select_anchors(shared_df: DataFrame, min_overlap: Column) -> DataFrame:
    """Return the sorted ``anchors`` of each set that may share ``min_overlap`` shingles with another.

    Such sets still share a shingle after dropping their ``min_overlap - 1`` most frequent ones. A
    shingle's anchor is the lowest id containing it, so they also share an anchor, and
    near-duplicates have few distinct anchors.
    """
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "anchor")
    return (
        shared_df.withColumn("reached", F.sum("count").over(frequency_window))
        .where(col("reached") >= min_overlap)
        .groupBy("doc_id")
        .agg(sort_array(collect_set("anchor")).alias("anchors"))
    )


def _prefilter_by_bitmap(texts_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Filter texts against a broadcast bitmap of candidate ids before they are shuffled.

    The bitmap has a fixed size. With more candidates than bits, it loses selectivity but stays correct.
    """
    bit = pmod("doc_id", lit(_BITMAP_BITS))
    bitmap_df = candidates_df.groupBy(block_index(bit).alias("block")).agg(
        bitmask_agg(bit).alias("mask")
    )
    keyed_df = texts_df.withColumns({"bit": bit, "block": block_index(bit)})
    return keyed_df.join(broadcast(bitmap_df), "block").where(is_in_mask("bit", "mask"))


def _text_hash() -> Column:
    return xxhash64(sanitize_text())
