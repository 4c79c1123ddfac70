"""DataFrame utilities shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)

from carebill.functions.bitmasks import block_index, is_in_mask, bitmask_agg
from carebill.llm.arrays import spans
from carebill.operators.joins import skew_safe_join
from carebill.runtime import materialize, scratch_folder, scratch_scope

# Maximum text processed in Python at a time (plus one document), regardless of Spark's batch size.
SLICE_BYTES = 2 * 1024 * 1024

# Broadcast threshold, in bitmasks of 64 ids each. This many use about 100 MB per executor.
MAX_BROADCAST_MASKS = 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(col_name: str = "text") -> Column:
    """Return the column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def attach(df: DataFrame, struct_col: Column, col_names: Sequence[str]) -> DataFrame:
    """Add the fields of ``struct_col`` as ``col_names``, replacing existing columns of those names.

    The struct is expanded with a generator so that a downstream filter can't make Spark recompute it.
    """
    other_cols = (
        col("`" + name.replace("`", "``") + "`") for name in df.drop(*col_names).columns
    )
    return df.select(*other_cols, inline(array(struct_col)).alias(*col_names))


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to slices of the sanitized ``text`` column, giving a ``return_type`` column."""
    add_package_to_worker_path(spark)

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in _iter_slices(texts, SLICE_BYTES)]
        )

    return text_udf(sanitize_text())


def map_document_slices(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of the documents and return the resulting rows."""
    add_package_to_worker_path(docs.sparkSession)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                func(batch[row_slice])
                for row_slice in _iter_slices(batch["text"], slice_bytes)
            )

    return docs.withColumn("text", sanitize_text()).mapInArrow(map_batches, schema)


def flag_listed_ids(
    docs: DataFrame, ids: DataFrame, max_masks: int = MAX_BROADCAST_MASKS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``text`` with ``listed``, true if the id is in ``ids``.

    The ids are packed into bitmasks. Up to ``max_masks`` are broadcast to avoid shuffling the text;
    above that, a shuffle join gives the same result. A null id is never listed.
    """
    doc_id = col("doc_id").cast("long")
    block = block_index("doc_id").alias("block")
    masks = materialize(
        ids.select(doc_id).groupBy(block).agg(bitmask_agg("doc_id").alias("mask"))
    )
    if masks.count() <= max_masks:
        masks = broadcast(masks)
    joined_df = skew_safe_join(
        docs.select(doc_id, "text").select("*", block), masks, ["block"]
    )
    return joined_df.select(
        "doc_id", "text", is_in_mask("doc_id", "mask").alias("listed")
    )


def run_with_cleanup(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Run a job with several materialized steps, keeping only its final result on disk.

    Each step's shuffle files are deleted as soon as its table is written, so they don't accumulate.
    """
    result_path = scratch_folder(spark, "result")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope():
            result_df = job()
            result_df.write.parquet(result_path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(result_df.schema).parquet(result_path)


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the package to the local Python workers' ``PYTHONPATH`` so it needn't be installed.

    Remote workers need it installed or shipped with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def _iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    return (
        slice(*span) for span in spans(pc.binary_length(texts).to_numpy(), slice_bytes)
    )
