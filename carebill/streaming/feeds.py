"""Helpers for streaming a feed from an inbox folder and for replaying a stored feed."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from carebill.filesystem import HadoopPath
from carebill.runtime import map_concurrently, scratch_folder, scratch_scope
from carebill.schema import TABLES_AND_FEEDS


def read_inbox(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream the Parquet files that arrive under ``folder``, using the schema of feed ``name``.

    Each micro-batch reads all pending files. Splitting them by size or age could process a request
    after one with a higher id, changing which of two conflicting requests succeeds.
    """
    reader = spark.readStream.schema(TABLES_AND_FEEDS[name].schema).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(str(folder))


def foreach_batch_writer(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch(df, batch_id)`` at least once per micro-batch."""
    return stream_df.writeStream.option(
        "checkpointLocation", str(checkpoint)
    ).foreachBatch(process_batch)


def replay(
    df: DataFrame,
    name: str,
    job: Callable[[DataFrame, str], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Run ``job(stream, checkpoint)`` on a stored feed, in roughly equal batches in arrival order.

    Use this to test a streaming job on historical data. Rows are passed through unchanged. Each
    batch is moved into the inbox as a single folder, so the stream never sees a partial batch.
    """
    spark = df.sparkSession
    batch_dfs = _split_by_arrival(df, TABLES_AND_FEEDS[name].id_column, num_batches)
    batch_ids = range(len(batch_dfs))
    with scratch_scope():
        work_dir = scratch_folder(spark, "replay")
        map_concurrently(
            spark,
            lambda i: batch_dfs[i].write.parquet(f"{work_dir}/waiting/{i}"),
            batch_ids,
        )
        HadoopPath(spark, f"{work_dir}/inbox").make_folder()
        stream_df = read_inbox(spark, f"{work_dir}/inbox", name)
        query = job(stream_df, f"{work_dir}/checkpoint").start()
        try:
            for batch_id in batch_ids:
                HadoopPath(spark, f"{work_dir}/waiting/{batch_id}").move_to(
                    f"{work_dir}/inbox/{batch_id}"
                )
                query.processAllAvailable()
        finally:
            query.stop()


def _split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into consecutive ranges of ``arrival_col`` at approximate quantiles."""
    quantiles = df.approxQuantile(
        arrival_col, [i / num_batches for i in range(1, num_batches)], 0.01
    )
    if not quantiles:
        return [df]
    arrival_id = col(arrival_col)
    bounds = [int(quantile) for quantile in quantiles]
    inner_conds = (
        (arrival_id > low) & (arrival_id <= high) for low, high in pairwise(bounds)
    )
    return [
        df.where(cond)
        for cond in (arrival_id <= bounds[0], *inner_conds, arrival_id > bounds[-1])
    ]
