"""Helpers for checkpointing intermediate results and running independent actions concurrently."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from carebill.filesystem import TempDirectory

Item = TypeVar("Item")
Result = TypeVar("Result")

_scratch_scope: ContextVar[list[TempDirectory] | None] = ContextVar(
    "scratch_scope", default=None
)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="carebill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new scratch path under the checkpoint directory."""
    temp_dir = TempDirectory(spark, checkpoint_root(spark), label)
    tracked_dirs = _scratch_scope.get()
    if tracked_dirs is not None:
        tracked_dirs.append(temp_dir)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove scratch directories created in the block, so long-running jobs don't leak them."""
    tracked_dirs: list[TempDirectory] = []
    token = _scratch_scope.set(tracked_dirs)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for temp_dir in tracked_dirs:
            temp_dir.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in the checkpoint directory and read them back.

    Downstream queries then see the same rows even after executor loss, benefit from column
    pruning, and plan joins from the actual size. Pass ``spark`` to read the result in a different
    session, for example outside a streaming query's own.
    """
    spark = spark or rows.sparkSession
    path = scratch_folder(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return list(map_concurrently(dfs[0].sparkSession, materialize, dfs).values())


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from the input files without running a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``func`` to a small number of items, one thread each, so their Spark jobs overlap."""
    items = list(items)
    if len(items) < 2:
        return {item: func(item) for item in items}
    with ThreadPoolExecutor(len(items)) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run a few independent jobs concurrently and return their results in order."""
    return list(map_concurrently(spark, lambda job: job(), jobs).values())
