"""Helpers for running a job in a temporary store without modifying the source tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from carebill.plans.queues import QUEUES
from carebill.plans.requests import apply_requests
from carebill.runtime import scratch_folder
from carebill.sources.store import Snapshot, Store

# Default as-of timestamp for queries.
DEFAULT_NOW = datetime(2026, 3, 25, 12)

# As-of timestamp and feed name prefix for the next batch, one week later.
NEXT_NOW = datetime(2026, 4, 1, 12)
NEXT_FEED_PREFIX = "next_"


def create_trial_store(spark: SparkSession, folder: str) -> Store:
    """Create a temporary store initialized from the tables in ``folder``."""
    return Store(spark, scratch_folder(spark, "store")).attach(folder)


def run_trial_queue(
    spark: SparkSession, folder: str, queue_name: str, now: datetime = DEFAULT_NOW
) -> Snapshot:
    """Apply one queue's requests from ``folder`` to a temporary store and return its snapshot."""
    store = create_trial_store(spark, folder)
    apply_requests(
        store, QUEUES[queue_name].command(now), QUEUES[queue_name].read(spark, folder)
    )
    return store.snapshot()
