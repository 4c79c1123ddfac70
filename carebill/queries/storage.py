"""Queries for the initial load, table copies and the daily close."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carebill.plans import close, load, merge
from carebill.plans.upkeep import align_counters, stored_counters
from carebill.quality.profile import profile_columns
from carebill.queries.trial import (
    DEFAULT_NOW,
    NEXT_NOW,
    NEXT_FEED_PREFIX,
    run_trial_queue,
    create_trial_store,
)
from carebill.runtime import scratch_folder
from carebill.sources.files import read_tables, write_tables


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the nine tables into an empty store, and count the rows loaded and rejected."""
    return load.initial_load(spark, folder, scratch_folder(spark, "store"))


def daily_close(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Apply all pending requests and return control totals for the resulting tables."""
    store = close.daily_close(spark, folder, scratch_folder(spark, "store"), now)
    return close.control_totals(store.tables())


def second_daily_close(
    spark: SparkSession,
    folder: str,
    first: datetime = DEFAULT_NOW,
    now: datetime = NEXT_NOW,
) -> DataFrame:
    """Run two consecutive daily closes and return each request's outcome for the second batch."""
    store_path = scratch_folder(spark, "store")
    close.daily_close(spark, folder, store_path, first)
    snapshot = close.daily_close(
        spark, folder, store_path, now, NEXT_FEED_PREFIX
    ).snapshot()
    return close.close_outcomes(
        snapshot, close.read_feeds(spark, folder, NEXT_FEED_PREFIX), now
    )


def apply_staff_actions(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Apply the full statement log in order, enforcing grants and constraints."""
    outcomes_df = run_trial_queue(spark, folder, "statements", now).read(
        "statement_outcomes"
    )
    return outcomes_df.toDF("action_id", "outcome", "new_id")


def merge_duplicate_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Merge duplicate patients and count each surviving record's cards and appointments."""
    store = create_trial_store(spark, folder)
    merge.merge_duplicate_patients(store)
    return merge.merged_patients(store.snapshot())


def table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the nine tables and profile the copy to show that the round trip is lossless."""
    copy_path = scratch_folder(spark, "copy")
    write_tables(read_tables(spark, folder, verify=True), copy_path)
    return profile_columns(read_tables(spark, copy_path))


def id_high_water(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the ID counters with each table's high-water mark and return them."""
    store = create_trial_store(spark, folder)
    align_counters(store)
    return stored_counters(store.snapshot())
