"""Queries that run the streaming jobs by replaying a stored feed in several micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from carebill.commands.base import REQUEST_ID
from carebill.commands.items import summarize_accepted_items
from carebill.queries.trial import DEFAULT_NOW, create_trial_store
from carebill.sources.files import read_table
from carebill.sources.store import Snapshot, Store
from carebill.streaming import reports, requests
from carebill.streaming.feeds import replay

StreamJob = Callable[[Store, DataFrame, str], DataStreamWriter]


def stream_bookings(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Process booking requests as a stream and return each request's outcome."""
    job = partial(requests.stream_bookings, clock=lambda: now)
    return (
        _run_stream_job(spark, folder, "booking_requests", job)
        .read("booking_outcomes")
        .drop("message")
    )


def stream_billing(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Complete and bill appointments from the request stream and return each request's outcome."""
    job = partial(requests.stream_billing, clock=lambda: now)
    return (
        _run_stream_job(spark, folder, "billing_requests", job)
        .read("billing_outcomes")
        .drop("message")
    )


def stream_invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Validate items as they arrive and return each invoice's new item count and total."""
    snapshot = _run_stream_job(
        spark, folder, "staff_actions", requests.stream_invoice_items
    )
    return summarize_accepted_items(
        snapshot.read("invoices"), snapshot.read("item_outcomes")
    )


def stream_agenda(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored agenda after applying the stream of staff status updates."""
    snapshot = _run_stream_job(spark, folder, "staff_actions", reports.stream_agenda)
    return snapshot.read(reports.LIVE_AGENDA).drop(REQUEST_ID)


def stream_monthly_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Build the monthly billing report incrementally from the stream of invoice items."""
    snapshot = _run_stream_job(
        spark, folder, "invoice_items", reports.stream_monthly_billing
    )
    return snapshot.read(reports.LIVE_MONTHLY_BILLING)


def stream_denied_access(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly windows in which a user attempted unauthorized statements."""
    snapshot = _run_stream_job(
        spark, folder, "staff_actions", reports.stream_denied_access
    )
    denied_df = snapshot.read(reports.HOURLY_ACCESS).where("denied_count > 0")
    return denied_df.select("user_name", "hour_start", "action_count", "denied_count")


def stream_booking_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Count booking requests per specialty over a one-day sliding window."""
    snapshot = _run_stream_job(
        spark, folder, "booking_requests", reports.stream_booking_demand
    )
    return snapshot.read(reports.BOOKING_DEMAND)


def _run_stream_job(
    spark: SparkSession, folder: str, feed: str, job: StreamJob
) -> Snapshot:
    store = create_trial_store(spark, folder)
    replay(read_table(spark, folder, feed), feed, partial(job, store))
    return store.snapshot()
