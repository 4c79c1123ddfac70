"""Queries for the complete-and-bill job and its intermediate steps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carebill.commands import coverage, dry_run, pricing
from carebill.commands.base import REQUEST_ID, without_repeats
from carebill.plans import upkeep
from carebill.plans.queues import QUEUES
from carebill.queries.trial import DEFAULT_NOW, run_trial_queue, create_trial_store
from carebill.sources.files import read_table
from carebill.sources.store import open_tables


def complete_and_bill(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Process pending billing requests and return the outcome of each."""
    outcomes_df = run_trial_queue(spark, folder, "billing", now).read(
        "billing_outcomes"
    )
    return outcomes_df.select(REQUEST_ID, "reason", "insurer_id", "amount", "message")


def billing_items(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the invoice items inserted by the billing job, with their source request IDs."""
    store = run_trial_queue(spark, folder, "billing", now)
    item_requests_df = store.read("billing_outcomes").select("item_id", REQUEST_ID)
    return item_requests_df.join(store.read("invoice_items"), "item_id")


def billing_invoices(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the invoices table after billing, including new invoices and recomputed totals."""
    return run_trial_queue(spark, folder, "billing", now).read("invoices")


def billing_lines(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the distinct procedure lines after the billing job runs."""
    return (
        run_trial_queue(spark, folder, "billing", now)
        .read("appointment_procedures")
        .distinct()
    )


def catch_up_billing(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Backfill billing for completed, unbilled appointments and report any rejection reasons."""
    store = create_trial_store(spark, folder)
    upkeep.catch_up_billing(store, now)
    return store.read("catch_up_outcomes")


def resolve_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the insurance card and insurer that cover each appointment."""
    return coverage.resolve_coverage(open_tables(spark, folder))


def parse_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the billing payloads into one typed row per array element."""
    return pricing.parse_payload(
        without_repeats(read_table(spark, folder, "billing_requests"))
    )


def price_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each requested procedure at list price, with a running total per request."""
    price_list_df = open_tables(spark, folder).price_list
    return pricing.price_lines(
        parse_payload(spark, folder).drop("bad_integer"), price_list_df
    )


def rejection_summary(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Dry-run the pending requests and count them by job and outcome, including rejection reason."""
    request_dfs = (
        QUEUES[name].read(spark, folder) for name in ("bookings", "billing", "items")
    )
    return dry_run.rejection_summary(open_tables(spark, folder), *request_dfs, now)
