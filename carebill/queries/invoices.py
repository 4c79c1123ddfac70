"""Queries for manual billing entries: items, invoices, payments and procedure lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, struct, to_date

from carebill.commands.base import REQUEST_ID
from carebill.commands.edits import StatusUpdate
from carebill.commands.items import ItemAdmission, summarize_accepted_items
from carebill.functions.status import has_status
from carebill.plans.queues import QUEUES
from carebill.plans.requests import apply_requests
from carebill.plans.upkeep import refresh_monthly_billing, repair_invoice_totals
from carebill.queries.trial import DEFAULT_NOW, run_trial_queue, create_trial_store
from carebill.reports.billing import MONTH_KEY
from carebill.schema import PAID


def admit_invoice_items(spark: SparkSession, folder: str) -> DataFrame:
    """Validate manually entered items: only completed appointments are billed, and only once."""
    outcomes_df = run_trial_queue(spark, folder, "items").read("item_outcomes")
    return outcomes_df.select(col(REQUEST_ID).alias("action_id"), "reason", "item_id")


def update_invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return invoice totals after adding valid items; only invoices with a new item change."""
    snapshot = run_trial_queue(spark, folder, "items")
    return summarize_accepted_items(
        snapshot.read("invoices"), snapshot.read("item_outcomes")
    )


def recompute_invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invoices table with every total recomputed as the sum of its items."""
    store = create_trial_store(spark, folder)
    repair_invoice_totals(store)
    return store.read("invoices")


def monthly_billing_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Add new items and compare the stored monthly report before and after its refresh."""
    store = create_trial_store(spark, folder)

    def read_report(prefix: str) -> DataFrame:
        return store.read("monthly_billing").select(
            struct(*MONTH_KEY).alias("month"),
            col("billed_appointments").alias(f"{prefix}_appointments"),
            col("billed_total").alias(f"{prefix}_total"),
        )

    refresh_monthly_billing(store)
    apply_requests(store, ItemAdmission(), QUEUES["items"].read(spark, folder))
    stale_df = read_report("stale")
    refresh_monthly_billing(store)
    return (
        stale_df.join(read_report("fresh"), "month")
        .select("month.*", "*")
        .drop("month")
    )


def append_with_defaults(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the invoices table after staff inserts, using defaults for omitted columns."""
    return run_trial_queue(spark, folder, "new-invoices", now).read("invoices")


def settle_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Apply staff status updates to invoices and add the payment date and days to pay."""
    command = StatusUpdate("invoices")
    snapshot = run_trial_queue(spark, folder, "invoice-statuses")
    payments_df = (
        command.deciding(snapshot.read(command.outcomes_dataset))
        .where(has_status(PAID))
        .select("invoice_id", to_date("logged_at").alias("paid_on"))
    )
    return (
        snapshot.read("invoices")
        .join(payments_df, "invoice_id", "left")
        .withColumn("days_to_pay", datediff("paid_on", "issued_on"))
        .drop("issued_on")
    )


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the entered procedure lines that don't exist yet and return all distinct lines.

    ``carebill.load_rows`` provides the same kind of load for any table and also accepts literal rows.
    """
    return (
        run_trial_queue(spark, folder, "missing-lines")
        .read("appointment_procedures")
        .distinct()
    )


def upsert_procedure_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the entered procedure lines, keeping the latest quantity, and return all distinct lines."""
    return (
        run_trial_queue(spark, folder, "merged-lines")
        .read("appointment_procedures")
        .distinct()
    )
