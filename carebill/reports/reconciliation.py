"""Reconciliation reports for billing data that is inconsistent or violates the billing rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit

from carebill.commands.catch_up import filter_unbilled_tables
from carebill.commands.coverage import with_primary_coverage
from carebill.commands.invoices import with_item_totals
from carebill.functions.calendar import date_literal
from carebill.functions.money import WIDE_TOTAL_TYPE, zero_if_null
from carebill.functions.reasons import first_failure_reason
from carebill.operators.joins import skew_safe_join
from carebill.reports.procedures import list_price_totals
from carebill.schema import COMPLETED
from carebill.tables import Tables

FINDING_CONDITIONS = {
    "NO_APPOINTMENT": "has_appointment IS NULL",
    "NO_INVOICE": "has_invoice IS NULL",
    "NOT_COMPLETED": f"status IS DISTINCT FROM '{COMPLETED}'",
    "NO_VALID_COVERAGE": "expected_insurer_id IS NULL",
    "OTHER_INSURER": "billed_insurer_id IS DISTINCT FROM expected_insurer_id",
}


def invoice_total_drift(db: Tables) -> DataFrame:
    """Return invoices whose stored total is null or differs from the sum of their items."""
    return (
        with_item_totals(db.invoices, db.invoice_items)
        .where("total IS DISTINCT FROM item_total")
        .selectExpr(
            "invoice_id",
            "insurer_id",
            "item_count",
            "total AS stored_total",
            "item_total",
            "total - item_total AS drift",
        )
    )


def unbilled_appointments(db: Tables, today: date) -> DataFrame:
    """Return completed appointments with no invoice item, with their age in days and list value."""
    unbilled = filter_unbilled_tables(db)
    return unbilled.appointments.join(
        list_price_totals(unbilled), "appointment_id", "left"
    ).select(
        "appointment_id",
        "patient_id",
        datediff(date_literal(today), "starts_at").alias("days_waiting"),
        zero_if_null("list_value", WIDE_TOTAL_TYPE).alias("list_value"),
    )


def item_price_reconciliation(db: Tables) -> DataFrame:
    """Return items whose amount is null or differs from their appointment's current list value."""
    difference = (
        (col("amount") - col("list_value")).cast(WIDE_TOTAL_TYPE).alias("difference")
    )
    return (
        skew_safe_join(db.invoice_items, list_price_totals(db), ["appointment_id"])
        .withColumn("list_value", zero_if_null("list_value", WIDE_TOTAL_TYPE))
        .where("amount IS DISTINCT FROM list_value")
        .select("item_id", "appointment_id", "amount", "list_value", difference)
    )


def billed_item_audit(db: Tables) -> DataFrame:
    """Return stored items that billing would not produce today, each with its first ``finding``."""
    invoices = db.invoices.selectExpr(
        "invoice_id", "insurer_id AS billed_insurer_id", "true AS has_invoice"
    )
    appointments = db.appointments.withColumn("has_appointment", lit(True))
    items = db.invoice_items.join(invoices, "invoice_id", "left")
    return (
        with_primary_coverage(db, items.join(appointments, "appointment_id", "left"))
        .withColumnRenamed("insurer_id", "expected_insurer_id")
        .withColumn("finding", first_failure_reason(FINDING_CONDITIONS))
        .where("finding IS NOT NULL")
        .select(
            "item_id", "finding", "billed_insurer_id", "expected_insurer_id", "amount"
        )
    )
