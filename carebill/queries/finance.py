"""Billing, receivables and reconciliation reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carebill.plans.upkeep import refresh_monthly_billing, write_statements
from carebill.queries.trial import DEFAULT_NOW, create_trial_store
from carebill.reports import billing, patients, procedures, reconciliation
from carebill.sources.store import open_tables


def monthly_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the report of billed appointment counts and amounts per insurer and month."""
    store = create_trial_store(spark, folder)
    refresh_monthly_billing(store)
    return billing.sort_billing_report(store.read("monthly_billing"))


def invoice_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Write itemized statements for pending invoices, partitioned by insurer."""
    store = create_trial_store(spark, folder)
    write_statements(store)
    return store.read("statements").selectExpr("insurer_id", "* EXCEPT (insurer_id)")


def billing_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly billing per insurer with month-over-month change and year-to-date total."""
    return billing.billing_trend(open_tables(spark, folder))


def receivables_aging(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return each insurer's outstanding balance, bucketed by pending invoice age."""
    return billing.receivables_aging(open_tables(spark, folder), now)


def revenue_by_specialty(spark: SparkSession, folder: str) -> DataFrame:
    """Return billed amounts per doctor, with subtotals per specialty and a grand total."""
    return billing.revenue_by_specialty(open_tables(spark, folder))


def insurer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count each insurer's cardholders, their completed visits and the visits billed to it."""
    return patients.insurer_activity(open_tables(spark, folder))


def invoice_item_details(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each item's amount across its appointment's procedures, exact to the cent."""
    return procedures.invoice_item_details(open_tables(spark, folder))


def top_procedures_by_insurer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten procedures by list value among appointments billed to each insurer."""
    return procedures.top_procedures_by_insurer(open_tables(spark, folder))


def procedure_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequently co-occurring procedure pairs as candidates for bundled pricing."""
    return procedures.procedure_pairs(open_tables(spark, folder))


def invoice_total_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find invoices whose stored total differs from the sum of their items."""
    return reconciliation.invoice_total_drift(open_tables(spark, folder))


def unbilled_appointments(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return completed, unbilled appointments with their value at list price."""
    return reconciliation.unbilled_appointments(open_tables(spark, folder), now)


def item_price_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find items whose amount differs from their appointment's total at current list prices."""
    return reconciliation.item_price_reconciliation(open_tables(spark, folder))


def billed_item_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored invoice items that violate the current billing rules."""
    return reconciliation.billed_item_audit(open_tables(spark, folder))
