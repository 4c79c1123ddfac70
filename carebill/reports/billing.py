"""Billing reports. Amounts are always computed from invoice items, never from stored totals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    collate,
    count,
    count_distinct,
    datediff,
    explode,
    grouping,
    lag,
    lead,
    lit,
    sequence,
    when,
    year,
    zeroifnull,
)

from carebill.commands.coverage import preferred_coverage_value
from carebill.commands.invoices import with_item_totals
from carebill.functions.bitmasks import block_index, count_distinct_in_block
from carebill.functions.calendar import date_literal, month_number, month_of
from carebill.functions.money import zero_if_null, total
from carebill.functions.status import has_status
from carebill.operators.joins import skew_safe_join
from carebill.operators.ordering import running_sums
from carebill.schema import CANCELLED, PENDING, TOTAL
from carebill.tables import Tables

MONTH_KEY = ("insurer_id", "billing_month")

# Aging bucket labels for pending invoices, keyed by inclusive upper bound in days.
AGING_BUCKETS = {30: "0-30", 60: "31-60", 90: "61-90"}

# Revenue report levels, indexed by how many of the two grouping columns are rolled up.
REVENUE_LEVELS = ["doctor", "specialty", "total"]


def invoice_months(db: Tables) -> DataFrame:
    """Return ``(invoice_id, insurer_id, billing_month)`` for known insurers' invoices, in any status."""
    matched_df = db.invoices.join(db.insurers, "insurer_id", "left_semi")
    return matched_df.select(
        "invoice_id", "insurer_id", month_of("issued_on").alias("billing_month")
    )


def items_by_insurer(db: Tables) -> DataFrame:
    """Return items with their invoice's ``insurer_id`` and ``issued_on``, excluding null insurers."""
    invoices_df = db.invoices.select("invoice_id", "insurer_id", "issued_on")
    return db.invoice_items.join(
        invoices_df.where("insurer_id IS NOT NULL"), "invoice_id"
    )


def monthly_billing(db: Tables) -> DataFrame:
    """Return ``(insurer_id, insurer, billing_month, billed_appointments, billed_total)``.

    There is a row for every month in which an insurer has an invoice, including cancelled or empty
    ones. The month is null for undated invoices and for insurers with no invoices.
    """
    # A left join from invoices could not split the skewed partition of an invoice with many items.
    # Use an inner join instead, and union the invoices back in as rows with a null amount.
    invoices_df = invoice_months(db)
    monthly_df = (
        db.invoice_items.join(invoices_df, "invoice_id")
        .unionByName(invoices_df, allowMissingColumns=True)
        .groupBy(*MONTH_KEY, block_index("appointment_id"))
        .agg(
            count_distinct_in_block("appointment_id").alias("visits"),
            F.sum("amount").alias("amount"),
        )
        .groupBy(*MONTH_KEY)
        .agg(F.sum("visits").alias("visits"), F.sum("amount").alias("amount"))
    )
    return db.insurers.join(monthly_df, "insurer_id", "left").select(
        "insurer_id",
        col("name").alias("insurer"),
        "billing_month",
        zeroifnull("visits").alias("billed_appointments"),
        zero_if_null("amount").alias("billed_total"),
    )


def sort_billing_report(report_df: DataFrame) -> DataFrame:
    """Sort the monthly report by insurer name, using Unicode collation for accents, then month."""
    name_order = collate("insurer", "UNICODE").asc_nulls_last()
    return report_df.orderBy(name_order, asc_nulls_last("billing_month"), "insurer_id")


def billing_trend(db: Tables) -> DataFrame:
    """Return each insurer's ``billed_total``, ``monthly_change`` and ``year_to_date`` per month.

    Missing months between an insurer's first and last invoice are filled with 0.00. The window
    partitions contain one row per month.
    """
    insurer_window = Window.partitionBy("insurer_id").orderBy("billing_month")
    ytd_window = Window.partitionBy("insurer_id", year("billing_month")).orderBy(
        "billing_month"
    )
    month_index = month_number("billing_month")
    gap_months = zeroifnull(lead(month_index).over(insurer_window) - month_index - 1)
    monthly_df = (
        with_item_totals(
            invoice_months(db).where("billing_month IS NOT NULL"), db.invoice_items
        )
        .groupBy(*MONTH_KEY)
        .agg(F.sum("item_total").alias("amount"))
        .withColumn("gap", gap_months)
        .withColumn("later", explode(sequence(lit(0), "gap")))
        .select(
            "insurer_id",
            add_months("billing_month", "later").alias("billing_month"),
            zero_if_null(when(col("later") == 0, col("amount"))).alias("billed_total"),
        )
    )
    billed_total = col("billed_total")
    return monthly_df.withColumns(
        {
            "monthly_change": (
                billed_total - lag(billed_total).over(insurer_window)
            ).cast(TOTAL),
            "year_to_date": F.sum(billed_total).over(ytd_window).cast(TOTAL),
        }
    )


def receivables_aging(db: Tables, today: date) -> DataFrame:
    """Return the amount due on pending invoices per insurer and aging bucket."""
    age_days = datediff(date_literal(today), "issued_on")
    bucket = when(age_days.isNull(), "undated")
    for max_days, label in AGING_BUCKETS.items():
        bucket = bucket.when(age_days <= max_days, label)
    return (
        with_item_totals(db.invoices.where(has_status(PENDING)), db.invoice_items)
        .groupBy(
            "insurer_id",
            bucket.otherwise(f"over_{max(AGING_BUCKETS)}").alias("age_band"),
        )
        .agg(
            count("*").alias("invoice_count"),
            total("item_total").alias("amount_due"),
            F.min("issued_on").alias("oldest_issued_on"),
        )
    )


def revenue_by_specialty(db: Tables) -> DataFrame:
    """Roll up item count, patient count and billed amount by ``level``: doctor, specialty and total.

    Items on cancelled invoices are excluded. The grand total row is present even if nothing was billed.
    """
    non_cancelled_df = db.invoices.where(~col("status").eqNullSafe(CANCELLED))
    rollup_level = grouping("specialty") + grouping("doctor_id")
    rollup_df = (
        db.invoice_items.join(non_cancelled_df, "invoice_id", "left_semi")
        .join(db.appointments, "appointment_id")
        .join(db.doctors, "doctor_id")
        .rollup("specialty", "doctor_id")
        .agg(
            lit(REVENUE_LEVELS)[rollup_level].alias("level"),
            count("*").alias("items"),
            count_distinct("patient_id").alias("patients"),
            F.sum("amount").alias("amount"),
        )
    )
    zero_total_df = rollup_df.sparkSession.sql(
        "SELECT 'total' AS level, 0L AS items, 0L AS patients"
    )
    return (
        rollup_df.unionByName(zero_total_df, allowMissingColumns=True)
        .groupBy("level", "specialty", "doctor_id")
        .agg(
            F.sum("items").alias("item_count"),
            F.sum("patients").alias("patient_count"),
            total("amount").alias("billed_total"),
        )
    )


def invoice_statements(db: Tables) -> DataFrame:
    """Return the numbered lines of pending invoices, with patient, card and a running total.

    Items are kept even if their appointment, patient or card is missing. Rows are returned in
    statement order, and a large invoice is split across as many partitions as needed.
    """
    invoice_keys = ["insurer_id", "invoice_id"]
    coverage_keys = ["patient_id", "insurer_id"]
    detail_cols = ["item_id", "starts_at", "patient", "card_no", "amount"]
    pending_df = db.invoices.where(has_status(PENDING)).select(*invoice_keys)
    cards_df = db.coverages.groupBy(*coverage_keys).agg(
        preferred_coverage_value("card_no").alias("card_no")
    )
    items_df = (
        db.invoice_items.join(
            pending_df.join(db.insurers, "insurer_id", "left_semi"), "invoice_id"
        )
        .join(db.appointments, "appointment_id", "left")
        .join(
            db.patients.selectExpr("patient_id", "name AS patient"),
            "patient_id",
            "left",
        )
    )
    lines_df = running_sums(
        skew_safe_join(items_df, cards_df, coverage_keys).select(
            *invoice_keys, *detail_cols
        ),
        group=invoice_keys,
        order=[asc_nulls_last("starts_at"), "item_id"],
        sums={"line_no": lit(1), "running_total": col("amount")},
    )
    return lines_df.select(
        *invoice_keys,
        col("line_no").cast("int"),
        *detail_cols,
        col("running_total").cast(TOTAL),
    ).sortWithinPartitions(*invoice_keys, "line_no")
