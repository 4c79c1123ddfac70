"""Backfill billing for completed appointments that were never invoiced.

Staff can set ``COMPLETED`` with a direct status update. ``complete_and_bill`` then rejects the
appointment, so it would never be invoiced unless its item were entered manually.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from carebill.commands.coverage import with_primary_coverage
from carebill.commands.invoices import get_or_create_invoices
from carebill.functions.money import exceeds_max_amount
from carebill.functions.reasons import first_failure_reason, is_accepted
from carebill.functions.status import has_status
from carebill.operators.joins import (
    add_membership_flag,
    skew_safe_join,
    prefilter_by_keys,
)
from carebill.operators.ordering import assign_ids
from carebill.runtime import materialize
from carebill.schema import AMOUNT, COMPLETED
from carebill.tables import Tables


def filter_unbilled_tables(db: Tables) -> Tables:
    """Filter ``db`` to completed, unbilled appointments and their deduplicated procedure lines."""
    join_keys = ["appointment_id"]
    completed = db.appointments.where(has_status(COMPLETED)).select(
        *join_keys, "patient_id", "starts_at"
    )
    flagged = add_membership_flag(
        completed, db.invoice_items.select(*join_keys).distinct(), "billed"
    )
    unbilled = materialize(flagged.where("NOT billed").drop("billed"))
    lines = skew_safe_join(
        db.appointment_procedures.distinct(), unbilled, join_keys, "left_semi"
    )
    return db.replace(appointments=unbilled, appointment_procedures=lines)


def compute_catch_up_outcomes(db: Tables, today: date) -> DataFrame:
    """Charge each unbilled appointment's stored lines at list price, in ``appointment_id`` order.

    Returns ``(appointment_id, reason, insurer_id, amount, invoice_id, opened, item_id)``. Coverage
    and invoice are selected as in ``complete_and_bill``, and ``opened`` flags a new invoice. The
    per-request procedure limit does not apply to stored lines.
    """
    validated = materialize(_validate_appointments(filter_unbilled_tables(db)))
    invoices = get_or_create_invoices(
        db, validated.where(is_accepted()), "appointment_id", today
    )
    invoiced = validated.join(invoices, "insurer_id", "left")
    return assign_ids(
        invoiced.select(*validated.columns, "invoice_id", "opened"),
        "item_id",
        db.last_id("invoice_items"),
        order=["appointment_id"],
        only=is_accepted(),
    )


def _validate_appointments(db: Tables) -> DataFrame:
    coverages = prefilter_by_keys(db.coverages, db.appointments, ["patient_id"])
    appointments = with_primary_coverage(
        db.replace(coverages=coverages), db.appointments
    )
    checks = {
        "NO_PROCEDURES": isnull("line_count"),
        "NO_VALID_COVERAGE": isnull("insurer_id"),
        "INVALID_LINE": col("valid_lines") < col("line_count"),
        "AMOUNT_OVERFLOW": exceeds_max_amount("amount"),
    }
    return (
        appointments.join(_price_appointments(db), "appointment_id", "left")
        .withColumn("reason", first_failure_reason(checks))
        .select(
            "appointment_id",
            "reason",
            when(is_accepted(), col("insurer_id")).alias("insurer_id"),
            when(is_accepted(), col("amount").try_cast(AMOUNT)).alias("amount"),
        )
    )


def _price_appointments(db: Tables) -> DataFrame:
    price = col("price")
    quantity = coalesce("quantity", lit(1))
    return (
        db.appointment_procedures.distinct()
        .join(db.price_list, "procedure_id", "left")
        .groupBy("appointment_id")
        .agg(
            count("*").alias("line_count"),
            count_if((price >= 0) & (quantity > 0)).alias("valid_lines"),
            F.sum(price * quantity).alias("amount"),
        )
    )
