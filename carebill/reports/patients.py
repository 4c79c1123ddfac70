"""Reports on patients, their insurance coverage and their visits."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from carebill.commands.coverage import (
    is_valid_on,
    preferred_coverage_value,
    with_primary_coverage,
)
from carebill.functions.money import zero_if_null
from carebill.functions.status import has_status, is_upcoming
from carebill.operators.joins import skew_safe_join
from carebill.reports.billing import items_by_insurer
from carebill.schema import CANCELLED, COMPLETED
from carebill.tables import Tables


def patient_activity(db: Tables, *extra_aggs: Column) -> DataFrame:
    """Return ``(patient_id, completed_count, cancelled_count, billed_total)`` for every patient.

    ``extra_aggs`` are additional aggregates over the patient's appointments.
    """
    billed_amounts = db.invoice_items.groupBy("appointment_id").agg(
        F.sum("amount").alias("amount")
    )
    visit_stats = (
        db.appointments.join(billed_amounts, "appointment_id", "left")
        .groupBy("patient_id")
        .agg(
            count_if(has_status(COMPLETED)).alias("completed_count"),
            count_if(has_status(CANCELLED)).alias("cancelled_count"),
            F.sum("amount").alias("billed_total"),
            *extra_aggs,
        )
    )
    return (
        db.patients.select("patient_id")
        .join(visit_stats, "patient_id", "left")
        .fillna(0, ["completed_count", "cancelled_count"])
        .withColumn("billed_total", zero_if_null("billed_total"))
    )


def patient_summary(db: Tables, now: datetime) -> DataFrame:
    """Summarize each patient for the front desk: visits, next appointment, cards, amount billed."""
    starts_at = col("starts_at")
    activity = patient_activity(
        db,
        F.max(when(has_status(COMPLETED), starts_at)).alias("last_visit_at"),
        F.min(when(is_upcoming(now), starts_at)).alias("next_visit_at"),
    )
    card_counts = db.coverages.where(is_valid_on(now)).groupBy("patient_id").count()
    return activity.join(card_counts, "patient_id", "left").select(
        "patient_id",
        "completed_count",
        "cancelled_count",
        "last_visit_at",
        "next_visit_at",
        zeroifnull("count").alias("valid_cards"),
        "billed_total",
    )


def upcoming_without_coverage(db: Tables, now: datetime) -> DataFrame:
    """Return unbillable upcoming appointments, with reason ``NO_CARD`` or all cards ``EXPIRED``."""
    reason = (
        when(isnull("last_valid_until"), "NO_CARD").otherwise("EXPIRED").alias("reason")
    )
    return (
        with_primary_coverage(db, db.appointments.where(is_upcoming(now)))
        .where("coverage_id IS NULL")
        .select("appointment_id", "patient_id", "starts_at", reason, "last_valid_until")
    )


def overlapping_cards(db: Tables, today: date) -> DataFrame:
    """Return patients with multiple valid cards from one insurer, and the card billing prefers."""
    return (
        db.coverages.where("patient_id IS NOT NULL AND insurer_id IS NOT NULL")
        .where(is_valid_on(today))
        .groupBy("patient_id", "insurer_id")
        .agg(
            count("*").alias("card_count"),
            count_distinct("card_no").alias("card_numbers"),
            preferred_coverage_value("coverage_id").alias("preferred_coverage_id"),
        )
        .where("card_count > 1")
    )


def insurer_activity(db: Tables) -> DataFrame:
    """Count each insurer's cardholders, their completed visits and the visits billed to it.

    ``card_rows`` counts visits once per card. Cards and visits are pre-aggregated per patient and
    the counts multiplied, which avoids a many-to-many join.
    """
    holder_key = ["patient_id", "insurer_id"]
    coverages = db.coverages.where("patient_id IS NOT NULL")
    completed = db.appointments.where(has_status(COMPLETED) & isnotnull("patient_id"))
    card_counts = coverages.groupBy(*holder_key).agg(count("*").alias("cards"))
    visit_counts = completed.groupBy("patient_id").agg(count("*").alias("visits"))
    billed_counts = (
        items_by_insurer(db)
        .select("appointment_id", "insurer_id")
        .distinct()
        .join(completed, "appointment_id")
        .groupBy(*holder_key)
        .agg(count("*").alias("billed"))
    )
    metrics = (
        skew_safe_join(
            card_counts.join(billed_counts, holder_key, "left"),
            visit_counts,
            ["patient_id"],
        )
        .groupBy("insurer_id")
        .agg(
            count("*").alias("holder_count"),
            F.sum("visits").alias("completed_count"),
            F.sum(col("visits") * col("cards")).alias("card_rows"),
            F.sum("billed").alias("billed_count"),
        )
    )
    return (
        db.insurers.select("insurer_id").join(metrics, "insurer_id", "left").fillna(0)
    )


def return_visits(db: Tables, within_days: int = 30) -> DataFrame:
    """Compute, per specialty, the rate of completed visits followed by another on a later day.

    Visits are pre-aggregated by patient, day and specialty, so even the shared walk-in patient's
    window partition has at most one row per calendar day and specialty.
    """
    doctors = db.doctors.selectExpr("doctor_id", "specialty", "true AS doctor_known")
    day = unix_date(to_date("starts_at")).alias("day")
    patient_window = Window.partitionBy("patient_id").orderBy(desc("day"))
    next_visit_day = F.min("day").over(
        patient_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    returned_count = when(
        next_visit_day - col("day") <= within_days, col("count")
    ).otherwise(0)
    return (
        db.appointments.where(has_status(COMPLETED))
        .where("patient_id IS NOT NULL AND starts_at IS NOT NULL")
        .join(doctors, "doctor_id", "left")
        .groupBy("patient_id", day, "specialty", "doctor_known")
        .count()
        .withColumn("returned", returned_count)
        .where("doctor_known")
        .groupBy("specialty")
        .agg(
            F.sum("count").alias("visit_count"),
            F.sum("returned").alias("returned_count"),
        )
        .withColumn("return_rate", col("returned_count") / col("visit_count"))
    )
