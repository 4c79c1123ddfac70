"""Resolve the primary insurance coverage for an appointment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, min_by, struct, to_date, unix_date, when

from carebill.functions.calendar import date_literal
from carebill.operators.joins import skew_safe_join
from carebill.tables import Tables


def is_valid_on(day: date) -> Column:
    """Return whether a coverage is valid on ``day``. ``valid_until`` is inclusive."""
    return isnull("valid_until") | (col("valid_until") >= date_literal(day))


def preferred_coverage_value(value: str | Column) -> Column:
    """Return an aggregate that selects ``value`` from the coverage with the latest expiry.

    Null expiry dates sort last, and ties are broken by the lowest ``coverage_id``.
    """
    sort_key = struct(isnull("valid_until"), -unix_date("valid_until"), "coverage_id")
    return min_by(value, sort_key)


def with_primary_coverage(db: Tables, appointments: DataFrame) -> DataFrame:
    """Add the primary coverage's ``coverage_id``, ``insurer_id`` and ``valid_until``.

    These are null if no coverage from a known insurer is valid on the appointment date. The
    patient's ``last_valid_until`` is added either way.

    If the latest-expiring coverage has expired, so has every coverage with an expiry date. Each
    patient's coverages are therefore pre-aggregated to two candidates, which avoids join fan-out.
    """
    coverage = struct("coverage_id", "insurer_id", "valid_until")
    candidates = (
        db.coverages.join(db.insurers, "insurer_id", "left_semi")
        .groupBy("patient_id")
        .agg(
            preferred_coverage_value(coverage).alias("preferred"),
            F.min(when(isnull("valid_until"), coverage)).alias("undated"),
        )
    )
    latest_expiry = col("preferred.valid_until")
    is_valid = latest_expiry >= to_date("starts_at")
    return (
        skew_safe_join(appointments, candidates, ["patient_id"])
        .withColumn("card", when(is_valid, col("preferred")).otherwise(col("undated")))
        .select(
            *appointments.columns, "card.*", latest_expiry.alias("last_valid_until")
        )
    )


def resolve_coverage(db: Tables) -> DataFrame:
    """Return ``(appointment_id, coverage_id, insurer_id, valid_until)`` for every appointment."""
    return with_primary_coverage(db, db.appointments).select(
        "appointment_id", "coverage_id", "insurer_id", "valid_until"
    )
