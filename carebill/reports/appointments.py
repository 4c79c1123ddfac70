"""Appointment reports enriched with patient and doctor names.

All of them exclude appointments with no matching patient or doctor.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, to_date

from carebill.functions.calendar import date_literal, time_label
from carebill.functions.status import has_status
from carebill.operators.joins import skew_safe_join
from carebill.schema import COMPLETED
from carebill.tables import Tables


def named_appointments(db: Tables) -> DataFrame:
    """Return appointments with the ``patient`` and ``doctor`` name columns added."""
    return db.appointments.join(_patient_names(db), "patient_id").join(
        _doctor_names(db), "doctor_id"
    )


def completed_by_card(db: Tables) -> DataFrame:
    """Return one row per completed appointment and patient card, with names and ``insurer_id``."""
    cardholders_df = db.coverages.select("patient_id", "insurer_id").join(
        _patient_names(db), "patient_id"
    )
    completed_df = db.appointments.where(has_status(COMPLETED))
    return skew_safe_join(completed_df, cardholders_df, ["patient_id"], "inner").join(
        _doctor_names(db), "doctor_id"
    )


def agenda(db: Tables, ordered: bool = False) -> DataFrame:
    """Return ``(appointment_id, day, time_of_day, doctor, patient, status)`` for all days and statuses.

    If ``ordered`` is true, sort by day, then time, with nulls last.
    """
    appointments_df = named_appointments(db)
    if ordered:
        # Also sort by ID so a skewed start time is split across several partitions.
        appointments_df = appointments_df.orderBy(
            asc_nulls_last("starts_at"), "appointment_id"
        )
    return appointments_df.select(
        "appointment_id",
        to_date("starts_at").alias("day"),
        time_label("starts_at").alias("time_of_day"),
        "doctor",
        "patient",
        "status",
    )


def appointments_on(db: Tables, day: date, status: str | None = None) -> DataFrame:
    """Return ``(patient, doctor, starts_at)`` for one day, optionally filtered by status."""
    appointments_df = named_appointments(db).where(
        to_date("starts_at") == date_literal(day)
    )
    if status is not None:
        appointments_df = appointments_df.where(has_status(status))
    return appointments_df.select("patient", "doctor", "starts_at")


def completed_by_insurer(db: Tables, insurer_id: int) -> DataFrame:
    """Return the completed appointments of an insurer's cardholders, one row per card.

    Expired cards are included, and it doesn't matter whether or to whom the appointment was billed.
    """
    appointments_df = completed_by_card(db).where(col("insurer_id") == insurer_id)
    return appointments_df.select(
        "appointment_id", "patient", "doctor", "starts_at", "note"
    )


def _patient_names(db: Tables) -> DataFrame:
    return db.patients.selectExpr("patient_id", "name AS patient")


def _doctor_names(db: Tables) -> DataFrame:
    return db.doctors.selectExpr("doctor_id", "name AS doctor")
