"""Validate booking requests and create appointments."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from carebill.commands.base import REQUEST_ID, Command
from carebill.functions.calendar import is_future, slot_checks
from carebill.functions.reasons import first_failure_reason, is_accepted, message
from carebill.functions.status import is_upcoming
from carebill.operators.joins import add_membership_flag, prefilter_by_keys
from carebill.operators.mutations import Change, append
from carebill.operators.ordering import assign_ids, flag_key_conflicts
from carebill.runtime import materialize
from carebill.schema import DOCTOR_SLOT, SCHEDULED
from carebill.tables import Tables

ERROR_MESSAGES = {
    "MISSING_ARGUMENT": "A booking needs a patient, a doctor and a time.",
    "UNKNOWN_PATIENT": "No patient has the id {patient_id}.",
    "UNKNOWN_DOCTOR": "No doctor has the id {doctor_id}.",
    "NOT_IN_FUTURE": "{starts_at} has already passed.",
    "WEEKEND": "{starts_at} falls on a weekend.",
    "OUTSIDE_HOURS": "The practice is closed at {starts_at}.",
    "OFF_GRID": "No slot starts at {starts_at}.",
    "SLOT_TAKEN": "The slot at {starts_at} with doctor {doctor_id} is taken.",
}


def book_appointments(
    db: Tables, requests: DataFrame, now: datetime
) -> tuple[Tables, DataFrame]:
    """Book ``(request_id, patient_id, doctor_id, starts_at[, note])`` requests.

    Returns the updated tables, with one scheduled appointment per accepted request, and
    ``(request_id, reason, appointment_id, message)``.
    """
    return Booking(now).run(db, requests)


def held_slots(db: Tables, now: datetime) -> DataFrame:
    """Return ``(doctor_id, starts_at)`` for upcoming scheduled appointments."""
    return db.appointments.where(is_upcoming(now)).select(*DOCTOR_SLOT.columns)


def validate_bookings(db: Tables, requests: DataFrame, now: datetime) -> DataFrame:
    """Add each request's rejection ``reason``, which is null if it is accepted.

    A slot goes to the first request that passes every other check, so an invalid request never
    blocks a later one. Only scheduled appointments occupy a slot, matched on exact start time.
    """
    patients = prefilter_by_keys(
        db.patients.select("patient_id"), requests, ["patient_id"]
    )
    doctors = prefilter_by_keys(db.doctors.select("doctor_id"), requests, ["doctor_id"])
    flagged = add_membership_flag(
        add_membership_flag(requests, patients, "patient_known"),
        doctors,
        "doctor_known",
    )
    reason = first_failure_reason(
        {
            "MISSING_ARGUMENT": "patient_id IS NULL OR doctor_id IS NULL OR starts_at IS NULL",
            "UNKNOWN_PATIENT": "NOT patient_known",
            "UNKNOWN_DOCTOR": "NOT doctor_known",
            "NOT_IN_FUTURE": ~is_future("starts_at", now),
            **slot_checks("starts_at"),
        }
    )
    validated = materialize(flagged.select(*requests.columns, reason.alias("reason")))
    return (
        flag_key_conflicts(
            validated,
            DOCTOR_SLOT.columns,
            REQUEST_ID,
            is_accepted(),
            held_slots(db, now),
        )
        .withColumn("reason", coalesce("reason", when(col("too_late"), "SLOT_TAKEN")))
        .drop("too_late")
    )


@dataclass(frozen=True)
class Booking(Command):
    """Implements ``book_appointments``. Only times after ``now`` can be booked."""

    now: datetime

    name = "booking"

    def decide(self, db: Tables, requests: DataFrame) -> DataFrame:
        note = (
            "note"
            if "note" in requests.columns
            else lit(None).cast("string").alias("note")
        )
        normalized_requests = requests.select(
            REQUEST_ID, "patient_id", "doctor_id", "starts_at", note
        )
        validated = validate_bookings(db, normalized_requests, self.now)
        last_id = db.last_id("appointments")
        return assign_ids(
            validated, "appointment_id", last_id, [REQUEST_ID], only=is_accepted()
        )

    def changes(self, db: Tables, decisions: DataFrame) -> dict[str, Change]:
        booked = self.accepted(decisions).withColumn("status", lit(SCHEDULED))
        return {"appointments": append(booked)}

    def outcomes(self, decisions: DataFrame) -> DataFrame:
        return decisions.select(
            REQUEST_ID,
            "reason",
            "appointment_id",
            message(ERROR_MESSAGES).alias("message"),
        )
