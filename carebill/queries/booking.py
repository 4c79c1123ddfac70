"""Queries for booking, rebooking, cancelling and deleting appointments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, nvl2

from carebill.commands import rebooking
from carebill.commands.base import REQUEST_ID, without_repeats
from carebill.commands.deletion import aggregate_outcomes_by_appointment
from carebill.commands.edits import StatusUpdate
from carebill.operators import ordering
from carebill.queries.trial import DEFAULT_NOW, run_trial_queue
from carebill.reports import history
from carebill.sources.files import read_table
from carebill.sources.store import open_tables


def book_appointments(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Process pending booking requests and return the outcome of each."""
    return run_trial_queue(spark, folder, "bookings", now).read("booking_outcomes")


def booking_appointments(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the appointments table after the booking job runs."""
    return run_trial_queue(spark, folder, "bookings", now).read("appointments")


def rebook_taken_slots(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Offer the same doctor's next free slot to each request rejected for a slot conflict."""
    return rebooking.rebook_taken_slots(
        open_tables(spark, folder), _requests(spark, folder), now
    )


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a sequential appointment ID to each booking request, ordered by request time."""
    with_ids_df = ordering.assign_ids(
        without_repeats(_requests(spark, folder).select(REQUEST_ID, "requested_at")),
        "appointment_id",
        open_tables(spark, folder).last_id("appointments"),
        [asc_nulls_last("requested_at"), REQUEST_ID],
    )
    return with_ids_df.drop("requested_at")


def update_appointment_status(spark: SparkSession, folder: str) -> DataFrame:
    """Apply staff status updates and return each appointment's old and new status."""
    command = StatusUpdate("appointments")
    store = run_trial_queue(spark, folder, "appointment-statuses")
    latest_updates_df = command.deciding(store.read(command.outcomes_dataset)).drop(
        "status"
    )
    return (
        store.read("appointments")
        .join(latest_updates_df, "appointment_id", "left")
        .select(
            "appointment_id",
            nvl2(REQUEST_ID, "old_status", "status").alias("old_status"),
            "status",
            col(REQUEST_ID).alias("action_id"),
        )
    )


def appointment_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit trail of status changes, flagging those that reopen a billed appointment."""
    actions_df = read_table(spark, folder, "staff_actions")
    return history.appointment_status_history(open_tables(spark, folder), actions_df)


def delete_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Apply staff deletion requests, retaining completed and referenced appointments."""
    store = run_trial_queue(spark, folder, "deletions")
    return aggregate_outcomes_by_appointment(store.read("deletion_outcomes"))


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "booking_requests")
