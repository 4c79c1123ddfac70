"""Offer alternative slots for booking requests rejected because of a slot conflict."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from carebill.commands.base import REQUEST_ID, without_repeats
from carebill.commands.booking import validate_bookings, held_slots
from carebill.functions.calendar import is_slot_start, slot_number, slot_start
from carebill.functions.reasons import is_accepted
from carebill.operators.first_fit import BLOCK_ROWS, first_fit
from carebill.runtime import materialize
from carebill.schema import DOCTOR_SLOT
from carebill.tables import Tables


def rebook_taken_slots(
    db: Tables, requests: DataFrame, now: datetime, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Offer each request that would get ``SLOT_TAKEN`` the same doctor's next free slot.

    Offers are assigned after all accepted bookings, in ``request_id`` order, with no look-ahead
    limit, and no slot is offered twice. Returns ``(request_id, doctor_id, starts_at, offered_at)``
    without modifying any table.
    """
    slot_columns = DOCTOR_SLOT.columns
    deduplicated = without_repeats(
        requests.select(REQUEST_ID, "patient_id", *slot_columns)
    )
    validated = validate_bookings(db, deduplicated, now)
    is_slot_taken = col("reason") == "SLOT_TAKEN"
    valid_requests = materialize(
        validated.where(is_accepted() | is_slot_taken).drop("patient_id")
    )
    conflicts = valid_requests.where(is_slot_taken).select(REQUEST_ID, *slot_columns)

    booked = held_slots(db, now).union(
        valid_requests.where(is_accepted()).select(*slot_columns)
    )
    occupied_slots = booked.where(is_slot_start("starts_at")).select(
        "doctor_id", slot_number("starts_at")
    )
    claims = conflicts.select("doctor_id", REQUEST_ID, slot_number("starts_at") + 1)

    assignments = first_fit(
        claims.toDF("queue", "claim", "place"),
        occupied_slots.toDF("queue", "place").distinct(),
        block_rows,
    )
    offers = assignments.select("claim", slot_start("place")).toDF(
        REQUEST_ID, "offered_at"
    )
    return conflicts.join(offers, REQUEST_ID)
