"""Detect status changes that would double-book a slot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from carebill.commands.base import REQUEST_ID
from carebill.functions.status import has_status
from carebill.operators.claims import find_rejected_claims
from carebill.operators.joins import (
    skew_safe_join,
    materialize_unless_small,
    prefilter_by_keys,
)
from carebill.runtime import materialize
from carebill.schema import DOCTOR_SLOT, SCHEDULED
from carebill.tables import Tables

SLOT_COLUMNS = DOCTOR_SLOT.columns


def find_slot_conflicts(db: Tables, changes: DataFrame) -> DataFrame:
    """Return the ``request_id`` of each change that schedules an appointment in an occupied slot.

    ``changes`` must be otherwise valid and include the appointment's id, slot and new ``status``,
    which is null for a deletion. A slot released by one change is available only to later ones.
    """
    changes = changes.dropna(subset=SLOT_COLUMNS).select(
        "appointment_id", *SLOT_COLUMNS, "status", REQUEST_ID
    )
    requested_slots = changes.where(has_status(SCHEDULED)).select(*SLOT_COLUMNS)
    scheduled = db.appointments.select("appointment_id", *SLOT_COLUMNS, "status").where(
        DOCTOR_SLOT.scope
    )
    existing_bookings = skew_safe_join(
        prefilter_by_keys(scheduled, requested_slots, SLOT_COLUMNS),
        requested_slots.distinct(),
        SLOT_COLUMNS,
        "left_semi",
    )
    events = changes.unionByName(
        materialize_unless_small(existing_bookings), allowMissingColumns=True
    ).select(
        struct(*SLOT_COLUMNS).alias("resource"),
        col("appointment_id").alias("owner"),
        col(REQUEST_ID).alias("turn"),
        col("status").eqNullSafe(SCHEDULED).alias("wants"),
    )
    return materialize(find_rejected_claims(events).toDF(REQUEST_ID))
