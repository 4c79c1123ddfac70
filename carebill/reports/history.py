"""Audit trail of status changes, which the appointments table does not retain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, nvl2

from carebill.commands.base import REQUEST_ID, without_repeats
from carebill.commands.edits import StatusUpdate
from carebill.operators.joins import add_membership_flag
from carebill.operators.ordering import assign_ids
from carebill.schema import COMPLETED
from carebill.sources import staff_log
from carebill.tables import Tables


def appointment_status_history(db: Tables, actions: DataFrame) -> DataFrame:
    """Return each accepted appointment status update with its user and the previous status.

    ``db`` is the state before the updates. ``reopens_billed`` flags updates that move a billed
    appointment out of ``COMPLETED``, which is possible because items are only validated on
    insert. The previous update is found by a self-join on sequence number rather than a window,
    so updates may be arbitrarily skewed towards one appointment.
    """
    command = StatusUpdate("appointments")
    updates = without_repeats(staff_log.status_updates(actions, "appointments"))
    accepted = command.accepted(command.decide(db, updates))
    sequenced = assign_ids(accepted, "step", 0, ["appointment_id", REQUEST_ID])

    # The struct distinguishes a null status from an unmatched row in the left join.
    previous = sequenced.selectExpr(
        "appointment_id", "step + 1 AS step", "struct(status) AS previous"
    )
    old_status = nvl2("previous", "previous.status", "old_status")
    is_reopened = old_status.eqNullSafe(COMPLETED) & ~col("status").eqNullSafe(
        COMPLETED
    )
    billed_ids = db.invoice_items.select("appointment_id").distinct()
    return add_membership_flag(
        sequenced.join(previous, ["appointment_id", "step"], "left"),
        billed_ids,
        "billed",
    ).select(
        col(REQUEST_ID).alias("action_id"),
        "appointment_id",
        "user_name",
        "logged_at",
        old_status.alias("old_status"),
        "status",
        (col("billed") & is_reopened).alias("reopens_billed"),
    )
