"""Delete appointments, except those completed or referenced by procedure lines or invoice items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from carebill.commands.base import REQUEST_ID, Command
from carebill.functions.reasons import first_failure_reason
from carebill.operators.joins import (
    add_membership_flag,
    skew_safe_join,
    materialize_unless_small,
    prefilter_by_keys,
)
from carebill.operators.mutations import Change, delete_rows
from carebill.runtime import materialize
from carebill.schema import COMPLETED
from carebill.tables import Tables

OUTCOME_CONDITIONS = {
    "PROTECTED": f"status = '{COMPLETED}'",
    "REFERENCED": "referenced",
    "DELETED": "true",
}


def delete_appointments(
    db: Tables, predicate: str | Column
) -> tuple[Tables, DataFrame]:
    """Delete the appointments that match ``predicate`` and are eligible for deletion.

    Returns the updated tables and ``(appointment_id, status, outcome)`` per match. The outcome is
    ``PROTECTED`` for completed appointments, ``REFERENCED`` for those with a procedure line or
    invoice item, and ``DELETED`` otherwise.
    """
    matches = db.appointments.where(predicate)
    requests = matches.select(col("appointment_id").alias(REQUEST_ID), "appointment_id")
    updated_db, outcomes = Deletion().run(db, requests)
    return updated_db, outcomes.drop(REQUEST_ID)


def aggregate_outcomes_by_appointment(outcomes: DataFrame) -> DataFrame:
    """Deduplicate outcomes to one row per matched appointment."""
    return outcomes.where("outcome IS NOT NULL").drop(REQUEST_ID).distinct()


class Deletion(Command):
    """Processes ``(request_id, appointment_id)`` deletions. Unmatched ids get a null outcome."""

    name = "deletion"
    deletes = True

    def decide(self, db: Tables, requests: DataFrame) -> DataFrame:
        join_keys = ["appointment_id"]
        requests = materialize_unless_small(requests)
        referenced_ids = db.appointment_procedures.select(*join_keys).union(
            db.invoice_items.select(*join_keys)
        )
        appointments = prefilter_by_keys(
            db.appointments.select(*join_keys, "status"), requests, join_keys
        )
        joined = skew_safe_join(
            requests, appointments.withColumn("found", lit(True)), join_keys
        )
        flagged = add_membership_flag(
            joined,
            prefilter_by_keys(referenced_ids, requests, join_keys).distinct(),
            "referenced",
        )
        outcome = when(col("found"), first_failure_reason(OUTCOME_CONDITIONS)).alias(
            "outcome"
        )
        return materialize(flagged.select(REQUEST_ID, *join_keys, "status", outcome))

    def changes(self, db: Tables, decisions: DataFrame) -> dict[str, Change]:
        return {"appointments": delete_rows(self.deleted_ids(decisions))}

    def accepted(self, decisions: DataFrame) -> DataFrame:
        return decisions.where("outcome = 'DELETED'")

    def deleted_ids(self, decisions: DataFrame) -> DataFrame:
        """Return the ``appointment_id`` of each deleted appointment."""
        return self.accepted(decisions).select("appointment_id").distinct()
