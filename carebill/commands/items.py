"""Validate and insert invoice items that are entered directly instead of through billing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, zeroifnull

from carebill.commands.base import REQUEST_ID, Command
from carebill.commands.invoices import update_invoice_totals
from carebill.functions.reasons import first_failure_reason, is_accepted, message
from carebill.functions.status import has_status
from carebill.operators.joins import (
    add_membership_flag,
    materialize_unless_small,
    prefilter_by_keys,
)
from carebill.operators.mutations import Change, append
from carebill.operators.ordering import assign_ids, flag_key_conflicts
from carebill.runtime import materialize
from carebill.schema import COMPLETED
from carebill.tables import Tables

ITEM_CHECKS = {
    "NOT_COMPLETED": "NOT completed",
    "INVALID_ITEM": "invoice_id IS NULL OR amount IS NULL OR amount < 0",
    "ALREADY_BILLED": "billed OR too_late",
    "UNKNOWN_INVOICE": "NOT invoice_known",
}

# Only the first item per appointment that meets this condition is accepted.
VALID_ITEM_CONDITION = "completed AND NOT billed AND invoice_known AND amount >= 0"

MESSAGES = {
    "NOT_COMPLETED": "No completed appointment has the id {appointment_id}.",
    "INVALID_ITEM": "An item needs an invoice and an amount of 0.00 or more.",
    "ALREADY_BILLED": "Appointment {appointment_id} is on an invoice already.",
    "UNKNOWN_INVOICE": "No invoice has the id {invoice_id}.",
}


def admit_invoice_items(db: Tables, items: DataFrame) -> tuple[Tables, DataFrame]:
    """Validate and insert ``(request_id, invoice_id, appointment_id, amount)`` items.

    Only a completed appointment may be billed, and only once; the invoice's status and insurer
    are not checked. Returns the tables with the items added and their invoice totals recomputed,
    and ``(request_id, reason, invoice_id, item_id, message)``.
    """
    return ItemAdmission().run(db, items)


def with_completed_flag(db: Tables, items: DataFrame) -> DataFrame:
    """Add ``completed``: whether the item's appointment exists and is completed."""
    key = ["appointment_id"]
    completed_ids = db.appointments.where(has_status(COMPLETED)).select(*key)
    return add_membership_flag(
        items, prefilter_by_keys(completed_ids, items, key), "completed"
    )


def validate_items(db: Tables, items: DataFrame) -> DataFrame:
    """Add each item's rejection ``reason``. A rejected item doesn't block a later one."""
    key = ["appointment_id"]
    items = materialize_unless_small(items)
    invoice_ids = prefilter_by_keys(
        db.invoices.select("invoice_id"), items, ["invoice_id"]
    )
    billed_ids = prefilter_by_keys(db.invoice_items.select(*key), items, key).distinct()
    flagged = with_completed_flag(db, items)
    flagged = materialize(
        add_membership_flag(
            add_membership_flag(flagged, billed_ids, "billed"),
            invoice_ids,
            "invoice_known",
        )
    )
    with_conflicts = flag_key_conflicts(
        flagged, key, REQUEST_ID, expr(VALID_ITEM_CONDITION)
    )
    return with_conflicts.select(
        *items.columns, first_failure_reason(ITEM_CHECKS).alias("reason")
    )


def summarize_accepted_items(invoices: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return ``(invoice_id, new_items, total)`` for every invoice."""
    accepted_counts = outcomes.where(is_accepted()).groupBy("invoice_id").count()
    with_counts = invoices.join(accepted_counts, "invoice_id", "left")
    return with_counts.select(
        "invoice_id", zeroifnull("count").alias("new_items"), "total"
    )


class ItemAdmission(Command):
    """Command that implements ``admit_invoice_items``."""

    name = "item"
    quarantines = True

    def decide(self, db: Tables, requests: DataFrame) -> DataFrame:
        validated = validate_items(db, requests)
        last_id = db.last_id("invoice_items")
        return assign_ids(
            validated, "item_id", last_id, [REQUEST_ID], only=is_accepted()
        )

    def changes(self, db: Tables, decisions: DataFrame) -> dict[str, Change]:
        accepted_items = self.accepted(decisions)
        return {
            "invoice_items": append(accepted_items),
            "invoices": update_invoice_totals(db, accepted_items),
        }

    def outcomes(self, decisions: DataFrame) -> DataFrame:
        return decisions.select(
            REQUEST_ID,
            "reason",
            "invoice_id",
            "item_id",
            message(MESSAGES).alias("message"),
        )
