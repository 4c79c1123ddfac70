"""Complete appointments and bill them to the patient's insurer."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, posexplode, when

from carebill.commands.base import REQUEST_ID, Command
from carebill.commands.coverage import with_primary_coverage
from carebill.commands.invoices import get_or_create_invoices, build_invoice_changes
from carebill.commands.pricing import price_requests
from carebill.functions.money import MAX_AMOUNT
from carebill.functions.payload import MAX_PROCEDURES
from carebill.functions.reasons import first_failure_reason, is_accepted, message
from carebill.operators.joins import (
    add_membership_flag,
    skew_safe_join,
    materialize_unless_small,
    prefilter_by_keys,
)
from carebill.operators.mutations import Change, update_rows, upsert
from carebill.operators.ordering import assign_ids, flag_key_conflicts
from carebill.runtime import materialize
from carebill.schema import CANCELLED, COMPLETED, TABLES
from carebill.tables import Tables

APPOINTMENT_CHECKS = {
    "MISSING_ARGUMENT": "appointment_id IS NULL",
    "APPOINTMENT_NOT_FOUND": "status IS NULL",
    "ALREADY_COMPLETED": f"status = '{COMPLETED}'",
    "APPOINTMENT_CANCELLED": f"status = '{CANCELLED}'",
    "ALREADY_BILLED": "billed",
}

ERROR_MESSAGES = {
    "MISSING_ARGUMENT": "The request names no appointment.",
    "APPOINTMENT_NOT_FOUND": "No appointment with a status has the id {appointment_id}.",
    "ALREADY_COMPLETED": "Appointment {appointment_id} was completed earlier.",
    "APPOINTMENT_CANCELLED": "Appointment {appointment_id} was cancelled.",
    "ALREADY_BILLED": "Appointment {appointment_id} is on an invoice already.",
    "PAYLOAD_NOT_ARRAY": "The payload is not a JSON array.",
    "PAYLOAD_EMPTY": "The payload lists no procedure.",
    "TOO_MANY_PROCEDURES": f"The payload lists more than {MAX_PROCEDURES} procedures.",
    "NO_VALID_COVERAGE": "No insurance card covers the day of appointment {appointment_id}.",
    "INVALID_INTEGER": "Element {element_no} has an id or quantity that is not an integer.",
    "MISSING_PROCEDURE_ID": "Element {element_no} names no procedure.",
    "INVALID_QUANTITY": "Element {element_no} has a quantity below 1.",
    "UNKNOWN_PROCEDURE": "Element {element_no} names a procedure without a list price.",
    "AMOUNT_OVERFLOW": f"Element {{element_no}} takes the amount beyond {MAX_AMOUNT}.",
    "NEGATIVE_AMOUNT": "The procedures add up to less than 0.00.",
}

# Payer and charge details, populated only for accepted requests.
_CHARGE_COLUMNS = ("insurer_id", "amount", "lines")


def complete_and_bill(
    db: Tables, requests: DataFrame, now: datetime
) -> tuple[Tables, DataFrame]:
    """Complete and bill ``(request_id, appointment_id, payload)`` requests.

    An accepted request completes its appointment, records its procedures and adds one item to
    the insurer's pending invoice for the month of ``now``. The invoice is created if needed and
    its total is recomputed. Returns the updated tables and
    ``(request_id, reason, insurer_id, invoice_id, item_id, amount, message)``.
    """
    return Billing(now).run(db, requests)


def validate_billing_requests(db: Tables, requests: DataFrame) -> DataFrame:
    """Return each request's ``reason``, plus ``insurer_id``, ``amount`` and ``lines`` if valid."""
    return _reject_duplicate_billing(_validate_independently(db, requests))


def _validate_independently(db: Tables, requests: DataFrame) -> DataFrame:
    """Validate each request in isolation, parsing its payload only if appointment checks pass."""
    enriched_requests = (
        _with_appointment_details(
            db, requests.select(REQUEST_ID, "appointment_id", "payload")
        )
        .withColumn("reason", first_failure_reason(APPOINTMENT_CHECKS))
        .withColumn("payload", when(is_accepted(), col("payload")))
    )
    reason = coalesce(
        "reason",
        "payload_error",
        when(isnull("insurer_id"), "NO_VALID_COVERAGE"),
        "failed_line.reason",
        when(col("amount") < 0, "NEGATIVE_AMOUNT"),
    )
    validated = price_requests(enriched_requests, db.price_list).select(
        REQUEST_ID,
        "appointment_id",
        reason.alias("reason"),
        "failed_line.element_no",
        *_CHARGE_COLUMNS,
    )
    return materialize(_nullify_rejected_charges(validated))


def _with_appointment_details(db: Tables, requests: DataFrame) -> DataFrame:
    """Add the appointment's ``status``, ``billed`` flag and primary coverage."""
    join_keys = ["appointment_id"]
    requested_ids = materialize_unless_small(requests.select(*join_keys))
    appointments = prefilter_by_keys(
        db.appointments.select(*join_keys, "patient_id", "starts_at", "status"),
        requested_ids,
        join_keys,
    )
    billed_ids = prefilter_by_keys(
        db.invoice_items.select(*join_keys), requested_ids, join_keys
    ).distinct()
    coverages = prefilter_by_keys(
        db.coverages, appointments, ["patient_id"], bound=requested_ids
    )
    enriched_requests = add_membership_flag(
        skew_safe_join(requests, appointments, join_keys), billed_ids, "billed"
    )
    return with_primary_coverage(db.replace(coverages=coverages), enriched_requests)


def _reject_duplicate_billing(validated: DataFrame) -> DataFrame:
    """Accept only the first valid request for each appointment.

    All later requests are rejected as ``ALREADY_COMPLETED``, regardless of other errors, because
    appointment checks take precedence over payload checks.
    """
    flagged = flag_key_conflicts(
        validated, ["appointment_id"], REQUEST_ID, is_accepted()
    )
    reason = when(col("too_late"), "ALREADY_COMPLETED").otherwise(col("reason"))
    return _nullify_rejected_charges(
        flagged.withColumn("reason", reason).drop("too_late")
    )


def _nullify_rejected_charges(validated: DataFrame) -> DataFrame:
    return validated.withColumns(
        {name: when(is_accepted(), col(name)) for name in _CHARGE_COLUMNS}
    )


@dataclass(frozen=True)
class Billing(Command):
    """Implements ``complete_and_bill``. ``now`` determines the invoice month."""

    now: datetime

    name = "billing"

    def decide(self, db: Tables, requests: DataFrame) -> DataFrame:
        validated = _validate_independently(db, requests)
        # An insurer's first valid request is always accepted, so invoices can be resolved before
        # duplicates are rejected.
        invoices = get_or_create_invoices(
            db, validated.where(is_accepted()), REQUEST_ID, self.now
        )
        invoiced = _reject_duplicate_billing(validated).join(
            invoices, "insurer_id", "left"
        )
        last_id = db.last_id("invoice_items")
        return assign_ids(
            invoiced, "item_id", last_id, [REQUEST_ID], only=is_accepted()
        )

    def changes(self, db: Tables, decisions: DataFrame) -> dict[str, Change]:
        accepted = self.accepted(decisions)
        completed = accepted.select("appointment_id", lit(COMPLETED).alias("status"))
        exploded_lines = accepted.select(
            "appointment_id", posexplode("lines").alias("place", "line")
        )
        lines = exploded_lines.select(
            "appointment_id", "line.procedure_id", "line.quantity", "place"
        )
        return {
            "appointments": update_rows(completed, ["appointment_id"]),
            "appointment_procedures": upsert(
                lines, TABLES["appointment_procedures"].key, "place"
            ),
            **build_invoice_changes(db, accepted, self.now),
        }

    def outcomes(self, decisions: DataFrame) -> DataFrame:
        outcome_columns = [
            REQUEST_ID,
            "reason",
            "insurer_id",
            "invoice_id",
            "item_id",
            "amount",
        ]
        return decisions.select(
            *outcome_columns, message(ERROR_MESSAGES).alias("message")
        )
