"""Replay the staff log in order, enforcing grants. Each statement sees the effects of earlier ones.

Statements on the same appointment depend on each other through its status, its first line or item
and its deletion, all computed with running and grouped aggregates. Appointments depend on each
other only through slots: a rejected update can change whether a later deletion succeeds, which can
free a slot. Statement outcomes and slot conflicts are therefore recomputed alternately until the
accepted deletions reach a fixed point, usually in one iteration.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    isnull,
    least,
    lit,
    nvl2,
    struct,
    when,
)

from carebill.access.policy import PRACTICE_POLICY, AccessPolicy
from carebill.commands import items
from carebill.commands.base import REQUEST_ID, Command
from carebill.commands.edits import Insert, LineEntry
from carebill.commands.invoices import update_invoice_totals
from carebill.commands.slots import SLOT_COLUMNS, find_slot_conflicts
from carebill.functions.reasons import first_failure_reason, is_accepted
from carebill.functions.status import has_allowed_status
from carebill.operators.joins import (
    add_membership_flag,
    skew_safe_join,
    materialize_unless_small,
    prefilter_by_keys,
    split,
)
from carebill.operators.mutations import (
    Change,
    append,
    delete_rows,
    chain_changes,
    last_per_key,
    update_rows,
)
from carebill.operators.ordering import assign_ids, running_maxima
from carebill.runtime import materialize, run_concurrently
from carebill.schema import COMPLETED
from carebill.sources import staff_log
from carebill.tables import Tables

# Statement kinds: appointment statements first, then invoice statements.
ITEM = "item"
LINE = "line"
STATUS = "status"
DELETION = "deletion"
INVOICE, SETTLEMENT = "invoice", "settlement"

_APPOINTMENT_KEY = ["appointment_id"]
_LINE_ENTRY = LineEntry(overwrite=True)


@dataclass(frozen=True)
class StaffStatements(Command):
    """Applies ``staff_log.changing_statements``. Outcomes are ``(request_id, outcome, new_id)``.

    The outcome is ``APPLIED``, ``DENIED`` by the policy, ``INVALID``, ``NOT_FOUND``,
    ``SLOT_TAKEN``, ``PROTECTED``, ``REFERENCED`` or a rejection reason from ``items.ITEM_CHECKS``.
    """

    now: datetime
    policy: AccessPolicy = PRACTICE_POLICY

    name = "statement"
    deletes = True

    def decide(self, db: Tables, requests: DataFrame) -> DataFrame:
        statements = materialize(requests.withColumn("allowed", self.policy.allows()))
        allowed = statements.where("allowed")
        invoices, lines = run_concurrently(
            requests.sparkSession,
            lambda: Insert("invoices", self.now).decide(
                db, staff_log.invoice_inserts(allowed)
            ),
            lambda: _LINE_ENTRY.decide(db, staff_log.line_inserts(allowed)),
        )
        with_invoice_flag = partial(
            _with_invoice_exists_flag, db, invoices.where(is_accepted())
        )
        settlements = with_invoice_flag(staff_log.status_updates(allowed, "invoices"))
        settlement_checks = {
            "NOT_FOUND": "NOT invoice_known",
            "INVALID": ~has_allowed_status("invoices"),
        }
        updates = staff_log.status_updates(allowed, "appointments")
        appointment_statements = _union_all(
            _tag_with_kind(ITEM, with_invoice_flag(staff_log.item_inserts(allowed))),
            _tag_with_kind(
                LINE, lines.withColumn("valid", is_accepted()).drop("reason")
            ),
            _tag_with_kind(
                STATUS, updates.withColumn("valid", has_allowed_status("appointments"))
            ),
            _tag_with_kind(DELETION, staff_log.appointment_deletes(allowed)),
        )
        decisions = _union_all(
            statements.where("NOT allowed").select(
                REQUEST_ID, lit("DENIED").alias("reason")
            ),
            _tag_with_kind(
                INVOICE, invoices.withColumn("reason", when(~is_accepted(), "INVALID"))
            ),
            _tag_with_kind(
                SETTLEMENT,
                settlements.withColumn(
                    "reason", first_failure_reason(settlement_checks)
                ),
            ),
            _validate_appointment_statements(
                db, materialize(_with_stored_appointment(db, appointment_statements))
            ),
        )
        is_accepted_item = _is_kind(ITEM) & is_accepted()
        last_id = db.last_id("invoice_items")
        items_with_ids, other_decisions = run_concurrently(
            requests.sparkSession,
            lambda: assign_ids(
                decisions.where(is_accepted_item), "item_id", last_id, [REQUEST_ID]
            ),
            lambda: materialize(decisions.where(~is_accepted_item)),
        )
        return _union_all(items_with_ids, other_decisions)

    def changes(self, db: Tables, decisions: DataFrame) -> dict[str, Change]:
        def filter_accepted(kind: str) -> DataFrame:
            return self.accepted(decisions).where(_is_kind(kind))

        def build_status_change(kind: str, key: str) -> Change:
            updates = filter_accepted(kind).select(key, "status", REQUEST_ID)
            return update_rows(
                last_per_key(updates, [key], REQUEST_ID).drop(REQUEST_ID), [key]
            )

        deletions = delete_rows(filter_accepted(DELETION).select(*_APPOINTMENT_KEY))
        totals_change = update_invoice_totals(db, filter_accepted(ITEM))
        invoice_change = chain_changes(
            db.invoices, build_status_change(SETTLEMENT, "invoice_id"), totals_change
        )
        new_invoices = invoice_change.apply(
            filter_accepted(INVOICE).select(*db.invoices.columns)
        )
        return {
            "appointments": chain_changes(
                db.appointments,
                build_status_change(STATUS, *_APPOINTMENT_KEY),
                deletions,
            ),
            "invoices": replace(invoice_change, added=new_invoices),
            "invoice_items": append(filter_accepted(ITEM)),
            **_LINE_ENTRY.changes(db, filter_accepted(LINE)),
        }

    def outcomes(self, decisions: DataFrame) -> DataFrame:
        new_id = when(_is_kind(INVOICE), col("invoice_id")).otherwise(col("item_id"))
        outcome = coalesce("reason", lit("APPLIED"))
        return decisions.select(
            REQUEST_ID, outcome.alias("outcome"), new_id.alias("new_id")
        )


def _with_invoice_exists_flag(
    db: Tables, inserted: DataFrame, rows: DataFrame
) -> DataFrame:
    """Add ``invoice_known``: whether the invoice is stored or an earlier statement inserted it."""
    key = ["invoice_id"]
    flagged = add_membership_flag(
        rows, prefilter_by_keys(db.invoices.select(*key), rows, key), "stored"
    )
    new_invoices = inserted.select(*key, col(REQUEST_ID).alias("opened_by"))
    invoice_exists = col("stored") | (col("opened_by") < col(REQUEST_ID)).eqNullSafe(
        True
    )
    return skew_safe_join(flagged, new_invoices, key).select(
        *rows.columns, invoice_exists.alias("invoice_known")
    )


def _with_stored_appointment(db: Tables, rows: DataFrame) -> DataFrame:
    rows = materialize(rows)
    appointments = db.appointments.select(
        *_APPOINTMENT_KEY, *SLOT_COLUMNS, struct("status").alias("stored")
    )
    enriched = skew_safe_join(
        rows, prefilter_by_keys(appointments, rows, _APPOINTMENT_KEY), _APPOINTMENT_KEY
    )
    for flag_name, child_table in (
        ("billed", db.invoice_items),
        ("has_lines", db.appointment_procedures),
    ):
        enriched = add_membership_flag(
            enriched,
            prefilter_by_keys(
                child_table.select(*_APPOINTMENT_KEY), rows, _APPOINTMENT_KEY
            ).distinct(),
            flag_name,
        )
    return enriched


def _validate_appointment_statements(db: Tables, statements: DataFrame) -> DataFrame:
    """Add the rejection ``reason`` of each appointment statement.

    A statement depends only on earlier ones, so each pass resolves a longer prefix of the log.
    Later passes replay only the appointments that have an update rejected for a slot conflict.
    """
    decisions = initial_decisions = _replay_statements(
        statements.withColumn("slot_taken", lit(False))
    )
    while True:
        is_slot_change = (_is_kind(STATUS) | _is_kind(DELETION)) & (
            is_accepted() | (col("reason") == "SLOT_TAKEN")
        )
        conflicts = find_slot_conflicts(db, decisions.where(is_slot_change))
        rejected_updates, _ = split(statements.where(_is_kind(STATUS)), conflicts)
        to_replay, unaffected = split(
            initial_decisions,
            materialize(rejected_updates.select(*_APPOINTMENT_KEY).distinct()),
        )
        to_replay = add_membership_flag(
            to_replay.select(*statements.columns), conflicts, "slot_taken"
        )
        previous_decisions = decisions
        decisions = unaffected.unionByName(_replay_statements(materialize(to_replay)))
        deletions = previous_decisions.unionByName(decisions).where(
            _is_kind(DELETION) & is_accepted()
        )
        if deletions.groupBy(REQUEST_ID).count().where("count = 1").isEmpty():
            return decisions.drop(
                *SLOT_COLUMNS, "stored", "billed", "has_lines", "slot_taken"
            )


def _replay_statements(statements: DataFrame) -> DataFrame:
    """Add each statement's rejection ``reason``, given the current ``slot_taken`` flags."""
    request_id = col(REQUEST_ID)
    timeline = _with_completed_flag(statements)

    def first_request_id(kind: str, condition: str) -> Column:
        return F.min(when(_is_kind(kind) & expr(condition), request_id))

    first_item = first_request_id(ITEM, items.VALID_ITEM_CONDITION)
    first_reference = least(first_item, first_request_id(LINE, "valid"))
    first_deletion = first_request_id(
        DELETION, "NOT (completed OR billed OR has_lines)"
    )
    last_item = F.max(when(_is_kind(ITEM), request_id))
    by_appointment = timeline.where(~_is_kind(STATUS)).groupBy(*_APPOINTMENT_KEY)
    cutoffs = by_appointment.agg(
        when(first_item < last_item, first_item).alias("billed_at"),
        when(
            ~(first_reference < first_deletion).eqNullSafe(True), first_deletion
        ).alias("gone_at"),
    )
    cutoffs = materialize_unless_small(
        cutoffs.dropna("all", subset=["billed_at", "gone_at"])
    )
    is_missing = isnull("stored") | (request_id > col("gone_at")).eqNullSafe(True)
    checks_by_kind = {
        ITEM: items.ITEM_CHECKS | {"NOT_COMPLETED": is_missing | ~col("completed")},
        LINE: {"INVALID": is_missing | ~col("valid")},
        STATUS: {
            "NOT_FOUND": is_missing,
            "INVALID": "NOT valid",
            "SLOT_TAKEN": "slot_taken",
        },
        DELETION: {
            "NOT_FOUND": is_missing,
            "PROTECTED": "completed",
            "REFERENCED": ~request_id.eqNullSafe(col("gone_at")),
        },
    }
    reason = coalesce(
        *(
            when(_is_kind(kind), first_failure_reason(checks))
            for kind, checks in checks_by_kind.items()
        )
    )
    flagged = skew_safe_join(timeline, cutoffs, _APPOINTMENT_KEY).withColumn(
        "too_late", request_id > col("billed_at")
    )
    return materialize(flagged.select(*statements.columns, reason.alias("reason")))


def _with_completed_flag(statements: DataFrame) -> DataFrame:
    """Add ``completed``: whether the appointment is completed as of each item or deletion.

    Only appointments that also have a status update need their statements sorted.
    """
    request_id = col(REQUEST_ID)
    writes_status = _is_kind(STATUS) & expr("valid AND NOT slot_taken")
    reads_status = _is_kind(ITEM) | _is_kind(DELETION)
    by_appointment = statements.where(writes_status | reads_status).groupBy(
        *_APPOINTMENT_KEY
    )
    read_write_appointments = by_appointment.agg(
        (bool_or(writes_status) & bool_or(reads_status)).alias("both")
    ).where("both")
    order_dependent, order_independent = split(
        statements, materialize(read_write_appointments.select(*_APPOINTMENT_KEY))
    )
    running_max_columns = {
        "updated_at": when(writes_status, request_id),
        "completed_at": when(writes_status & (col("status") == COMPLETED), request_id),
    }
    timeline = materialize(
        running_maxima(
            order_dependent, _APPOINTMENT_KEY, [REQUEST_ID], running_max_columns
        )
    )
    completed_by_last_update = col("completed_at").eqNullSafe(col("updated_at"))
    is_completed = nvl2(
        "updated_at",
        completed_by_last_update,
        col("stored.status").eqNullSafe(COMPLETED),
    )
    return _union_all(timeline, order_independent).withColumn("completed", is_completed)


def _is_kind(kind: str) -> Column:
    return col("kind") == kind


def _tag_with_kind(kind: str, rows: DataFrame) -> DataFrame:
    return rows.withColumn("kind", lit(kind)).drop("user_name", "logged_at")


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
