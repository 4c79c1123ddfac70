"""Tests for inserts, updates and deletes. All test data is synthetic."""

from datetime import date, datetime

import pytest

from carebill import append_rows, audit, delete_appointments, edit_rows, from_rows
from carebill.access.audit import audit_access, get_effective_privileges
from carebill.access.policy import READ_PRIVILEGES, AccessPolicy
from tests.practice import NOW, ROWS
from tests.support import listed, get_outcome_reasons, replace_tables


def insert(db, table, columns, rows):
    input_df = from_rows(db.patients.sparkSession, table, rows, columns, numbered=True)
    return append_rows(db, table, input_df, NOW)


def update(db, table, columns, rows):
    input_df = from_rows(db.patients.sparkSession, table, rows, columns, numbered=True)
    return edit_rows(db, table, input_df)


def test_insert_defaults_omitted_columns_and_preserves_explicit_nulls(db):
    updated_db, outcomes = insert(
        db, "invoices", ["insurer_id", "status"], [(9, "PAID"), (2, None)]
    )
    assert get_outcome_reasons(outcomes) == ["check_foreign_keys:insurer_id", None]
    assert sorted(listed(updated_db.invoices))[2:] == [
        (3, 2, date(2026, 3, 25), 0, None)
    ]


def test_insert_enforces_unique_constraints(db):
    rows = [
        ("Stored", "900-01"),
        (None, "900-09"),
        ("First", "900-09"),
        ("Second", "900-09"),
    ]
    updated_db, outcomes = insert(db, "patients", ["name", "tax_id"], rows)
    unique_violation = "check_unique:tax_id"
    assert get_outcome_reasons(outcomes) == [
        unique_violation,
        "check_not_null:name",
        None,
        unique_violation,
    ]
    assert sorted(listed(updated_db.patients, "patient_id", "name"))[3:] == [
        (4, "First")
    ]


def test_insert_with_explicit_ids_rejects_primary_key_and_slot_conflicts(db):
    booked_slot = datetime(2026, 3, 25, 10)
    columns = ["appointment_id", "patient_id", "doctor_id", "starts_at", "status"]
    rows = [
        (1, 1, 1, NOW, None),
        (7, 1, 1, booked_slot, "SCHEDULED"),
        (8, 1, 1, booked_slot, "CANCELLED"),
    ]
    _, outcomes = insert(db, "appointments", columns, rows)
    assert get_outcome_reasons(outcomes) == [
        "check_unique:primary_key",
        "check_slot_conflicts:doctor_slot",
        None,
    ]


def test_direct_insert_into_invoice_items_raises(db):
    with pytest.raises(ValueError, match="admit_invoice_items"):
        insert(
            db, "invoice_items", ["invoice_id", "appointment_id", "amount"], [(1, 2, 5)]
        )


def test_update_applies_last_valid_row_and_preserves_other_columns(db):
    cases = [
        ((1, "900-01", "555-0111"), None),
        ((1, "900-07", "555-0112"), None),
        ((1, None, "555-0113"), "check_not_null:tax_id"),
        ((2, "900-03", None), "check_unique:tax_id"),
        ((3, "900-07", None), "check_unique:tax_id"),
        ((9, "900-09", None), "NOT_FOUND"),
    ]
    columns = ["patient_id", "tax_id", "phone"]
    updated_db, outcomes = update(db, "patients", columns, [row for row, _ in cases])
    assert get_outcome_reasons(outcomes) == [reason for _, reason in cases]
    (_, name, _, birth_date, _, email), *other_rows = ROWS["patients"]
    assert sorted(listed(updated_db.patients)) == [
        (1, name, "900-07", birth_date, "555-0112", email),
        *other_rows,
    ]


def test_repeated_updates_to_same_row_do_not_violate_unique_constraint(db):
    rows = [(2, "900-07", "111"), (2, "900-07", "222"), (3, "900-07", "333")]
    updated_db, outcomes = update(
        db, "patients", ["patient_id", "tax_id", "phone"], rows
    )
    assert get_outcome_reasons(outcomes) == [None, None, "check_unique:tax_id"]
    assert dict(listed(updated_db.patients, "patient_id", "phone"))[2] == "222"


def test_rescheduling_requires_a_free_slot(db):
    booked_slot = datetime(2026, 3, 25, 10)
    free_slot = datetime(2026, 3, 26, 10)
    cases = [
        ((2, 1, booked_slot), "check_slot_conflicts:doctor_slot"),
        ((1, 1, booked_slot), None),
        ((3, 9, free_slot), "check_foreign_keys:doctor_id"),
        ((2, 1, free_slot), None),
        ((3, 1, free_slot), "check_slot_conflicts:doctor_slot"),
    ]
    columns = ["appointment_id", "doctor_id", "starts_at"]
    updated_db, outcomes = update(
        db, "appointments", columns, [row for row, _ in cases]
    )
    assert get_outcome_reasons(outcomes) == [reason for _, reason in cases]
    start_times = dict(listed(updated_db.appointments, "appointment_id", "starts_at"))
    assert start_times == {1: booked_slot, 2: free_slot, 3: booked_slot}
    assert listed(audit(updated_db)) == []


def test_delete_skips_only_completed_or_referenced_appointments(db):
    statuses = ["COMPLETED", "SCHEDULED", "CANCELLED", None, "completed", "SCHEDULED"]
    db = replace_tables(
        db,
        appointments=[
            (n, 1, 1, NOW, status, None) for n, status in enumerate(statuses, start=1)
        ],
        appointment_procedures=[(1, 1, 1), (2, 1, 1)],
        invoice_items=[(1, 1, 3, 10), (2, 1, None, 10)],
    )
    updated_db, outcomes = delete_appointments(db, "appointment_id < 6")
    assert dict(listed(outcomes, "appointment_id", "outcome")) == {
        1: "PROTECTED",
        2: "REFERENCED",
        3: "REFERENCED",
        4: "DELETED",
        5: "DELETED",
    }
    assert sorted(listed(updated_db.appointments, "appointment_id")) == [
        (1,),
        (2,),
        (3,),
        (6,),
    ]


def test_access_audit_supports_custom_policy(spark):
    policy = AccessPolicy(
        {"night's watch": {"rota": READ_PRIVILEGES}},
        views=(),
        routines=(),
        admin_role="root",
    )
    columns = ["action_id", "user_name", "user_roles", "privilege", "object_name"]
    # The user names are fictional.
    rows = [
        (1, "lee", ["night's watch"], "SELECT", "rota"),
        (2, "max", ["admin"], "SELECT", "rota"),
    ]
    actions_df = from_rows(spark, "staff_actions", rows, columns)
    audit_df = audit_access(actions_df, policy)
    assert dict(listed(audit_df, "action_id", "allowed")) == {1: True, 2: False}
    assert listed(get_effective_privileges(actions_df, policy)) == [
        ("lee", "rota", "SELECT")
    ]
