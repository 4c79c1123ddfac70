"""Tests for status updates and the full staff log, where slot contention makes order matter."""

import random
from datetime import datetime
from decimal import Decimal

import pytest

from carebill import StaffStatements, StatusUpdate, Store, apply_requests
from carebill.operators.ordering import running_maxima
from carebill.plans.queues import QUEUES
from carebill.queries.storage import apply_staff_actions
from tests.one_at_a_time import ReferenceModel
from tests.practice import NOW, ROWS, statement
from tests.support import (
    assert_tables_match_model,
    to_multiset,
    listed,
    read_dataset_rows,
    write_dataset,
)

STATUSES = ["SCHEDULED", "SCHEDULED", "COMPLETED", "COMPLETED", "CANCELLED", None]
NINE_AM = datetime(2026, 3, 26, 9)


def generate_slot_conflict_data(seed):
    """Generate 40 appointments in three slots and a random log of staff statements.

    The log is skewed: a third of the statements target the same appointment.
    """
    rng = random.Random(seed)
    statement_weights = {
        ("UPDATE", "appointments"): 14,
        ("DELETE", "appointments"): 1,
        ("INSERT", "invoice_items"): 3,
        ("INSERT", "appointment_procedures"): 1,
        ("INSERT", "invoices"): 1,
        ("UPDATE", "invoices"): 1,
    }
    log = [
        statement(
            action_id,
            *rng.choices([*statement_weights], statement_weights.values())[0],
            user_roles=rng.choice([["admin"]] * 8 + [["billing"], ["front_desk"]]),
            appointment_id=1 if action_id % 3 == 0 else rng.randint(1, 41),
            invoice_id=rng.randint(1, 9),
            insurer_id=rng.randint(1, 3),
            procedure_id=rng.randint(1, 4),
            quantity=rng.randint(0, 3),
            amount=Decimal(rng.randint(-1, 9)),
            status=rng.choice([*STATUSES, "PAID"]),
        )
        for action_id in range(600)
    ]
    appointments = [
        (n, 1, n % 3, NINE_AM, rng.choice(STATUSES[1:]), None) for n in range(1, 41)
    ]
    return ROWS | {"appointments": appointments, "staff_actions": log}


def test_status_updates_enforce_slot_uniqueness_across_batches(
    spark, tmp_path, many_partitions
):
    rows = generate_slot_conflict_data(seed=1)
    input_dir = write_dataset(tmp_path / "input", rows)
    command = StatusUpdate("appointments")
    store = Store(spark, str(tmp_path / "store")).attach(input_dir)
    updates = QUEUES["appointment-statuses"].read(spark, input_dir)
    for upper_bound in (100, 600, 600):
        apply_requests(store, command, updates.where(f"request_id < {upper_bound}"))

    model = ReferenceModel(rows, NOW)
    expected = model.run(model.set_status, model.statements("UPDATE", "appointments"))
    for dataset in (command.outcomes_dataset, command.quarantine_dataset):
        rejected = listed(
            store.read(dataset).where("reason = 'SLOT_TAKEN'"), "request_id", "reason"
        )
        assert sorted(rejected) == [
            outcome for outcome in expected if outcome[1] == "SLOT_TAKEN"
        ]
    assert_tables_match_model(store.tables(), model)


@pytest.mark.parametrize(("seed", "cuts"), [(2, [600, 600]), (3, [200, 600])])
def test_batched_log_matches_sequential_execution(spark, tmp_path, seed, cuts):
    rows = generate_slot_conflict_data(seed)
    input_dir = write_dataset(tmp_path / "input", rows)
    store = Store(spark, str(tmp_path / "store")).attach(input_dir)
    log = QUEUES["statements"].read(spark, input_dir)
    for upper_bound in cuts:
        apply_requests(
            store, StaffStatements(NOW), log.where(f"request_id < {upper_bound}")
        )
    model = ReferenceModel(rows, NOW)
    assert to_multiset(store.read("statement_outcomes")) == to_multiset(
        model.apply_log()
    )
    assert_tables_match_model(store.tables(), model)


def test_rejected_update_keeps_delete_protection_and_succeeds_once_slot_is_free(
    spark, tmp_path
):
    steps = [
        ("UPDATE", 3, "SCHEDULED", "SLOT_TAKEN"),
        ("DELETE", 3, None, "PROTECTED"),
        ("DELETE", 2, None, "APPLIED"),
        ("UPDATE", 3, "SCHEDULED", "APPLIED"),
        ("UPDATE", 4, "SCHEDULED", "SLOT_TAKEN"),
        ("DELETE", 4, None, "PROTECTED"),
        ("UPDATE", 2, "CANCELLED", "NOT_FOUND"),
    ]
    log = [
        statement(
            action_id, privilege, "appointments", appointment_id=key, status=status
        )
        for action_id, (privilege, key, status, _) in enumerate(steps)
    ]
    appointments = [
        (n, 1, 1, NINE_AM, "SCHEDULED" if n == 2 else "COMPLETED", None)
        for n in (2, 3, 4)
    ]
    input_dir = write_dataset(
        tmp_path, ROWS | {"appointments": appointments, "staff_actions": log}
    )
    actual = sorted(
        listed(apply_staff_actions(spark, input_dir), "action_id", "outcome")
    )
    assert actual == list(enumerate(outcome for *_, outcome in steps))


def test_sample_log_matches_sequential_execution(spark, sample_data):
    input_dir = sample_data / "sf0.001"
    expected = ReferenceModel(read_dataset_rows(input_dir), NOW).apply_log()
    assert to_multiset(apply_staff_actions(spark, str(input_dir))) == to_multiset(
        expected
    )


def test_only_dependent_statements_are_ordered(spark, tmp_path, monkeypatch):
    ordered_ids = []

    def spy_running_maxima(df, *args):
        ordered_ids.extend(listed(df, "appointment_id"))
        return running_maxima(df, *args)

    monkeypatch.setattr(
        "carebill.commands.statements.running_maxima", spy_running_maxima
    )
    appointments = [(n, 1, n, NINE_AM, "COMPLETED", None) for n in range(10, 30)]
    log = [
        statement(n, "UPDATE", "appointments", appointment_id=n, status="CANCELLED")
        for n in range(10, 20)
    ]
    log += [
        statement(n + 1, "DELETE", "appointments", appointment_id=n)
        for n in range(19, 30)
    ]
    rows = ROWS | {"appointments": appointments, "staff_actions": log}
    actual = apply_staff_actions(spark, write_dataset(tmp_path, rows))
    assert to_multiset(actual) == to_multiset(ReferenceModel(rows, NOW).apply_log())
    assert ordered_ids == [(19,), (19,)]
