import json
from datetime import date, datetime

from carebill import (
    Store,
    admit_invoice_items,
    catch_up_billing,
    complete_and_bill,
    from_rows,
    load_rows,
    read_table,
)
from carebill.commands import billing, items
from carebill.commands.coverage import resolve_coverage
from carebill.sources import staff_log
from tests.one_at_a_time import ReferenceModel
from tests.practice import NOW, ROWS
from tests.support import (
    assert_tables_match_model,
    to_multiset,
    listed,
    get_outcome_reasons,
    replace_tables,
    write_dataset,
)


def payload(*lines):
    return json.dumps(
        [{"procedure_id": procedure_id, "quantity": qty} for procedure_id, qty in lines]
    )


def bill(db, request_rows, now=NOW):
    spark = db.patients.sparkSession
    columns = ["appointment_id", "payload"]
    requests_df = from_rows(
        spark, "billing_requests", request_rows, columns, numbered=True
    )
    return complete_and_bill(db, requests_df, now)


def test_rejected_requests_report_first_failure_and_leave_tables_unchanged(db):
    cases = [
        ((None, None), "MISSING_ARGUMENT"),
        ((99, "[]"), "APPOINTMENT_NOT_FOUND"),
        ((1, "[]"), "ALREADY_COMPLETED"),
        ((2, None), "PAYLOAD_NOT_ARRAY"),
        ((2, "[ ]"), "PAYLOAD_EMPTY"),
        ((2, "[1, 2, 3, 4]"), "TOO_MANY_PROCEDURES"),
        ((2, payload((1, 1.5))), "INVALID_INTEGER"),
        ((2, "[1]"), "MISSING_PROCEDURE_ID"),
        ((2, payload((1, 1), (99, 0))), "INVALID_QUANTITY"),
        ((2, payload((99, 1), (1, 0))), "UNKNOWN_PROCEDURE"),
        ((2, payload((1, 999_999), (1, 1), (99, 1))), "AMOUNT_OVERFLOW"),
    ]
    updated_db, outcomes_df = bill(db, [request for request, _ in cases])
    assert get_outcome_reasons(outcomes_df) == [reason for _, reason in cases]
    assert_tables_match_model(updated_db, ReferenceModel(ROWS, NOW))


def test_requests_after_first_accepted_are_rejected_as_already_completed(db):
    _, outcomes_df = bill(db, [(2, "[]"), (2, payload((1, 1))), (2, "[]")])
    assert get_outcome_reasons(outcomes_df) == [
        "PAYLOAD_EMPTY",
        None,
        "ALREADY_COMPLETED",
    ]


def test_duplicate_procedure_is_charged_each_time_but_stored_once(db):
    db = replace_tables(db, appointment_procedures=[(2, 1, 5), (2, 3, 7)])
    updated_db, outcomes_df = bill(db, [(2, payload((1, "2"), (1, None)))])
    assert listed(outcomes_df, "amount") == [(300,)]
    assert sorted(listed(updated_db.appointment_procedures)) == [(2, 1, 1), (2, 3, 7)]


def test_new_month_creates_invoices_in_first_request_order(db):
    april = datetime(2026, 4, 2, 9)
    updated_db, outcomes_df = bill(
        db, [(3, payload((3, 1))), (2, payload((2, 1)))], april
    )
    assert sorted(listed(outcomes_df, "request_id", "invoice_id", "item_id")) == [
        (1, 3, 2),
        (2, 4, 3),
    ]
    assert sorted(listed(updated_db.invoices))[2:] == [
        (3, 2, date(2026, 4, 2), 80, "PENDING"),
        (4, 1, date(2026, 4, 2), 200, "PENDING"),
    ]


def test_resolve_coverage_prefers_latest_expiry_with_nulls_last(db):
    cases = {
        1: (["2026-03-25"], 10),
        2: (["2026-03-24"], None),
        3: ([None, "2026-04-01"], 31),
        4: (["2026-03-24", None, None], 41),
        5: (["2026-04-01", "2027-01-01", "2027-01-01"], 51),
        6: ([], None),
    }
    coverages = [
        (patient_id * 10 + index, patient_id, 1, None, expiry)
        for patient_id, (expiries, _) in cases.items()
        for index, expiry in enumerate(expiries)
    ]
    appointments = [
        (patient_id, patient_id, 1, "2026-03-25 23:59", None, None)
        for patient_id in cases
    ]
    resolved_df = resolve_coverage(
        replace_tables(db, coverages=coverages, appointments=appointments)
    )
    expected = {
        patient_id: coverage_id for patient_id, (_, coverage_id) in cases.items()
    }
    assert dict(listed(resolved_df, "appointment_id", "coverage_id")) == expected


def test_batch_billing_matches_reference_model(
    spark, awkward_db, awkward_folder, awkward_rows, many_partitions
):
    model = ReferenceModel(awkward_rows, NOW)
    expected = model.run(model.bill, model.billing_requests)
    requests_df = read_table(spark, awkward_folder, "billing_requests")
    updated_db, outcomes_df = complete_and_bill(awkward_db, requests_df, NOW)
    assert {reason for _, reason in expected} == {None, *billing.ERROR_MESSAGES}
    assert len(model.invoices) > len(awkward_rows["invoices"]) + 1
    assert to_multiset(outcomes_df, "request_id", "reason") == to_multiset(expected)
    assert_tables_match_model(updated_db, model)


def test_batch_item_inserts_match_reference_model(
    spark, awkward_db, awkward_folder, awkward_rows, many_partitions
):
    model = ReferenceModel(awkward_rows, NOW)
    expected = model.run(model.admit, model.statements("INSERT", "invoice_items"))
    inserts_df = staff_log.item_inserts(
        read_table(spark, awkward_folder, "staff_actions")
    )
    updated_db, outcomes_df = admit_invoice_items(awkward_db, inserts_df)
    assert {reason for _, reason in expected} == {None, *items.MESSAGES}
    assert to_multiset(outcomes_df, "request_id", "reason") == to_multiset(expected)
    assert_tables_match_model(updated_db, model)


def test_catch_up_bills_once_and_retries_rejected_appointments(spark, tmp_path):
    rows = {
        **ROWS,
        "appointments": [
            (*appointment[:4], "COMPLETED", None)
            for appointment in ROWS["appointments"]
        ],
        "appointment_procedures": [(2, 2, None), (2, 3, 2), (2, 3, 2)],
    }
    store = Store(spark, str(tmp_path / "store")).attach(
        write_dataset(tmp_path / "input", rows)
    )
    catch_up_billing(store, NOW)
    assert sorted(listed(store.read("catch_up_outcomes"))) == [
        (2, None, 1, 360, 1, 2),
        (3, "NO_PROCEDURES", None, None, None, None),
    ]
    assert dict(listed(store.read("invoices"), "invoice_id", "total")) == {1: 540, 2: 0}

    late_arriving_df = from_rows(spark, "appointment_procedures", [(3, 1, 1)])
    load_rows(store, {"appointment_procedures": late_arriving_df})
    catch_up_billing(store, date(2026, 4, 1))
    assert listed(store.read("catch_up_outcomes")) == [(3, None, 2, 100, 3, 3)]
    assert max(listed(store.read("invoices"))) == (
        3,
        2,
        date(2026, 4, 1),
        100,
        "PENDING",
    )
    assert sorted(listed(store.read("invoice_items"), "appointment_id")) == [
        (1,),
        (2,),
        (3,),
    ]
