from carebill import (
    Store,
    audit,
    from_rows,
    initial_load,
    load_outcomes,
    load_rows,
    monthly_billing,
)
from carebill.queries.trial import run_trial_queue
from carebill.reports.reconciliation import invoice_total_drift
from carebill.schema import TABLES
from tests.practice import NOW
from tests.support import to_multiset, listed


def test_initial_load_is_idempotent_and_leaves_store_consistent(
    spark, tmp_path, awkward_folder, awkward_rows
):
    store = Store(spark, str(tmp_path))
    first_summary = to_multiset(initial_load(spark, awkward_folder, store.root))
    loaded_rows = {name: to_multiset(store.read(name)) for name in TABLES}
    assert to_multiset(initial_load(spark, awkward_folder, store.root)) == first_summary
    assert {name: to_multiset(store.read(name)) for name in TABLES} == loaded_rows
    assert all(loaded_rows.values())

    for name, table in TABLES.items():
        output_keys = to_multiset(store.read(name), *table.key) + to_multiset(
            store.read(f"{name}_quarantine"), *table.key
        )
        assert output_keys == to_multiset(
            list({row[: table.key_size] for row in awkward_rows[name]})
        ), name
    assert listed(audit(store.tables()).where("rule != 'total'")) == []
    assert listed(invoice_total_drift(store.tables())) == []
    assert to_multiset(store.read("monthly_billing")) == to_multiset(
        monthly_billing(store.tables())
    )
    assert store.snapshot().counters["patients"] == max(loaded_rows["patients"])[0]


def test_load_rows_appends_to_existing_tables_and_cascades_rejections(spark, store):
    doctor_rows = [
        (1, "Stored already", "L-7"),
        (5, "Stored licence", "L-1"),
        (6, None, "L-6"),
        (6, "Dr. Cedar", "L-6"),
        (6, "Same id", "L-8"),
    ]
    doctor_columns = ["doctor_id", "name", "license_no"]
    appointment_columns = ["appointment_id", "patient_id", "doctor_id", "starts_at"]
    appointment_rows = [(8, 1, 5, NOW), (9, 1, 6, NOW)]
    source_dfs = {
        "appointments": from_rows(
            spark, "appointments", appointment_rows, appointment_columns
        ),
        "doctors": from_rows(
            spark, "doctors", doctor_rows, doctor_columns, numbered=True
        ),
    }
    summary_df = load_rows(store, source_dfs)
    assert sorted(listed(summary_df)) == [
        ("appointments", 2, 1, 1, 9),
        ("doctors", 5, 2, 3, 6),
    ]
    doctor_names = dict(listed(store.read("doctors"), "doctor_id", "name"))
    assert doctor_names == {1: "Dr. Alder", 2: "Dr. Birch", 6: "Dr. Cedar"}
    assert dict(listed(store.read("doctors_quarantine"), "name", "reason")) == {
        "Stored licence": "check_unique:license_no",
        None: "check_not_null:name",
        "Same id": "check_unique:primary_key",
    }
    assert sorted(listed(store.read("appointments")))[3:] == [
        (9, 1, 6, NOW, "SCHEDULED", None)
    ]
    rejected_rows = listed(
        store.read("appointments_quarantine"), "appointment_id", "reason"
    )
    assert rejected_rows == [(8, "check_foreign_keys:doctor_id")]


def test_incremental_load_validates_items_and_updates_only_affected_invoice_totals(
    spark, store
):
    source_rows = {
        "appointments": [(n, 1, 1, NOW, "COMPLETED", None) for n in (1, 4)],
        "invoices": [(3, 1, NOW.date(), 77, None)],
        "invoice_items": [
            (1, 2, 4, 5),
            (2, 2, 2, -5),
            (3, 2, 4, -5),
            (4, 9, 1, 5),
            (5, 9, 4, 5),
            (6, 2, 4, 5),
            (7, 2, 4, 5),
        ],
    }
    load_rows(
        store,
        {name: from_rows(spark, name, rows) for name, rows in source_rows.items()},
    )
    reasons = [
        "NOT_COMPLETED",
        "INVALID_ROW",
        "DUPLICATE",
        "UNKNOWN_REFERENCE",
        None,
        "DUPLICATE",
    ]
    assert to_multiset(load_outcomes(store.snapshot())) == to_multiset(
        [("appointments", "4", None), ("invoices", "3", None)]
        + [
            ("invoice_items", key, reason)
            for key, reason in zip("234567", reasons, strict=True)
        ]
    )
    assert dict(listed(store.read("invoices"), "invoice_id", "total")) == {
        1: 0,
        2: 5,
        3: 77,
    }
    assert store.snapshot().counters["invoice_items"] == 6


def test_rejected_staff_statements_are_quarantined_with_all_columns(
    spark, awkward_folder
):
    result = run_trial_queue(spark, awkward_folder, "invoice-statuses")
    quarantine_df = result.read("invoices_status_quarantine")
    assert to_multiset(quarantine_df) == to_multiset(
        result.read("invoices_status_outcomes").where("reason IS NOT NULL")
    )
    assert ("SCHEDULED", "INVALID_STATUS") in to_multiset(
        quarantine_df, "status", "reason"
    )
