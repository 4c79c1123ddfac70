from datetime import datetime

import pytest

from carebill import (
    Billing,
    Booking,
    ItemAdmission,
    Store,
    agenda,
    daily_close,
    initial_load,
    monthly_billing,
    read_table,
)
from carebill.queries.storage import second_daily_close
from carebill.queries.trial import NEXT_NOW, NEXT_FEED_PREFIX
from carebill.schema import FEEDS, TABLES
from tests.one_at_a_time import ReferenceModel, RequestRejected, reject_if
from tests.practice import NOW, ROWS, statement
from tests.support import (
    assert_tables_match_model,
    to_multiset,
    listed,
    get_outcome_reasons,
    write_dataset,
)

DELETE_APPOINTMENT = "DELETE", "appointments"


def stop(*_):
    raise InterruptedError


def test_interrupted_close_resumes_without_rerunning_completed_steps(
    spark, tmp_path, awkward_folder, awkward_rows, monkeypatch
):
    store_dir = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ItemAdmission, "decide", stop)
        daily_close(spark, awkward_folder, store_dir, NOW)
    assert Store(spark, store_dir).snapshot().version == 0

    monkeypatch.setattr(Booking, "decide", stop)
    monkeypatch.setattr(Billing, "decide", stop)
    for _ in range(2):
        store = daily_close(spark, awkward_folder, store_dir, NOW)
    assert store.snapshot().version == 1

    model = ReferenceModel(awkward_rows, NOW)
    model.close()
    assert_tables_match_model(store.tables(), model)
    assert to_multiset(store.read("agenda")) == to_multiset(agenda(store.tables()))
    assert to_multiset(store.read("monthly_billing")) == to_multiset(
        monthly_billing(store.tables())
    )
    assert store.read("billing_outcomes").count() == len(model.billing_requests)
    folders = [
        folder
        for dataset in store.snapshot().datasets.values()
        for folder in dataset.folders
    ]
    assert all(folder.path.startswith(store.root) for folder in folders)


def test_next_close_updates_previous_snapshot_incrementally(spark, tmp_path):
    booking_request = (1, NOW, 2, 1, datetime(2026, 3, 26, 9), None)
    first_day_dir = write_dataset(
        tmp_path / "first", {**ROWS, "booking_requests": [booking_request]}
    )
    billing_request = (1, NOW, 4, '[{"procedure_id": 3}]')
    second_day_dir = write_dataset(
        tmp_path / "second",
        {"booking_requests": [booking_request], "billing_requests": [billing_request]},
    )
    daily_close(spark, first_day_dir, str(tmp_path / "books"), NOW)
    store = daily_close(
        spark, second_day_dir, str(tmp_path / "books"), datetime(2026, 3, 26, 20)
    )
    assert get_outcome_reasons(store.read("booking_outcomes")) == get_outcome_reasons(
        store.read("billing_outcomes")
    )
    assert get_outcome_reasons(store.read("billing_outcomes")) == [None]
    assert (
        dict(listed(store.read("agenda"), "appointment_id", "status"))[4] == "COMPLETED"
    )
    assert dict(listed(store.read("invoices"), "invoice_id", "total")) == {1: 260, 2: 0}
    assert to_multiset(store.read("agenda")) == to_multiset(agenda(store.tables()))
    assert store.snapshot().added_since(store.snapshot(1), "agenda").count() == 1


def simulate_second_close(rows):
    """Yield the expected outcomes of the second close by processing its feeds sequentially."""
    model = ReferenceModel(rows, NOW)
    model.close()
    model.now = NEXT_NOW
    next_feeds = ReferenceModel(
        {name: rows[NEXT_FEED_PREFIX + name] for name in FEEDS}, NEXT_NOW
    )
    item_inserts = next_feeds.statements("INSERT", "invoice_items")
    deleted_ids = set()

    def delete_appointment(request):
        if request.appointment_id not in deleted_ids:
            model.delete_known(request)
            deleted_ids.add(request.appointment_id)
        raise RequestRejected("DELETED")

    outcomes = []
    for job, handler, requests, processed_requests in [
        (
            "book_appointments",
            model.book,
            next_feeds.booking_requests,
            model.booking_requests,
        ),
        (
            "complete_and_bill",
            model.bill,
            next_feeds.billing_requests,
            model.billing_requests,
        ),
        ("admit_invoice_items", model.admit, item_inserts, model.staff_actions),
        (
            "delete_appointments",
            delete_appointment,
            next_feeds.statements(*DELETE_APPOINTMENT),
            model.staff_actions,
        ),
    ]:
        for request_id, request in requests.items():
            try:
                reject_if(request_id in processed_requests, "REPEAT")
                outcomes.append((job, request_id, "ACCEPTED", handler(request)))
            except RequestRejected as rejection:
                outcomes.append((job, request_id, str(rejection), None))
    for job, request_id, outcome, new_id in outcomes:
        if new_id is None or job == "book_appointments":
            yield job, request_id, outcome, new_id, None, None, None, None
        else:
            item = model.invoice_items[new_id]
            invoice_fields = (
                item.invoice_id,
                item.amount,
                model.invoices[item.invoice_id].total,
            )
            yield job, request_id, outcome, item.appointment_id, new_id, *invoice_fields


def test_second_close_skips_duplicate_requests_and_bills_in_new_month(
    spark, awkward_folder, awkward_rows
):
    assert to_multiset(second_daily_close(spark, awkward_folder)) == to_multiset(
        [*simulate_second_close(awkward_rows)]
    )


def test_id_of_appointment_booked_and_deleted_in_same_close_is_not_reused(
    spark, tmp_path
):
    request_fields = (NOW, 2, 1, datetime(2026, 12, 1, 9), None)
    feeds = {
        "booking_requests": [(5, *request_fields)],
        "staff_actions": [statement(1, *DELETE_APPOINTMENT, appointment_id=4)],
        "next_booking_requests": [(5, *request_fields), (2, *request_fields)],
    }
    outcomes_df = second_daily_close(spark, write_dataset(tmp_path, ROWS | feeds))
    actual = listed(outcomes_df, "request_id", "outcome", "appointment_id")
    assert sorted(actual) == [(2, "ACCEPTED", 5), (5, "REPEAT", None)]


def test_close_updates_loaded_store_via_working_set(
    spark, tmp_path, sample_data, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    monkeypatch.setattr("carebill.sources.store.KEY_RANGES_BYTES", 0)
    input_dir = str(sample_data / "sf0.001")
    store_dir = str(tmp_path)
    initial_load(spark, input_dir, store_dir)
    initial_snapshot = Store(spark, store_dir).snapshot()
    rows = {name: listed(initial_snapshot.read(name)) for name in TABLES}
    model = ReferenceModel(
        rows | {name: listed(read_table(spark, input_dir, name)) for name in FEEDS}, NOW
    )

    final_snapshot = daily_close(spark, input_dir, store_dir, NOW).snapshot()
    model.close()
    assert_tables_match_model(final_snapshot.tables(), model)
    assert [
        folder.trimmed for folder in final_snapshot.datasets["appointments"].folders
    ] == [True, False]
    assert final_snapshot.datasets["patients"] == initial_snapshot.datasets["patients"]
