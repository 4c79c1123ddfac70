from datetime import UTC, datetime

import pytest

from carebill import book_appointments, from_rows, read_table, read_tables
from carebill.commands.booking import ERROR_MESSAGES
from carebill.commands.rebooking import rebook_taken_slots
from carebill.schema import TABLES_AND_FEEDS
from tests.one_at_a_time import ReferenceModel
from tests.practice import NOW
from tests.support import (
    assert_tables_match_model,
    to_multiset,
    listed,
    get_outcome_reasons,
    replace_tables,
)


def make_booking_requests(spark, rows):
    columns = ["patient_id", "doctor_id", "starts_at"]
    return from_rows(spark, "booking_requests", rows, columns, numbered=True)


def test_each_request_reports_first_validation_failure(spark, db):
    cases = [
        ((None, 99, "2026-12-01 09:00"), "MISSING_ARGUMENT"),
        ((99, 99, "2026-12-01 09:00"), "UNKNOWN_PATIENT"),
        ((1, 99, "2020-01-01 09:00"), "UNKNOWN_DOCTOR"),
        ((1, 1, NOW), "NOT_IN_FUTURE"),
        ((1, 1, "2026-03-25 12:00:00.000001"), None),
        ((1, 1, "2026-12-05 06:15"), "WEEKEND"),
        ((1, 1, "2026-12-01 06:30"), "OUTSIDE_HOURS"),
        ((1, 1, "2026-12-01 07:00"), None),
        ((1, 1, "2026-12-01 18:30"), None),
        ((1, 1, "2026-12-01 18:45"), "OFF_GRID"),
        ((1, 1, "2026-12-01 19:00"), "OUTSIDE_HOURS"),
        ((1, 1, "2026-12-01 18:30:15"), None),
        ((1, 2, "2026-12-01 18:30"), None),
    ]
    _, outcomes_df = book_appointments(
        db, make_booking_requests(spark, [request for request, _ in cases]), NOW
    )
    assert get_outcome_reasons(outcomes_df) == [reason for _, reason in cases]


def test_invalid_request_does_not_reserve_slot_and_rejections_have_messages(spark, db):
    conflicting_requests = [
        (patient_id, 1, "2026-12-01 10:30") for patient_id in (99, 1, 2)
    ]
    _, outcomes_df = book_appointments(
        db, make_booking_requests(spark, conflicting_requests), NOW
    )
    assert sorted(listed(outcomes_df)) == [
        (1, "UNKNOWN_PATIENT", None, "No patient has the id 99."),
        (2, None, 4, None),
        (
            3,
            "SLOT_TAKEN",
            None,
            "The slot at 2026-12-01 10:30:00 with doctor 1 is taken.",
        ),
    ]


def test_only_scheduled_appointments_reserve_a_slot(spark, db):
    statuses = ["SCHEDULED", "CANCELLED", "COMPLETED", None, "scheduled"]
    existing_rows = [
        (n, 1, 1, f"2026-12-01 1{n}:00", status, None)
        for n, status in enumerate(statuses)
    ]
    requests_df = make_booking_requests(
        spark, [(2, 1, row[3]) for row in existing_rows]
    )
    _, outcomes_df = book_appointments(
        replace_tables(db, appointments=existing_rows), requests_df, NOW
    )
    assert get_outcome_reasons(outcomes_df) == ["SLOT_TAKEN", None, None, None, None]


def test_ids_start_at_two_for_empty_table(spark, db):
    requests_df = make_booking_requests(spark, [(1, 1, "2026-12-01 10:00")])
    _, outcomes_df = book_appointments(
        replace_tables(db, appointments=[]), requests_df, NOW
    )
    assert listed(outcomes_df, "appointment_id") == [(2,)]


def test_rejects_timezone_aware_now(spark, db):
    with pytest.raises(ValueError, match="without a zone"):
        book_appointments(
            db, make_booking_requests(spark, []), datetime(2026, 3, 25, tzinfo=UTC)
        )


def test_batch_booking_matches_reference_model(
    spark, awkward_db, awkward_folder, awkward_rows, many_partitions
):
    model = ReferenceModel(awkward_rows, NOW)
    expected = model.run(model.book, model.booking_requests)
    requests_df = read_table(spark, awkward_folder, "booking_requests")
    updated_db, outcomes_df = book_appointments(awkward_db, requests_df, NOW)
    assert {reason for _, reason in expected} == {None, *ERROR_MESSAGES}
    assert to_multiset(outcomes_df, "request_id", "reason") == to_multiset(expected)
    assert_tables_match_model(updated_db, model)


@pytest.mark.parametrize("block_rows", [3, 1000])
def test_rebooking_offers_match_reference_model(
    spark, awkward_db, awkward_folder, awkward_rows, block_rows
):
    requests_df = read_table(spark, awkward_folder, "booking_requests")
    offers_df = rebook_taken_slots(awkward_db, requests_df, NOW, block_rows)
    expected = list(ReferenceModel(awkward_rows, NOW).offers())
    assert len(expected) > 30
    assert to_multiset(offers_df, "request_id", "offered_at") == to_multiset(expected)


def test_rebooking_offers_match_reference_model_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    model = ReferenceModel(
        {name: listed(read_table(spark, data_dir, name)) for name in TABLES_AND_FEEDS},
        NOW,
    )
    requests_df = read_table(spark, data_dir, "booking_requests")
    offers_df = rebook_taken_slots(read_tables(spark, data_dir), requests_df, NOW)
    assert to_multiset(offers_df, "request_id", "offered_at") == to_multiset(
        list(model.offers())
    )
