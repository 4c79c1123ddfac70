"""End-to-end test on the small practice dataset; each step uses the previous step's tables."""

from datetime import date, datetime
from decimal import Decimal

import carebill
from carebill.reports.billing import sort_billing_report
from tests.practice import NOW
from tests.support import make_df, listed, get_outcome_reasons


def test_end_to_end_from_booking_to_monthly_report(spark, db):
    db = db.replace(invoices=carebill.recompute_invoice_totals(db))
    assert dict(listed(db.invoices, "invoice_id", "total")) == {1: 180, 2: 0}
    assert listed(carebill.completed_by_insurer(db, 1), "appointment_id") == [(1,)]
    assert carebill.appointments_on(db, NOW.date()).count() == 3
    assert carebill.appointments_on(db, NOW.date(), "SCHEDULED").count() == 2

    booking_request = (1, NOW, 1, 2, datetime(2026, 12, 1, 10, 30), "Follow-up")
    db, booking_outcomes = carebill.book_appointments(
        db, carebill.from_rows(spark, "booking_requests", [booking_request]), NOW
    )
    assert listed(booking_outcomes) == [(1, None, 4, None)]

    schema = (
        "request_id long, invoice_id long, appointment_id long, amount decimal(10,2)"
    )
    premature_item_df = make_df(spark, schema, [(1, 1, 2, Decimal(100))])
    db, item_outcomes = carebill.admit_invoice_items(db, premature_item_df)
    assert get_outcome_reasons(item_outcomes) == ["NOT_COMPLETED"]

    payload = '[{"procedure_id": 1, "quantity": 1}, {"procedure_id": 2, "quantity": 1}]'
    db, billing_outcomes = carebill.complete_and_bill(
        db, carebill.from_rows(spark, "billing_requests", [(1, NOW, 2, payload)]), NOW
    )
    assert listed(billing_outcomes) == [(1, None, 1, 1, 2, 300, None)]
    assert sorted(listed(db.invoice_items)) == [(1, 1, 1, 180), (2, 1, 2, 300)]
    assert sorted(listed(db.appointment_procedures))[2:] == [(2, 1, 1), (2, 2, 1)]
    assert dict(listed(db.invoices, "invoice_id", "total")) == {1: 480, 2: 0}

    agenda = carebill.agenda(db, ordered=True)
    assert listed(agenda, "appointment_id", "time_of_day", "status") == [
        (1, "08:00", "COMPLETED"),
        (2, "09:00", "COMPLETED"),
        (3, "10:00", "SCHEDULED"),
        (4, "10:30", "SCHEDULED"),
    ]
    assert listed(sort_billing_report(carebill.monthly_billing(db))) == [
        (2, "Ábaco Health", date(2026, 3, 1), 0, 0),
        (1, "Zenith Mutual", date(2026, 3, 1), 2, 480),
    ]

    db, deletion_outcomes = carebill.delete_appointments(db, "appointment_id IN (1, 3)")
    assert sorted(listed(deletion_outcomes)) == [
        (1, "COMPLETED", "PROTECTED"),
        (3, "SCHEDULED", "DELETED"),
    ]
    assert sorted(listed(db.appointments, "appointment_id")) == [(1,), (2,), (4,)]
    assert listed(carebill.audit(db)) == []
