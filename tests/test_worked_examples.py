"""Test queries on small edge-case inputs against hand-computed results.

Each example overrides some tables of the small practice dataset. All rows are synthetic.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest

from carebill.queries import all_queries
from carebill.schema import TABLES
from tests.practice import NOW, ROWS, statement
from tests.support import to_multiset, write_dataset

TODAY, MARCH = NOW.date(), date(2026, 3, 1)
NINE_AM = datetime(2026, 3, 26, 9)
SCHEDULED = "SCHEDULED"
COMPLETED = "COMPLETED"
CANCELLED = "CANCELLED"
EXAMPLES = {}


def example(query, expected, **tables):
    EXAMPLES[query] = expected, ROWS | tables


def add_row_numbers(*rows):
    return [(row_number, *row) for row_number, row in enumerate(rows, start=1)]


def visits(*rows):
    """Build appointment rows with IDs 1, 2, ... from (patient, doctor, time, status) tuples."""
    return add_row_numbers(*((*row, None) for row in rows))


def days_ago(days):
    return TODAY - timedelta(days)


def make_status_update(action_id, appointment_id, status, **kwargs):
    fields = {"appointment_id": appointment_id, "status": status, **kwargs}
    return statement(action_id, "UPDATE", "appointments", **fields)


def item(action_id, invoice_id, appointment_id, amount, **kwargs):
    fields = {
        "invoice_id": invoice_id,
        "appointment_id": appointment_id,
        "amount": D(amount),
    }
    return statement(action_id, "INSERT", "invoice_items", **fields, **kwargs)


SAME_SLOT_ROWS = {
    "appointments": visits(
        (1, 1, NINE_AM, COMPLETED), (2, 1, NINE_AM, SCHEDULED), (3, 2, NINE_AM, None)
    ),
    "staff_actions": [
        make_status_update(1, 1, SCHEDULED),
        make_status_update(2, 2, CANCELLED),
        make_status_update(3, 1, SCHEDULED),
        make_status_update(4, 2, SCHEDULED),
        make_status_update(5, 2, None),
        make_status_update(6, 3, "completed"),
        make_status_update(7, 9, CANCELLED),
    ],
}
example(
    "update_appointment_status",
    [(1, COMPLETED, SCHEDULED, 3), (2, SCHEDULED, None, 5), (3, None, None, None)],
    **SAME_SLOT_ROWS,
)
example(
    "appointment_status_history",
    [
        (2, 2, "kim", NOW, SCHEDULED, CANCELLED, False),
        (3, 1, "kim", NOW, COMPLETED, SCHEDULED, True),
        (5, 2, "kim", NOW, CANCELLED, None, False),
    ],
    **SAME_SLOT_ROWS,
)
example(
    "invoice_item_details",
    [
        (1, 1, 1, 4, D("33.33")),
        (1, 1, 2, 2, D("33.33")),
        (1, 1, 3, 5, D("33.34")),
        (2, 2, None, None, D("0.07")),
    ],
    appointment_procedures=[(1, 1, 4), (1, 2, 2), (1, 3, 5), (1, 3, 5), (2, 1, 0)],
    invoice_items=add_row_numbers((1, 1, D(100)), (2, 2, D("0.07"))),
)
example(
    "unauthorized_changes",
    [(1, NOW, "kim", "UPDATE", "appointments", 2, None)],
    staff_actions=[
        make_status_update(1, 2, CANCELLED, user_roles=["billing"]),
        make_status_update(2, 2, "NO_SHOW", user_roles=["billing"]),
        make_status_update(3, 3, CANCELLED, user_roles=["front_desk"]),
        item(4, 1, 1, 5, user_roles=["front_desk"]),
    ],
)
example(
    "routine_privilege_gaps",
    [
        ("kim", "complete_and_bill", "appointments", "UPDATE"),
        ("kim", "complete_and_bill", "coverages", "SELECT"),
        ("kim", "completed_by_insurer", "coverages", "SELECT"),
    ],
    staff_actions=[
        statement(1, "SELECT", "doctors", user_roles=["billing"]),
        statement(
            2,
            "SELECT",
            "doctors",
            user_name="lee",
            user_roles=["billing", "front_desk"],
        ),
    ],
)
example(
    "unused_privileges",
    [
        *(("kim", name, "SELECT") for name in ("insurers", "price_list", "agenda")),
        *(
            ("kim", name, "EXECUTE")
            for name in ("appointments_on", "book_appointments")
        ),
        *(
            ("kim", name, privilege)
            for name in ("patients", "coverages", "appointments")
            for privilege in ("SELECT", "INSERT", "UPDATE")
        ),
    ],
    staff_actions=[
        statement(1, "SELECT", "doctors", user_roles=["front_desk"]),
        statement(2, "select", "agenda", user_roles=[]),
    ],
)
example(
    "catch_up_billing",
    [(1, None, 1, D(381), 1, 2)],
    price_list=[*ROWS["price_list"], (4, "Swab", D(1))],
    appointment_procedures=[(1, procedure_id, None) for procedure_id in (1, 2, 3, 4)],
    invoice_items=[],
)
example(
    "price_lines",
    [
        (1, 1, 1, 1, D("99999999.99"), D("99999999.99"), D("99999999.99"), False),
        (1, 2, 2, 0, D("0.01"), None, D("99999999.99"), False),
        (1, 3, 2, 1, D("0.01"), D("0.01"), D("100000000.00"), True),
        (2, 1, 9, 1, None, None, D(0), False),
    ],
    price_list=add_row_numbers(("Costly", D("99999999.99")), ("Cheap", D("0.01"))),
    billing_requests=add_row_numbers(
        (
            NOW,
            2,
            '[{"procedure_id":1},{"procedure_id":2,"quantity":0},{"procedure_id":2}]',
        ),
        (NOW, None, '[{"procedure_id":9}]'),
    ),
)
example(
    "rejection_summary",
    [
        ("book_appointments", "ACCEPTED", 1, 0.25),
        ("book_appointments", "SLOT_TAKEN", 3, 0.75),
        ("complete_and_bill", "NEGATIVE_AMOUNT", 1, 0.25),
        ("complete_and_bill", "INVALID_INTEGER", 1, 0.25),
        ("complete_and_bill", "ACCEPTED", 1, 0.25),
        ("complete_and_bill", "ALREADY_COMPLETED", 1, 0.25),
        ("admit_invoice_items", "NOT_COMPLETED", 1, 1.0),
    ],
    price_list=add_row_numbers(("Visit", D(5)), ("Rebate", D(-5))),
    booking_requests=add_row_numbers(*[(NOW, 1, 1, NINE_AM, None)] * 4) * 2,
    billing_requests=add_row_numbers(
        (NOW, 2, '[{"procedure_id":2}]'),
        (NOW, 2, '[{"procedure_id":1' + "0" * 1000 + "}]"),
        (NOW, 2, '[{"procedure_id":2},{"procedure_id":"' + "0" * 1500 + '1"}]'),
        (NOW, 2, None),
    ),
    staff_actions=[item(1, 1, 2, 5)],
)
example(
    "monthly_billing_snapshot",
    [(1, MARCH, 1, D(180), 2, D("180.01")), (2, MARCH, 0, D(0), 0, D(0))],
    appointments=visits(*[(1, 1, NOW, COMPLETED)] * 2),
    staff_actions=[
        item(1, 2, 1, 5),
        item(2, 2, 2, -1),
        item(3, 1, 2, "0.01"),
        item(4, 2, 2, 5),
    ],
)
example(
    "settle_invoices",
    [(1, 1, D(7), "PAID", TODAY, 84), (2, 2, None, None, None, None)],
    invoices=add_row_numbers(
        (1, date(2025, 12, 31), D(7), "PENDING"), (2, TODAY, None, "PAID")
    ),
    staff_actions=[
        statement(action_id, "UPDATE", "invoices", invoice_id=invoice_id, status=status)
        for action_id, invoice_id, status in add_row_numbers(
            (1, "PAID"), (1, "PAID "), (2, None)
        )
    ],
)
example(
    "sql_views",
    [
        *zip(TABLES, (3, 1, 2, 3, 3, 3, 2, 2, 1), strict=True),
        ("agenda", 2),
        ("monthly_billing", 3),
    ],
    doctors=ROWS["doctors"][:1],
    invoices=add_row_numbers((1, TODAY, None, None), (1, None, None, None)),
)
example(
    "doctor_utilization",
    [(1, MARCH, 6, 3, 1, 1, 2, 2 / (24 * 22))],
    appointments=visits(
        (1, 1, NOW, SCHEDULED),
        (1, 1, NOW + timedelta(minutes=29), SCHEDULED),
        (1, 1, NOW + timedelta(minutes=30), COMPLETED),
        (1, 1, NOW + timedelta(hours=7), COMPLETED),
        (1, 1, NOW + timedelta(days=3), COMPLETED),
        (1, 1, NINE_AM, CANCELLED),
        (1, 9, NINE_AM, COMPLETED),
    ),
)
example(
    "patient_double_bookings",
    [(9, NINE_AM, 3, 1, 1, 3)],
    appointments=visits(
        *[(9, 1, NINE_AM, SCHEDULED)] * 2,
        (9, None, NINE_AM, SCHEDULED),
        (9, 2, NINE_AM, "SCHEDULED "),
        (9, 2, NINE_AM + timedelta(seconds=1), SCHEDULED),
        *[(None, 1, NINE_AM, SCHEDULED)] * 2,
    ),
)
LATE_NIGHT_START = datetime(2026, 3, 25, 23, 45)
JUST_UNDER_30_MIN_LATER = LATE_NIGHT_START + timedelta(minutes=30, microseconds=-1)
example(
    "doctor_near_conflicts",
    [(2, 1, LATE_NIGHT_START, 1), (3, 1, JUST_UNDER_30_MIN_LATER, 1)],
    appointments=visits(
        *(
            (1, 1, time, SCHEDULED)
            for time in (
                LATE_NIGHT_START - timedelta(minutes=30),
                LATE_NIGHT_START,
                JUST_UNDER_30_MIN_LATER,
            )
        ),
        (1, 2, LATE_NIGHT_START, SCHEDULED),
    ),
)
example(
    "upcoming_without_coverage",
    [(2, 2, NINE_AM, "EXPIRED", TODAY), (3, 3, NINE_AM, "NO_CARD", None)],
    coverages=add_row_numbers(
        (1, 1, None, NINE_AM.date()), (2, 1, None, TODAY), (3, 9, None, None)
    ),
    appointments=visits(
        *((n, 1, NINE_AM, SCHEDULED) for n in (1, 2, 3)), (3, 1, NOW, SCHEDULED)
    ),
)
example(
    "overlapping_cards",
    [(1, 1, 3, 2, 2)],
    coverages=add_row_numbers(
        (1, 1, "a", None),
        (1, 1, "a ", TODAY),
        (1, 1, None, TODAY),
        (1, 1, "b", days_ago(1)),
        (2, 1, "c", days_ago(1)),
        (2, 1, "c", None),
    ),
)
example(
    "return_visits",
    [("General Practice", 3, 1, 1 / 3), ("Cardiology", 1, 0, 0.0)],
    appointments=visits(
        (1, 1, datetime(2025, 12, 2, 0, 1), COMPLETED),
        (1, None, datetime(2026, 1, 1, 23, 59), COMPLETED),
        (2, 1, datetime(2025, 12, 1, 8), COMPLETED),
        (2, 1, datetime(2025, 12, 1, 23, 59), COMPLETED),
        (2, 2, datetime(2026, 1, 1, 0, 1), COMPLETED),
    ),
)
example(
    "patient_summary",
    [(1, 1, 1, NOW, NINE_AM, 2, D("180.50")), (2, 0, 0, None, None, 0, D(0))],
    patients=ROWS["patients"][:2],
    coverages=add_row_numbers(
        (1, 1, None, TODAY), (1, 9, None, None), (2, 1, None, days_ago(1))
    ),
    appointments=visits(
        *((1, 1, NOW, status) for status in (COMPLETED, CANCELLED, SCHEDULED)),
        (1, 1, NINE_AM, SCHEDULED),
    ),
    invoice_items=add_row_numbers((1, 1, D(180)), (9, 2, D("0.50")), (1, 1, None)),
)
example(
    "billing_trend",
    [
        (1, date(2025, 11, 1), D(10), None, D(10)),
        (1, date(2025, 12, 1), D(0), D(-10), D(10)),
        (1, date(2026, 1, 1), D(4), D(4), D(4)),
    ],
    invoices=add_row_numbers(
        (1, date(2025, 11, 30), None, CANCELLED),
        (1, date(2026, 1, 1), None, None),
        (2, None, None, None),
    ),
    invoice_items=add_row_numbers(
        (1, 1, D(10)), (2, 2, D(5)), (2, 3, D(-1)), (3, 3, D(9))
    ),
)
example(
    "receivables_aging",
    [
        (1, "0-30", 2, D(180), days_ago(30)),
        (1, "31-60", 2, D(0), days_ago(60)),
        (1, "61-90", 2, D(0), days_ago(90)),
        (1, "over_90", 1, D(0), days_ago(91)),
        (None, "undated", 1, D(0), None),
    ],
    invoices=add_row_numbers(
        *(
            (1, days_ago(days), D(1), "PENDING")
            for days in (-1, 30, 31, 60, 61, 90, 91)
        ),
        (None, None, None, "PENDING"),
        (1, TODAY, None, "PAID"),
    ),
)
example(
    "revenue_by_specialty",
    [
        ("doctor", None, 1, 1, 1, D(10)),
        ("doctor", None, 2, 2, 2, D("0.01")),
        ("specialty", None, None, 3, 2, D("10.01")),
        ("total", None, None, 3, 2, D("10.01")),
    ],
    doctors=add_row_numbers(("Dr. Alder", "L-1", None), ("Dr. Birch", "L-2", None)),
    appointments=visits((1, 1, NOW, None), (1, 2, NOW, None), (2, 2, NOW, None)),
    invoices=add_row_numbers((1, TODAY, None, None), (1, TODAY, None, CANCELLED)),
    invoice_items=add_row_numbers(
        (1, 1, D(10)), (1, 2, D("0.01")), (1, 3, None), (2, 3, D(7))
    ),
)
example(
    "insurer_activity",
    [(1, 2, 1, 2, 1), (2, 1, 1, 1, 0)],
    coverages=add_row_numbers(
        *((*card, None, days_ago(9)) for card in [(1, 1), (1, 1), (9, 1), (1, 2)])
    ),
)
example(
    "top_procedures_by_insurer",
    [(1, 1, 1, "Office visit", 2, D(200)), (1, 2, 2, "Ultrasound", 1, D(200))],
    appointment_procedures=[(1, 2, None), (1, 1, 2), (1, 1, 2), (1, 3, 0), (2, 3, 9)],
    invoice_items=add_row_numbers((1, 1, D(1)), (1, 1, D(1))),
)
example(
    "unbilled_appointments",
    [(2, None, -1, D(20)), (3, 3, None, D(0))],
    appointments=visits(
        *((*v, COMPLETED) for v in [(1, 1, NOW), (None, 1, NINE_AM), (3, 1, None)])
    ),
    appointment_procedures=[(2, 1, None), (2, 1, None), (2, 3, -1), (2, 9, 1)],
)
example(
    "item_price_reconciliation",
    [(2, 1, D("179.99"), D(180), D("-0.01")), (4, None, None, D(0), None)],
    invoice_items=add_row_numbers(
        (1, 1, D(180)), (1, 1, D("179.99")), (1, 2, D(0)), (1, None, None)
    ),
)
example(
    "billed_item_audit",
    [
        (2, "OTHER_INSURER", 2, 1, None),
        (3, "NO_INVOICE", None, 1, None),
        (4, "NO_APPOINTMENT", 1, None, None),
        (5, "NOT_COMPLETED", 1, 2, None),
        (6, "NO_VALID_COVERAGE", 2, None, None),
    ],
    appointments=visits(
        (1, 1, NOW, COMPLETED),
        (3, 1, datetime(2026, 6, 30, 23), "completed"),
        (3, 1, datetime(2026, 7, 1), COMPLETED),
    ),
    invoice_items=add_row_numbers(
        *((*i, None) for i in [(1, 1), (2, 1), (9, 1), (1, 9), (1, 2), (2, 3)])
    ),
)
example(
    "check_statuses",
    [*(("appointments", "status", key) for key in "234"), ("invoices", "status", "1")],
    appointments=visits(
        *((1, 1, NOW, s) for s in (None, "COMPLETED ", "", "PAID", CANCELLED))
    ),
    invoices=add_row_numbers((1, TODAY, None, "paid"), (1, TODAY, None, CANCELLED)),
)
example(
    "check_widths",
    [
        ("doctors", "name", "2"),
        ("doctors", "license_no", "2"),
        ("invoices", "total", "2"),
    ],
    doctors=add_row_numbers(
        ("🙂" * 100, "x" * 20 + "  ", None), ("é" * 51, "x" * 20 + "\t", None)
    ),
    invoices=add_row_numbers(
        (1, TODAY, D("99999999.99"), None), (1, TODAY, D("-100000000"), None)
    ),
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_query(query, input_dir):
        return all_queries()[query](
            spark, write_dataset(input_dir, EXAMPLES[query][1])
        ).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_result(results, name):
    assert to_multiset(results[name].result()) == to_multiset(EXAMPLES[name][0])
