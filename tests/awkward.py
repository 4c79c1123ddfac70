"""Small randomized tables full of edge cases and colliding values.

All data is synthetic, including the personal details and the malformed JSON. Only two invariants
hold: keys are never null, and rows with the same key are exact duplicates.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from carebill.queries.trial import NEXT_FEED_PREFIX
from carebill.schema import FEEDS
from tests.practice import NOW

NAMES = [
    "Ada",
    "ada",
    "Ada ",
    "José",
    "José",
    "",
    "🙂" * 100,
    "x" * 100 + "  ",
    "y" * 101,
]
DAYS = [
    NOW.date() + timedelta(days)
    for days in (-800, -91, -90, -61, -60, -31, -30, -24, 0, 1, 7)
]
FUTURE_TIMES = [
    datetime(2026, 3, 25, 12, 30),
    datetime(2026, 3, 26, 7),
    datetime(2026, 3, 26, 7, 0, 15),
    datetime(2026, 3, 26, 7, 30),
    datetime(2026, 3, 27, 18, 30),
    datetime(2026, 3, 27, 18, 30, 0, 1),
    datetime(2026, 3, 30, 7),
    datetime(2026, 4, 8, 12),
]
UNBOOKABLE_TIMES = [
    NOW,
    datetime(1969, 12, 31, 23, 45),
    datetime(1970, 1, 1, 0, 10),
    datetime(2018, 11, 4, 0, 30),
    datetime(2026, 2, 23, 9),
    datetime(2026, 3, 25, 23, 59, 59, 999999),
    datetime(2026, 3, 26),
    datetime(2026, 3, 26, 7, 29, 59, 999999),
    datetime(2026, 3, 26, 19),
    datetime(2026, 3, 28, 6, 15),
    datetime(2026, 3, 29, 10),
]
AMOUNTS = [
    Decimal(text)
    for text in ("0.00", "0.01", "19.99", "250.00", "99999999.99", "-5.00")
]
APPOINTMENT_STATUSES = ["SCHEDULED", "COMPLETED"] * 5 + [
    "CANCELLED",
    "completed",
    "SCHEDULED ",
    "",
]
INVOICE_STATUSES = ["PENDING"] * 4 + ["PAID", "CANCELLED", "Pending", "s" * 21]
VALID_ELEMENTS = [
    '{"procedure_id":1}',
    '{"procedure_id":1,"quantity":3}',
    '{"quantity":null, "procedure_id":2}',
    '{"procedure_id":" 3 ","quantity":"+02"}',
    '{"procedure_id":9,"procedure_id":2,"Quantity":7,"kit":{"quantity":9},"note":"\\"a\\" \\\\"}',
    '{"procedure_id":4}',
    '{"procedure_id":4,"quantity":1}',
    '{"procedure_id":6}',
]
INVALID_ELEMENTS = [
    '{"procedure_id":5}',
    '{"procedure_id":77}',
    '{"procedure_id":1.0}',
    '{"procedure_id":9223372036854775808}',
    '{"procedure_id":1,"quantity":0}',
    '{"procedure_id":1,"quantity":2147483648}',
    '{"procedure_id":4,"quantity":2147483647}',
    '{"procedure_id":1,"procedure_id":null}',
    '{"quantity":true}',
    '"{\\"procedure_id\\":1}"',
    '[{"procedure_id":1}]',
    "null",
    "7",
]
NON_ARRAY_PAYLOADS = [
    "",
    "null",
    '{"procedure_id":1}',
    '[{"procedure_id":1}',
    '[{"procedure_id":1}] and',
]
STATEMENTS = [
    *[("INSERT", "invoice_items"), ("INSERT", "appointment_procedures")] * 3,
    *[("INSERT", "invoices"), ("UPDATE", "invoices")],
    *[("UPDATE", "appointments"), ("DELETE", "appointments")] * 2,
    *[("SELECT", "agenda"), ("UPDATE", "agenda"), ("EXECUTE", "complete_and_bill")],
    *[
        ("DELETE", "payroll"),
        ("insert", "invoices"),
        (None, "patients"),
        ("SELECT", None),
    ],
]
ROLES = [
    [],
    ["admin"],
    ["billing"],
    ["front_desk", "front_desk"],
    ["Admin", None, "billing"],
]
OMITTED_COLUMNS = [
    [],
    ["quantity"],
    ["amount", "status"],
    ["issued_on", None],
    ["total", "insurer_id"],
]


def make_rows(seed):
    """Generate rows for all tables and two deliveries of each feed.

    The second delivery reuses some ids from the first with different contents, and adds new ids
    both below and above the first delivery's max id.
    """
    rows = _make_delivery(seed, range(2**40, 2**40 + 7000, 7))
    next_delivery = _make_delivery(-seed - 1, range(2**40 + 1001, 2**40 + 11_001, 10))
    return rows | {NEXT_FEED_PREFIX + name: next_delivery[name] for name in FEEDS}


def _make_delivery(seed, arrival_ids):
    """Generate rows for each table and feed. Some foreign keys reference ids that don't exist."""
    rng = random.Random(seed)

    def choice_or_null(values):
        return None if rng.random() < 0.07 else rng.choice(values)

    def make_table(keys, *column_values):
        return [(key, *map(choice_or_null, column_values)) for key in keys]

    def add_duplicates(rows):
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 5), len(rows) * 6 // 5
        )

    def make_payload():
        elements = rng.choices(
            VALID_ELEMENTS * 4 + INVALID_ELEMENTS, k=rng.choice(payload_sizes)
        )
        return (
            choice_or_null(NON_ARRAY_PAYLOADS)
            if rng.random() < 0.1
            else f"[{','.join(elements)}]"
        )

    payload_sizes = [0, 1, 1, 1, 2, 2, 3, 3, 4]
    patient_ids = range(-1, 22)
    doctor_ids = range(1, 10)
    insurer_ids = range(1, 9)
    procedure_ids = range(1, 8)
    appointment_ids = range(1, 400)
    invoice_ids = range(1, 37)
    quantities = [-1, 0, 1, 1, 2, 2**31 - 1]
    times = FUTURE_TIMES + UNBOOKABLE_TIMES
    tax_ids = [*map(str, range(30)), "1.2", "1-2 ", "", "none", "١٢", "9" * 15]
    phones = ["(0) 11", "011", "12", "no phone", "3" * 21]
    emails = ["a@x.example", " A@X.example ", "é@x.example", "É@x.example", " "]
    prices = [Decimal(text) for text in ("10.50", "0.00", "333.33", "99999999.99")]
    key_pairs = {
        (rng.choice(appointment_ids[::3]), rng.choice(procedure_ids))
        for _ in range(400)
    }
    action_args = (
        appointment_ids,
        invoice_ids,
        insurer_ids,
        procedure_ids,
        quantities,
        AMOUNTS,
        DAYS,
    )
    action_args += (APPOINTMENT_STATUSES + INVOICE_STATUSES * 2, OMITTED_COLUMNS)
    return {
        "patients": make_table(
            patient_ids[:-2], NAMES, tax_ids, [date(1900, 1, 1), *DAYS], phones, emails
        ),
        "doctors": make_table(
            doctor_ids[:-1], NAMES, tax_ids, ["Skin", "skin ", "Heart", "z" * 51]
        ),
        "insurers": make_table([*insurer_ids[:-1], 50], NAMES, tax_ids, phones),
        "coverages": make_table(
            range(1, 60), patient_ids, insurer_ids, ["c1", "C1", "c" * 51], DAYS[-5:]
        ),
        "appointments": make_table(
            appointment_ids[:-15],
            patient_ids,
            doctor_ids,
            times,
            APPOINTMENT_STATUSES,
            ["a\n\t'b"],
        ),
        "price_list": [
            (key, choice_or_null(NAMES), price)
            for key, price in enumerate([*prices, None, Decimal("-20.00")], start=1)
        ],
        "appointment_procedures": add_duplicates(
            [(*p, choice_or_null(quantities)) for p in sorted(key_pairs)]
        ),
        "invoices": make_table(
            invoice_ids[:-6],
            insurer_ids,
            DAYS,
            [*AMOUNTS, Decimal("-100000000.00")],
            INVOICE_STATUSES,
        ),
        "invoice_items": make_table(
            range(3, 500, 3), invoice_ids, appointment_ids, AMOUNTS
        ),
        "booking_requests": add_duplicates(
            make_table(
                arrival_ids[:300],
                times,
                patient_ids,
                doctor_ids,
                FUTURE_TIMES * 3 + times,
                NAMES,
            )
        ),
        "billing_requests": add_duplicates(
            [
                (*row, make_payload())
                for row in make_table(arrival_ids, times, appointment_ids)
            ]
        ),
        "staff_actions": add_duplicates(
            [
                (*row, *rng.choice(STATEMENTS), *map(choice_or_null, action_args))
                for row in make_table(
                    arrival_ids, times, ["kim", "Kim", *map(str, range(150))], ROLES
                )
            ]
        ),
    }
