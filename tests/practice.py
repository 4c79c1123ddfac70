"""Test data for a small medical practice that satisfies all business rules. All data is synthetic."""

from datetime import date, datetime
from decimal import Decimal

from carebill.schema import FEEDS

NOW = datetime(2026, 3, 25, 12)

ROWS = {
    "patients": [
        (1, "Ivo Marsh", "900-01", date(1971, 4, 2), None, "ivo@mail.example"),
        (2, "Noor Quill", "900-02", date(1994, 9, 30), "555-0102", None),
        (3, "Tam Reed", "900-03", None, None, None),
    ],
    "doctors": [
        (1, "Dr. Alder", "L-1", "General Practice"),
        (2, "Dr. Birch", "L-2", "Cardiology"),
    ],
    "insurers": [(1, "Zenith Mutual", "800-01", None), (2, "Ábaco Health", None, None)],
    "coverages": [
        (1, 1, 1, "Z-1", date(2026, 12, 31)),
        (2, 2, 1, "Z-2", date(2026, 12, 31)),
        (3, 3, 2, "A-3", date(2026, 6, 30)),
    ],
    "appointments": [
        (1, 1, 1, datetime(2026, 3, 25, 8), "COMPLETED", "Yearly check"),
        (2, 2, 2, datetime(2026, 3, 25, 9), "SCHEDULED", None),
        (3, 3, 1, datetime(2026, 3, 25, 10), "SCHEDULED", "Brings lab results"),
    ],
    "price_list": [
        (1, "Office visit", Decimal("100.00")),
        (2, "Ultrasound", Decimal("200.00")),
        (3, "Dressing", Decimal("80.00")),
    ],
    "appointment_procedures": [(1, 1, 1), (1, 3, 1)],
    "invoices": [
        (1, 1, NOW.date(), Decimal("0.00"), "PENDING"),
        (2, 2, NOW.date(), Decimal("0.00"), "PENDING"),
    ],
    "invoice_items": [(1, 1, 1, Decimal("180.00"))],
}


def statement(action_id, privilege, object_name, **overrides):
    """Build a ``staff_actions`` row. The user has the admin role by default."""
    required_fields = {
        "action_id": action_id,
        "privilege": privilege,
        "object_name": object_name,
    }
    row = (
        {"logged_at": NOW, "user_name": "kim", "user_roles": ["admin"]}
        | required_fields
        | overrides
    )
    return tuple(map(row.get, FEEDS["staff_actions"].columns))
