"""Schemas and constraints for the nine stored tables and the three request feeds.

Parquet enforces none of these constraints. They are declared once here, and both the audit and
the pre-insert validation are derived from them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SCHEDULED = "SCHEDULED"
COMPLETED = "COMPLETED"
CANCELLED = "CANCELLED"
PENDING, PAID = "PENDING", "PAID"
APPOINTMENT_STATUSES = (SCHEDULED, COMPLETED, CANCELLED)
INVOICE_STATUSES = (PENDING, PAID, CANCELLED)

ID = LongType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
QUANTITY = IntegerType()
AMOUNT = DecimalType(10, 2)
TOTAL = DecimalType(18, 2)

# Sentinel default that resolves to the current date of the clock passed to the job.
TODAY = "today"


@dataclass(frozen=True)
class Field:
    """A column definition and the constraints on its values."""

    name: str
    type: DataType
    required: bool = False
    width: int | None = None
    minimum: int | None = None
    allowed: tuple[str, ...] = ()
    references: str | None = None
    default: str | None = None


@dataclass(frozen=True)
class UniqueConstraint:
    """Requires ``columns`` to be unique among rows matching ``scope``. Nulls never conflict."""

    name: str
    columns: tuple[str, ...]
    scope: str = "true"


@dataclass(frozen=True)
class Table:
    """A table definition whose first ``key_size`` columns form the primary key."""

    name: str
    fields: tuple[Field, ...]
    unique: tuple[UniqueConstraint, ...] = ()
    key_size: int = 1

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_size]

    @property
    def id_column(self) -> str | None:
        """The auto-increment ID column, or ``None`` if the primary key is composite."""
        return self.columns[0] if self.key_size == 1 else None

    @property
    def primary_key(self) -> UniqueConstraint:
        return UniqueConstraint("primary_key", tuple(self.key))

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


DOCTOR_SLOT = UniqueConstraint(
    "doctor_slot", ("doctor_id", "starts_at"), f"status = '{SCHEDULED}'"
)

_TABLE_DEFINITIONS = (
    Table(
        "patients",
        (
            Field("patient_id", ID, required=True),
            Field("name", TEXT, required=True, width=100),
            Field("tax_id", TEXT, required=True, width=14),
            Field("birth_date", DATE),
            Field("phone", TEXT, width=20),
            Field("email", TEXT, width=100),
        ),
        unique=(UniqueConstraint("tax_id", ("tax_id",)),),
    ),
    Table(
        "doctors",
        (
            Field("doctor_id", ID, required=True),
            Field("name", TEXT, required=True, width=100),
            Field("license_no", TEXT, required=True, width=20),
            Field("specialty", TEXT, width=50),
        ),
        unique=(UniqueConstraint("license_no", ("license_no",)),),
    ),
    Table(
        "insurers",
        (
            Field("insurer_id", ID, required=True),
            Field("name", TEXT, required=True, width=100),
            Field("tax_id", TEXT, width=18),
            Field("phone", TEXT, width=20),
        ),
        unique=(UniqueConstraint("tax_id", ("tax_id",)),),
    ),
    Table(
        "coverages",
        (
            Field("coverage_id", ID, required=True),
            Field("patient_id", ID, required=True, references="patients"),
            Field("insurer_id", ID, required=True, references="insurers"),
            Field("card_no", TEXT, width=50),
            Field("valid_until", DATE),
        ),
    ),
    Table(
        "appointments",
        (
            Field("appointment_id", ID, required=True),
            Field("patient_id", ID, required=True, references="patients"),
            Field("doctor_id", ID, required=True, references="doctors"),
            Field("starts_at", TIMESTAMP_NTZ, required=True),
            Field(
                "status",
                TEXT,
                width=20,
                allowed=APPOINTMENT_STATUSES,
                default=SCHEDULED,
            ),
            Field("note", TEXT),
        ),
        unique=(DOCTOR_SLOT,),
    ),
    Table(
        "price_list",
        (
            Field("procedure_id", ID, required=True),
            Field("description", TEXT, required=True, width=100),
            Field("price", AMOUNT, required=True, minimum=0),
        ),
    ),
    Table(
        "appointment_procedures",
        (
            Field("appointment_id", ID, required=True, references="appointments"),
            Field("procedure_id", ID, required=True, references="price_list"),
            Field("quantity", QUANTITY, minimum=1, default="1"),
        ),
        key_size=2,
    ),
    Table(
        "invoices",
        (
            Field("invoice_id", ID, required=True),
            Field("insurer_id", ID, required=True, references="insurers"),
            Field("issued_on", DATE, default=TODAY),
            Field("total", TOTAL, default="0.00"),
            Field("status", TEXT, width=20, allowed=INVOICE_STATUSES, default=PENDING),
        ),
    ),
    Table(
        "invoice_items",
        (
            Field("item_id", ID, required=True),
            Field("invoice_id", ID, required=True, references="invoices"),
            Field("appointment_id", ID, required=True, references="appointments"),
            Field("amount", AMOUNT, required=True, minimum=0),
        ),
        unique=(UniqueConstraint("appointment_id", ("appointment_id",)),),
    ),
)

# Feeds are keyed by arrival sequence number. Rows may be redelivered, always as exact duplicates.
_FEED_DEFINITIONS = (
    Table(
        "booking_requests",
        (
            Field("request_id", ID),
            Field("requested_at", TIMESTAMP_NTZ),
            Field("patient_id", ID),
            Field("doctor_id", ID),
            Field("starts_at", TIMESTAMP_NTZ),
            Field("note", TEXT),
        ),
    ),
    Table(
        "billing_requests",
        (
            Field("request_id", ID),
            Field("requested_at", TIMESTAMP_NTZ),
            Field("appointment_id", ID),
            Field("payload", TEXT),
        ),
    ),
    Table(
        "staff_actions",
        (
            Field("action_id", ID),
            Field("logged_at", TIMESTAMP_NTZ),
            Field("user_name", TEXT),
            Field("user_roles", ArrayType(TEXT)),
            Field("privilege", TEXT),
            Field("object_name", TEXT),
            Field("appointment_id", ID),
            Field("invoice_id", ID),
            Field("insurer_id", ID),
            Field("procedure_id", ID),
            Field("quantity", QUANTITY),
            Field("amount", AMOUNT),
            Field("issued_on", DATE),
            Field("status", TEXT),
            Field("omitted", ArrayType(TEXT)),
        ),
    ),
)

TABLES = {table.name: table for table in _TABLE_DEFINITIONS}
FEEDS = {feed.name: feed for feed in _FEED_DEFINITIONS}
TABLES_AND_FEEDS = TABLES | FEEDS
