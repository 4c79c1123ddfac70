"""Appointment booking and insurer billing for a chain of medical practices, on Apache Spark."""

from carebill.commands.billing import Billing, complete_and_bill
from carebill.commands.booking import Booking, book_appointments
from carebill.commands.deletion import Deletion, delete_appointments
from carebill.commands.edits import (
    Insert,
    LineEntry,
    StatusUpdate,
    Update,
    append_rows,
    edit_rows,
)
from carebill.commands.invoices import recompute_invoice_totals
from carebill.commands.items import ItemAdmission, admit_invoice_items
from carebill.commands.statements import StaffStatements
from carebill.plans.close import daily_close
from carebill.plans.load import initial_load, load_outcomes, load_rows
from carebill.plans.merge import merge_duplicate_patients
from carebill.plans.requests import apply_requests
from carebill.plans.upkeep import catch_up_billing, refresh_monthly_billing
from carebill.quality.constraints import audit
from carebill.reports.appointments import agenda, appointments_on, completed_by_insurer
from carebill.reports.billing import monthly_billing
from carebill.reports.catalog import register_functions, register_store, register_views
from carebill.session import build_session
from carebill.sources.files import from_rows, read_table, read_tables, write_tables
from carebill.sources.store import Store
from carebill.tables import Tables

__all__ = [
    "Billing",
    "Booking",
    "Deletion",
    "Insert",
    "ItemAdmission",
    "LineEntry",
    "StaffStatements",
    "StatusUpdate",
    "Store",
    "Tables",
    "Update",
    "admit_invoice_items",
    "agenda",
    "append_rows",
    "apply_requests",
    "appointments_on",
    "audit",
    "book_appointments",
    "build_session",
    "catch_up_billing",
    "complete_and_bill",
    "completed_by_insurer",
    "daily_close",
    "delete_appointments",
    "edit_rows",
    "from_rows",
    "initial_load",
    "load_outcomes",
    "load_rows",
    "merge_duplicate_patients",
    "monthly_billing",
    "read_table",
    "read_tables",
    "recompute_invoice_totals",
    "refresh_monthly_billing",
    "register_functions",
    "register_store",
    "register_views",
    "write_tables",
]
