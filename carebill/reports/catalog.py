"""Register tables and reports by name in Spark SQL. Registering again replaces them."""

from __future__ import annotations

from carebill.reports.appointments import agenda, completed_by_card, named_appointments
from carebill.reports.billing import monthly_billing
from carebill.schema import TABLES
from carebill.sources.store import Snapshot
from carebill.tables import Tables

VIEW_NAMES = (*TABLES, "agenda", "monthly_billing")

_COMPLETED_BY_INSURER_DDL = """
    CREATE OR REPLACE TEMPORARY FUNCTION completed_by_insurer(insurer BIGINT)
    RETURNS TABLE RETURN
    SELECT appointment_id, patient, doctor, starts_at, note FROM completed_by_card
    WHERE insurer_id = insurer
"""

_APPOINTMENTS_ON_DDL = """
    CREATE OR REPLACE TEMPORARY FUNCTION appointments_on(day DATE, in_status STRING DEFAULT NULL)
    RETURNS TABLE RETURN
    SELECT patient, doctor, starts_at FROM named_appointments
    WHERE CAST(starts_at AS DATE) = day AND (in_status IS NULL OR status = in_status)
"""


def register_store(snapshot: Snapshot) -> None:
    """Register the views, the functions and every dataset in the snapshot, including outcomes.

    ``agenda`` is always recomputed, while ``monthly_billing`` uses the stored report if it exists.
    """
    register_views(snapshot.tables())
    register_functions(snapshot.tables())
    for name in snapshot.datasets.keys() - {*TABLES, "agenda"}:
        snapshot.read(name).createOrReplaceTempView(name)


def register_views(db: Tables) -> None:
    """Register the nine tables, ``agenda`` and ``monthly_billing`` as temporary views."""
    for name in TABLES:
        db[name].createOrReplaceTempView(name)
    agenda(db).createOrReplaceTempView("agenda")
    monthly_billing(db).createOrReplaceTempView("monthly_billing")


def register_functions(db: Tables) -> None:
    """Register ``completed_by_insurer(id)`` and ``appointments_on(day[, status])``.

    Both are SQL table-valued functions over helper views, so Spark inlines them and pushes their
    predicates down to the scans.
    """
    completed_by_card(db).createOrReplaceTempView("completed_by_card")
    named_appointments(db).createOrReplaceTempView("named_appointments")
    for ddl in (_COMPLETED_BY_INSURER_DDL, _APPOINTMENTS_ON_DDL):
        db.appointments.sparkSession.sql(ddl)
