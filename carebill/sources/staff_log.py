"""Extract request queues from the staff statement log.

Each function filters by statement type and exposes ``action_id`` as ``request_id``. Privilege and
object names must match exactly. User permissions are not checked here; ``carebill.access`` audits
them. All functions also accept streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from carebill.schema import TABLES

LOGGED_WITH_ARGUMENTS = {
    "INSERT": ("invoice_items", "appointment_procedures", "invoices"),
    "UPDATE": ("invoices", "appointments"),
    "DELETE": ("appointments",),
}


def changing_statements(actions: DataFrame) -> DataFrame:
    """Return all supported DML statements, keeping every column so the filters below still work."""
    is_supported = lit(False)
    for privilege, tables in LOGGED_WITH_ARGUMENTS.items():
        is_supported |= (col("privilege") == privilege) & col("object_name").isin(
            *tables
        )
    return actions.where(is_supported).selectExpr("action_id AS request_id", "*")


def item_inserts(actions: DataFrame) -> DataFrame:
    """Return insert requests for invoice items that staff entered directly."""
    return _requests(
        actions, "INSERT", "invoice_items", "invoice_id", "appointment_id", "amount"
    )


def line_inserts(actions: DataFrame) -> DataFrame:
    """Return insert requests for procedure lines that staff entered directly."""
    columns = ("appointment_id", "procedure_id", "quantity", "omitted")
    return _requests(actions, "INSERT", "appointment_procedures", *columns)


def invoice_inserts(actions: DataFrame) -> DataFrame:
    """Return insert requests for invoices, renaming the log's ``amount`` to ``total``."""
    omitted_expr = "transform(omitted, name -> IF(name = 'amount', 'total', nullif(name, 'total')))"
    columns = (
        "insurer_id",
        "issued_on",
        "amount AS total",
        "status",
        f"{omitted_expr} AS omitted",
    )
    return _requests(actions, "INSERT", "invoices", *columns)


def status_updates(actions: DataFrame, table: str) -> DataFrame:
    """Return status update requests for ``appointments`` or ``invoices``."""
    columns = (*TABLES[table].key, "status", "user_name", "logged_at")
    return _requests(actions, "UPDATE", table, *columns)


def appointment_deletes(actions: DataFrame) -> DataFrame:
    """Return delete requests for appointments."""
    return _requests(actions, "DELETE", "appointments", "appointment_id")


def _requests(
    actions: DataFrame, privilege: str, table: str, *columns: str
) -> DataFrame:
    statements = actions.where(
        (col("privilege") == privilege) & (col("object_name") == table)
    )
    return statements.selectExpr("action_id AS request_id", *columns)
