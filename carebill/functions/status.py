"""Status predicates for appointments and invoices. All comparisons use exact matching."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col

from carebill.functions.calendar import is_future
from carebill.schema import SCHEDULED, TABLES


def has_status(status: str) -> Column:
    """Return whether the row's status equals ``status``, or null if its status is null."""
    return col("status") == status


def has_allowed_status(table: str) -> Column:
    """Return whether the row's status is null or one of the allowed values for ``table``."""
    status = col("status")
    return status.isNull() | status.isin(*TABLES[table].field("status").allowed)


def is_upcoming(now: datetime) -> Column:
    """Return whether an appointment is scheduled and starts in the future."""
    return has_status(SCHEDULED) & is_future("starts_at", now)
