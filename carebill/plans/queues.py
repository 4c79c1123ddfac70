"""Request queue definitions that route feed rows to commands."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carebill.commands.base import Command
from carebill.commands.billing import Billing
from carebill.commands.booking import Booking
from carebill.commands.deletion import Deletion
from carebill.commands.edits import Insert, LineEntry, StatusUpdate
from carebill.commands.items import ItemAdmission
from carebill.commands.statements import StaffStatements
from carebill.sources import staff_log
from carebill.sources.files import read_table


@dataclass(frozen=True)
class Queue:
    """A source feed and the command that processes its requests.

    ``command`` builds the command from the current time. ``pick`` extracts the requests from the
    batch or streaming feed.
    """

    command: Callable[[datetime], Command]
    pick: Callable[[DataFrame], DataFrame] = lambda df: df
    feed: str = "staff_actions"

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the queue's requests from a plain folder."""
        return self.pick(read_table(spark, folder, self.feed))


def _status_queue(table: str) -> Queue:
    return Queue(
        lambda _: StatusUpdate(table), partial(staff_log.status_updates, table=table)
    )


QUEUES = {
    "bookings": Queue(Booking, feed="booking_requests"),
    "billing": Queue(Billing, feed="billing_requests"),
    "items": Queue(lambda _: ItemAdmission(), staff_log.item_inserts),
    "deletions": Queue(lambda _: Deletion(), staff_log.appointment_deletes),
    "new-invoices": Queue(partial(Insert, "invoices"), staff_log.invoice_inserts),
    "missing-lines": Queue(
        lambda _: LineEntry(overwrite=False), staff_log.line_inserts
    ),
    "merged-lines": Queue(lambda _: LineEntry(overwrite=True), staff_log.line_inserts),
    "appointment-statuses": _status_queue("appointments"),
    "invoice-statuses": _status_queue("invoices"),
    "statements": Queue(StaffStatements, staff_log.changing_statements),
}
