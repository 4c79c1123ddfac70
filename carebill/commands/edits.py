"""Generic staff inserts and updates, validated against the schema constraints."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, struct, when

from carebill.commands.base import REQUEST_ID, Command
from carebill.commands.slots import SLOT_COLUMNS, find_slot_conflicts
from carebill.functions.reasons import first_failure_reason, is_accepted
from carebill.functions.status import has_allowed_status
from carebill.operators.joins import (
    add_membership_flag,
    skew_safe_join,
    prefilter_by_keys,
)
from carebill.operators.mutations import (
    Change,
    append,
    insert_if_absent,
    last_per_key,
    update_rows,
    upsert,
)
from carebill.operators.ordering import assign_ids
from carebill.quality.screening import validate_rows, validate_unique, with_defaults
from carebill.runtime import materialize
from carebill.schema import TABLES, UniqueConstraint
from carebill.tables import Tables

_LINES_TABLE = TABLES["appointment_procedures"]


def append_rows(
    db: Tables, table: str, rows: DataFrame, now: datetime
) -> tuple[Tables, DataFrame]:
    """Insert ``rows``, which must include a ``request_id``, into a table.

    Omitted columns take their defaults and an omitted id is auto-incremented. Returns the updated
    tables and the rows with those values filled in, plus a ``reason`` for rejected rows.
    """
    return Insert(table, now).run(db, rows)


def edit_rows(db: Tables, table: str, rows: DataFrame) -> tuple[Tables, DataFrame]:
    """Update existing rows from ``rows``: a ``request_id``, the table's key and the new values.

    The updated row must satisfy every constraint, and the last valid request per row wins. A
    unique value released by one request can't be reused within the same batch.
    Returns the updated tables and each request's row, plus a ``reason`` for rejected rows.
    """
    return Update(table).run(db, rows)


@dataclass(frozen=True)
class Insert(Command):
    """Command that implements ``append_rows``. ``now`` is used for current-date defaults."""

    table: str
    now: datetime

    quarantines = True

    def __post_init__(self) -> None:
        if self.table == "invoice_items":
            raise ValueError(
                "Invoice items go through admit_invoice_items, which keeps totals"
            )

    @property
    def name(self) -> str:
        return f"{self.table}_insert"

    def decide(self, db: Tables, requests: DataFrame) -> DataFrame:
        table = TABLES[self.table]
        needs_ids = (
            table.id_column is not None and table.id_column not in requests.columns
        )
        unique_constraints = (
            table.unique if needs_ids else (table.primary_key, *table.unique)
        )
        validated = validate_rows(db, table, with_defaults(table, requests, self.now))
        if unique_constraints:
            validated = validate_unique(
                db[self.table], materialize(validated), unique_constraints, REQUEST_ID
            )
        if not needs_ids:
            return materialize(validated)
        last_id = db.last_id(self.table)
        return assign_ids(
            validated, table.id_column, last_id, [REQUEST_ID], only=is_accepted()
        )

    def changes(self, db: Tables, decisions: DataFrame) -> dict[str, Change]:
        return {self.table: append(self.accepted(decisions))}


@dataclass(frozen=True)
class Update(Command):
    """Command that implements ``edit_rows``."""

    table: str

    quarantines = True

    @property
    def name(self) -> str:
        return f"{self.table}_update"

    def decide(self, db: Tables, requests: DataFrame) -> DataFrame:
        table = TABLES[self.table]
        existing = db[self.table]
        reason = when(isnull("_old"), "NOT_FOUND").otherwise(col("reason"))
        validated = validate_rows(
            db, table, self._rows_after(existing, requests)
        ).withColumn("reason", reason)
        for constraint in table.unique:
            is_unchanged = _unique_key_value(constraint).eqNullSafe(
                col(f"_old_{constraint.name}")
            )
            changed = validated.where(~is_unchanged)
            revalidated = validate_unique(
                existing, changed, [constraint], REQUEST_ID, owner=table.id_column
            )
            validated = revalidated.unionByName(validated.where(is_unchanged))
        return materialize(validated.select(REQUEST_ID, *table.columns, "reason"))

    def changes(self, db: Tables, decisions: DataFrame) -> dict[str, Change]:
        table = TABLES[self.table]
        latest = last_per_key(self.accepted(decisions), table.key, REQUEST_ID)
        return {self.table: update_rows(latest.select(*table.columns), table.key)}

    def _rows_after(self, existing: DataFrame, requests: DataFrame) -> DataFrame:
        """Fill omitted columns from the existing ``_old`` row and add its unique key values."""
        table = TABLES[self.table]
        old_unique_keys = (
            _unique_key_value(constraint).alias(f"_old_{constraint.name}")
            for constraint in table.unique
        )
        old_rows = prefilter_by_keys(existing, requests, table.key).select(
            *table.key, struct(*table.columns).alias("_old"), *old_unique_keys
        )
        omitted_columns = (
            f"_old.{name}" for name in table.columns if name not in requests.columns
        )
        return materialize(
            skew_safe_join(requests, old_rows, table.key).select("*", *omitted_columns)
        )


@dataclass(frozen=True)
class LineEntry(Command):
    """Writes ``(request_id, appointment_id, procedure_id, quantity)`` procedure lines.

    With ``overwrite``, the last valid line per appointment and procedure is upserted. Without it,
    the first valid line is inserted only if that key doesn't already exist.
    """

    overwrite: bool

    quarantines = True

    @property
    def name(self) -> str:
        return "line_upsert" if self.overwrite else "line_insert"

    def decide(self, db: Tables, requests: DataFrame) -> DataFrame:
        return materialize(
            validate_rows(db, _LINES_TABLE, with_defaults(_LINES_TABLE, requests))
        )

    def changes(self, db: Tables, decisions: DataFrame) -> dict[str, Change]:
        valid_lines = self.accepted(decisions).select(REQUEST_ID, *_LINES_TABLE.columns)
        if self.overwrite:
            return {
                _LINES_TABLE.name: upsert(valid_lines, _LINES_TABLE.key, REQUEST_ID)
            }
        return {
            _LINES_TABLE.name: insert_if_absent(
                db[_LINES_TABLE.name], valid_lines, _LINES_TABLE.key, REQUEST_ID
            )
        }


@dataclass(frozen=True)
class StatusUpdate(Command):
    """Sets the status of appointments or invoices from ``(request_id, <id>, status)`` requests.

    Any transition to an allowed status or to null is valid, except that an appointment can't be
    scheduled while another occupies its slot (``SLOT_TAKEN``). The last accepted request per row
    wins. Outcomes include ``old_status``, the row's status before the batch.
    """

    table: str

    quarantines = True

    @property
    def name(self) -> str:
        return f"{self.table}_status"

    def decide(self, db: Tables, requests: DataFrame) -> DataFrame:
        key = TABLES[self.table].key
        slot_columns = SLOT_COLUMNS if self.table == "appointments" else ()
        existing = db[self.table].selectExpr(
            *key, *slot_columns, "status AS old_status", "true AS found"
        )
        reason = first_failure_reason(
            {
                "INVALID_STATUS": ~has_allowed_status(self.table),
                "NOT_FOUND": isnull("found"),
            }
        )
        validated = skew_safe_join(
            requests, prefilter_by_keys(existing, requests, key), key
        )
        output_columns = [*requests.columns, "old_status"]
        validated = materialize(
            validated.select(*output_columns, *slot_columns, reason.alias("reason"))
        )
        if not slot_columns:
            return validated
        flagged = add_membership_flag(
            validated,
            find_slot_conflicts(db, validated.where(is_accepted())),
            "slot_taken",
        )
        reason = coalesce("reason", when(col("slot_taken"), "SLOT_TAKEN"))
        return materialize(flagged.select(*output_columns, reason.alias("reason")))

    def changes(self, db: Tables, decisions: DataFrame) -> dict[str, Change]:
        key = TABLES[self.table].key
        return {
            self.table: update_rows(
                self.deciding(decisions).select(*key, "status"), key
            )
        }

    def deciding(self, outcomes: DataFrame) -> DataFrame:
        """Return the last accepted request per row, which determines its final status."""
        return last_per_key(self.accepted(outcomes), TABLES[self.table].key, REQUEST_ID)


def _unique_key_value(constraint: UniqueConstraint) -> Column:
    """Return the constraint's columns as a struct, or null for rows outside its scope."""
    return when(expr(constraint.scope), struct(*constraint.columns))
