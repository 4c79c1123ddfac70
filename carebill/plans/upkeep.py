"""Store maintenance: ID counters, invoice totals, materialized reports and file compaction."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from carebill.commands.catch_up import compute_catch_up_outcomes
from carebill.commands.invoices import build_invoice_changes, recompute_invoice_totals
from carebill.functions.reasons import is_accepted
from carebill.quality.constraints import audit
from carebill.reports.billing import invoice_statements, monthly_billing
from carebill.schema import TABLES
from carebill.sources.store import Snapshot, Store, Transaction
from carebill.tables import id_high_water


def align_counters(store: Store) -> None:
    """Persist each table's last ID so that later inserts can continue from it without a scan."""
    with store.transaction() as tx:
        sync_id_counters(tx)


def sync_id_counters(tx: Transaction) -> None:
    """Advance each counter to the highest stored ID. Counters never decrease.

    Only IDs above the current counter are read, so this is cheap once the counters exist.
    """
    db = tx.tables()
    new_rows_by_table = {
        name: db[name].where(col(TABLES[name].id_column) > last_id)
        for name, last_id in tx.counters.items()
    }
    for name, max_id in id_high_water(db.replace(**new_rows_by_table)).collect():
        tx.counters[name] = max(max_id, tx.counters.get(name, max_id))


def stored_counters(snapshot: Snapshot) -> DataFrame:
    """Return ``(table_name, last_id)`` from a store whose ID counters have been synced."""
    counters = {
        "table_name": list(snapshot.counters),
        "last_id": list(snapshot.counters.values()),
    }
    return snapshot.spark.createDataFrame(pa.table(counters))


def repair_invoice_totals(store: Store) -> None:
    """Reset every invoice's stored total to the sum of its items."""
    with store.transaction() as tx:
        tx.write({"invoices": recompute_invoice_totals(tx.tables())})


def catch_up_billing(store: Store, today: date) -> None:
    """Bill eligible completed appointments that have no invoice item.

    Each run overwrites ``catch_up_outcomes``. Rejected appointments are retried on the next run.
    """
    with store.transaction() as tx:
        db = tx.tables()
        decisions = compute_catch_up_outcomes(db, today)
        changes = build_invoice_changes(db, decisions.where(is_accepted()), today)
        tx.write({**changes, "catch_up_outcomes": decisions.drop("opened")})


def refresh_monthly_billing(store: Store) -> None:
    """Rebuild the ``monthly_billing`` dataset, which is not updated between refreshes."""
    with store.transaction() as tx:
        tx.write({"monthly_billing": monthly_billing(tx.tables())})


def write_statements(store: Store) -> str:
    """Overwrite the ``statements`` dataset, partitioned by insurer, and return its path.

    Reading a partition's files in name order yields its lines in statement order.
    """
    with store.transaction() as tx:
        return tx.write_partitioned(
            "statements", invoice_statements(tx.tables()), "insurer_id"
        )


def audit_store(store: Store) -> bool:
    """Overwrite the ``violations`` dataset with the audit results; return True if it is empty."""
    with store.transaction() as tx:
        tx.write({"violations": audit(tx.tables())})
    return tx.read("violations").isEmpty()


def compact(store: Store, name: str) -> None:
    """Compact a dataset fragmented by many batches into a single folder, sorted by key."""
    with store.transaction() as tx:
        df = tx.read(name)
        tx.write({name: df.orderBy(*df.columns[:2])})
