"""Daily close pipeline: process all pending requests from an input folder into an output store."""

from __future__ import annotations

import hashlib
import logging
from collections import defaultdict
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from carebill.commands.base import REQUEST_ID
from carebill.commands.invoices import recompute_invoice_totals
from carebill.filesystem import HadoopPath
from carebill.functions.money import total
from carebill.operators.joins import (
    skew_safe_join,
    materialize_unless_small,
    prefilter_by_keys,
    union_all,
)
from carebill.operators.mutations import Change, append, chain_changes
from carebill.operators.ranges import ALL_KEYS, KeyRanges
from carebill.plans.queues import QUEUES
from carebill.plans.requests import (
    deduplicate_deliveries,
    build_outcome_changes,
    get_pending_requests,
)
from carebill.plans.upkeep import sync_id_counters
from carebill.reports.appointments import agenda
from carebill.reports.billing import monthly_billing
from carebill.runtime import map_concurrently, materialize, run_concurrently
from carebill.schema import FEEDS, TABLES, TEXT, TOTAL
from carebill.sources.files import read_table, verify_schemas
from carebill.sources.store import Snapshot, Store, Transaction
from carebill.tables import Tables

# Maps each queue to its job name, in execution order.
JOBS = {
    "bookings": "book_appointments",
    "billing": "complete_and_bill",
    "items": "admit_invoice_items",
    "deletions": "delete_appointments",
}

# Dataset of the request IDs of all staff statements received by a close, regardless of type.
_CLOSED_STATEMENTS = "closed_statements"

_APPOINTMENT_KEYED_TABLES = ("appointments", "appointment_procedures", "invoice_items")
_MODIFIED_TABLES = (*_APPOINTMENT_KEYED_TABLES, "invoices")

_log = logging.getLogger(__name__)


def daily_close(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    now: datetime,
    feed_prefix: str = "",
) -> Store:
    """Run booking, billing, item admission, deletion, total repair and report refresh, in order.

    ``input_folder`` contains the three feeds, each name prefixed with ``feed_prefix``. For the
    first close into ``output_folder`` it must also contain the nine tables. Later closes use the
    output store's tables and counters, and skip request IDs received by an earlier close.

    Each job's decisions are checkpointed to a journal as soon as they are computed. Rerun with the
    same arguments and input, an interrupted close resumes from the journal and a completed one is
    a no-op. The tables, outcomes, ``agenda`` and ``monthly_billing`` are committed as one version.
    The first close writes all nine tables, so the output doesn't depend on the input folder; later
    closes rewrite the invoices and the ID ranges that they modify.
    """
    store = Store(spark, output_folder)
    source = f"{HadoopPath(spark, input_folder).qualified()}/{feed_prefix}"
    run_id = (
        f"close-{now:%Y%m%dT%H%M%S}-{hashlib.sha256(source.encode()).hexdigest()[:8]}"
    )
    with store.transaction() as tx:
        if run_id in tx.runs:
            _log.info("%s was finished earlier", run_id)
            return store
        tables_to_copy = () if tx.version else TABLES
        verify_schemas(spark, input_folder, [*tables_to_copy, *FEEDS], feed_prefix)
        if tables_to_copy:
            tx.attach(input_folder)
        journal = Store(spark, f"{store.root}/journal/{run_id}-after-v{tx.version}")
        runner = _CloseJobRunner(
            tx, journal, read_feeds(spark, input_folder, feed_prefix), now
        )
        unchanged = {
            name: tx.read(name)
            for name in tables_to_copy
            if name not in _MODIFIED_TABLES
        }
        run_concurrently(spark, runner.decide_all, lambda: tx.write(unchanged))

        db = runner.write(whole=bool(tables_to_copy))
        totals = {
            "invoices": recompute_invoice_totals(db),
            "monthly_billing": monthly_billing(db),
        }
        run_concurrently(
            spark,
            lambda: tx.write(totals),
            lambda: _refresh_agenda(tx),
            runner.count_ids,
        )
        tx.runs[run_id] = tx.version + 1
    return store


def read_feeds(
    spark: SparkSession, folder: str, prefix: str = ""
) -> dict[str, DataFrame]:
    """Read one batch of the three feeds, keyed by feed name."""
    return {name: read_table(spark, folder, name, prefix) for name in FEEDS}


def control_totals(db: Tables) -> DataFrame:
    """Return ``(table_name, status, row_count, amount)`` for the four tables the jobs modify."""
    row_count = count("*").alias("row_count")
    null_status = lit(None).cast(TEXT)
    null_amount = lit(None).cast(TOTAL)
    lines = db.appointment_procedures.distinct()
    totals_by_table = {
        "appointments": db.appointments.groupBy("status").agg(row_count, null_amount),
        "appointment_procedures": lines.agg(null_status, row_count, null_amount),
        "invoices": db.invoices.groupBy("status").agg(row_count, total("total")),
        "invoice_items": db.invoice_items.agg(null_status, row_count, total("amount")),
    }
    return union_all(
        df.select(lit(name), "*").toDF("table_name", "status", "row_count", "amount")
        for name, df in totals_by_table.items()
    )


def close_outcomes(
    snapshot: Snapshot, feeds: Mapping[str, DataFrame], now: datetime
) -> DataFrame:
    """Return the outcome of each request in ``feeds``, given the snapshot their close committed.

    Returns ``(job, request_id, outcome, appointment_id, item_id, invoice_id, amount,
    invoice_total)``. The outcome is ``REPEAT`` for a request ID that was received previously.
    """
    previous = snapshot.store.snapshot(snapshot.version - 1)
    outcome = coalesce("reason", lit("ACCEPTED"))
    outcome_columns = {
        "bookings": (outcome, "appointment_id", lit(None)),
        "billing": (outcome, lit(None), "item_id"),
        "items": (outcome, lit(None), "item_id"),
        "deletions": (coalesce("outcome", lit("NOT_FOUND")), lit(None), lit(None)),
    }

    def get_queue_outcomes(name: str) -> DataFrame:
        queue = QUEUES[name]
        outcomes = snapshot.added_since(previous, queue.command(now).outcomes_dataset)
        selected = outcomes.select(REQUEST_ID, *outcome_columns[name])
        requests = queue.pick(feeds[queue.feed]).select(
            lit(JOBS[name]).alias("job"), REQUEST_ID
        )
        renamed = selected.toDF(REQUEST_ID, "outcome", "booked_id", "item_id")
        return requests.distinct().join(renamed, REQUEST_ID, "left")

    totals = snapshot.read("invoices").selectExpr(
        "invoice_id", "total AS invoice_total"
    )
    outcomes_with_items = skew_safe_join(
        union_all(map(get_queue_outcomes, JOBS)),
        snapshot.added_since(previous, "invoice_items"),
        ["item_id"],
    )
    return skew_safe_join(outcomes_with_items, totals, ["invoice_id"]).select(
        "job",
        REQUEST_ID,
        coalesce("outcome", lit("REPEAT")).alias("outcome"),
        coalesce("booked_id", "appointment_id").alias("appointment_id"),
        "item_id",
        "invoice_id",
        "amount",
        "invoice_total",
    )


class _CloseJobRunner:
    """Runs the jobs of one close, each against the table state left by the preceding jobs.

    No tables are written between jobs. Rows for the appointments referenced by the queues are
    fetched once, and each job sees that working set as a query plan over the decisions so far.
    """

    def __init__(
        self,
        tx: Transaction,
        journal: Store,
        feeds: Mapping[str, DataFrame],
        now: datetime,
    ) -> None:
        self._tx = tx
        self._journal = journal
        self._feeds = feeds
        self._now = now
        self._stored = tx.tables()
        self._requests = {
            name: QUEUES[name].pick(feeds[QUEUES[name].feed]) for name in JOBS
        }
        self._steps: dict[str, list[Change]] = defaultdict(list)
        self._records: dict[str, Change] = {}

    def decide_all(self) -> None:
        first_queue, *remaining_queues = JOBS
        booking_decisions, db = run_concurrently(
            self._tx.spark,
            lambda: self._decide(first_queue, self._stored),
            lambda: self._fetch(remaining_queues),
        )
        db = self._take(first_queue, db, booking_decisions)
        for name in remaining_queues:
            db = self._take(name, db, self._decide(name, db))

    def write(self, whole: bool) -> Tables:
        """Write the outcomes and all non-invoice changes; return tables with every change applied."""
        stored, tx = self._stored, self._tx
        changes = {
            name: chain_changes(stored[name], *self._steps[name])
            for name in self._steps
        }
        invoices = changes.pop("invoices").apply(stored.invoices)
        if whole:
            changes = {
                name: change.apply(stored[name]) for name, change in changes.items()
            }
        statement_ids = self._feeds["staff_actions"].select(
            col("action_id").alias(REQUEST_ID)
        )
        tx.write(changes | self._records | {_CLOSED_STATEMENTS: append(statement_ids)})
        return tx.tables().replace(invoices=invoices)

    def count_ids(self) -> None:
        """Advance the ID counter past all booked appointments, including any since deleted."""
        booked = self._steps["appointments"][0].added
        counters = self._tx.counters
        max_id = KeyRanges.covering(booked, "appointment_id").highest
        counters["appointments"] = max(counters["appointments"], max_id)

    def _fetch(self, queues: list[str]) -> Tables:
        """Return the tables, prefiltered to the appointments referenced by the queues."""
        join_key = ["appointment_id"]
        appointment_ids = materialize_unless_small(
            union_all(self._requests[name].select(*join_key) for name in queues)
        )

        def prefilter_table(name: str) -> DataFrame:
            filtered = prefilter_by_keys(self._stored[name], appointment_ids, join_key)
            return filtered if filtered is self._stored[name] else materialize(filtered)

        sync_id_counters(self._tx)
        return self._tx.tables().replace(
            **map_concurrently(
                self._tx.spark, prefilter_table, _APPOINTMENT_KEYED_TABLES
            )
        )

    def _decide(self, name: str, db: Tables) -> DataFrame:
        """Return a job's decisions from the journal, computing and writing them first if missing."""
        command = QUEUES[name].command(self._now)
        requests = self._requests[name]
        with self._journal.transaction() as journal_tx:
            if command.name in journal_tx:
                _log.info(
                    "Resuming with the %s decisions in %s", name, self._journal.root
                )
            else:
                if (
                    QUEUES[name].feed == "staff_actions"
                    and _CLOSED_STATEMENTS in self._tx
                ):
                    requests = deduplicate_deliveries(
                        self._tx, _CLOSED_STATEMENTS, requests, REQUEST_ID
                    )
                pending = get_pending_requests(self._tx, command, requests)
                journal_tx.write({command.name: command.decide(db, pending)})
        return journal_tx.read(command.name)

    def _take(self, name: str, db: Tables, decisions: DataFrame) -> Tables:
        """Record a job's changes and return the updated working set.

        All totals are recomputed at the end, so stored items are not summed and invoices are not
        updated here. Later jobs only check which appointments have procedure lines, so replaced
        lines stay in the working set.
        """
        command = QUEUES[name].command(self._now)
        changes = command.changes(
            db.replace(invoice_items=db.invoice_items.limit(0)), decisions
        )
        if "invoices" in changes:
            changes["invoices"] = Change(added=changes["invoices"].added)
        for table, change in changes.items():
            self._steps[table].append(change)
        self._records |= build_outcome_changes(self._tx, command, decisions)
        if "appointment_procedures" in changes:
            changes["appointment_procedures"] = append(
                changes["appointment_procedures"].added
            )
        return db.apply(changes)


def _refresh_agenda(tx: Transaction) -> None:
    """Rebuild the agenda for the ID ranges modified since the last close.

    Falls back to a full refresh if any patient or doctor name may have changed.
    """
    ranges = ALL_KEYS
    if tx.runs:
        previous = tx.store.snapshot(max(tx.runs.values())).datasets
        if all(
            previous[name].folders == tx.datasets[name].folders
            for name in ("patients", "doctors")
        ):
            ranges = (
                tx.datasets["appointments"]
                .written_since(previous["appointments"])
                .ranges
            )
    changed = tx.tables().replace(appointments=tx.read("appointments", ranges))
    tx.write_ranges("agenda", ranges, agenda(changed))
