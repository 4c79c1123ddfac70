"""Apply a batch of requests to a store with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from carebill.commands.base import REQUEST_ID, Command
from carebill.functions.reasons import is_rejected
from carebill.operators.mutations import Change, append
from carebill.operators.ranges import KeyRanges
from carebill.plans.upkeep import sync_id_counters
from carebill.runtime import materialize, run_concurrently
from carebill.sources.store import Snapshot, Store


def apply_requests(store: Store, command: Command, requests: DataFrame) -> None:
    """Process the requests that have no outcome in the store yet, and commit the result.

    Table changes and outcomes are committed atomically in one version, so a request is either
    applied and has an outcome, or neither. Resubmitting it is therefore idempotent, whether after
    an interruption, in a replayed micro-batch or as a duplicate delivery.
    """
    with store.transaction() as tx:
        pending = get_pending_requests(tx, command, requests)
        if tx.has_files(command.outcomes_dataset) and pending.isEmpty():
            return
        db = tx.tables()
        jobs = [lambda: command.decide(db, pending)]
        if command.deletes and not tx.counters:
            jobs.append(lambda: sync_id_counters(tx))
        decisions, *_ = run_concurrently(tx.spark, *jobs)
        tx.write(
            command.changes(db, decisions)
            | build_outcome_changes(tx, command, decisions)
        )


def build_outcome_changes(
    snapshot: Snapshot, command: Command, decisions: DataFrame
) -> dict[str, Change]:
    """Build the appends that record all outcomes and, for some commands, quarantined requests.

    Late requests, which arrive after a higher request ID was processed, are also recorded. They
    are applied on arrival, so they may have lost a conflict to a request they should have preceded.
    """
    changes = {command.outcomes_dataset: append(command.outcomes(decisions))}
    if command.quarantines:
        changes[command.quarantine_dataset] = append(decisions.where(is_rejected()))
    if snapshot.has_files(command.outcomes_dataset):
        high_water_mark = lit(snapshot.datasets[command.outcomes_dataset].highest).cast(
            "bigint"
        )
        late_requests = decisions.where(col(REQUEST_ID) < high_water_mark)
        changes[command.late_dataset] = append(
            late_requests.select(REQUEST_ID, high_water_mark.alias("decided_after"))
        )
    return changes


def get_pending_requests(
    snapshot: Snapshot, command: Command, requests: DataFrame
) -> DataFrame:
    """Return the deduplicated requests that have no outcome yet."""
    return deduplicate_deliveries(
        snapshot, command.outcomes_dataset, requests, REQUEST_ID
    )


def deduplicate_deliveries(
    snapshot: Snapshot, seen_dataset: str, df: DataFrame, id_column: str
) -> DataFrame:
    """Deduplicate on ``id_column`` and drop IDs already in the first column of ``seen_dataset``.

    The IDs are arrival sequence numbers, so only folders within the batch's key ranges are read.
    """
    deduplicated = df.dropDuplicates([id_column])
    if not snapshot.has_files(seen_dataset):
        return deduplicated
    seen_ids = snapshot.read(seen_dataset, KeyRanges.covering(df, id_column)).select(
        id_column
    )
    return materialize(deduplicated.join(seen_ids, id_column, "left_anti"))
