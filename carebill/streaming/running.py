"""Persisted running sums over a stream, with exactly-once semantics."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from carebill.operators.mutations import Change, increment_sums, append
from carebill.plans.requests import deduplicate_deliveries
from carebill.runtime import materialize
from carebill.sources.files import empty_dataframe
from carebill.sources.store import Snapshot, Store, Transaction
from carebill.streaming.feeds import foreach_batch_writer


class RunningReport(ABC):
    """Base class for reports that maintain running sums per ``key`` in the dataset ``name``.

    Rows are deduplicated on ``row_id``. The processed ids are the only state, and are committed
    atomically with the sums, so neither a replay nor a new checkpoint double-counts a row. The ids
    never expire, because late rows are always counted. A batch reads only the ids within its own
    id ranges, and rewrites only the affected ranges of the first ``key`` column.
    """

    name: str
    key: Sequence[str]
    row_id: str

    @abstractmethod
    def increments(self, snapshot: Snapshot, new_df: DataFrame) -> DataFrame:
        """Aggregate rows not yet counted in ``snapshot`` into increments, key columns first."""

    def changes(self, snapshot: Snapshot, new_df: DataFrame) -> dict[str, Change]:
        """Return the changes to apply for ``new_df``, keyed by dataset name."""
        return {
            self.name: increment_sums(
                materialize(self.increments(snapshot, new_df)), self.key
            )
        }

    def start_from_zero(self, tx: Transaction, empty_df: DataFrame) -> None:
        """Write the report's initial state. ``empty_df`` has the schema of the input stream."""
        tx.clear(self.name, self.increments(tx, empty_df).schema)

    def follow(
        self, store: Store, stream_df: DataFrame, checkpoint: str
    ) -> DataStreamWriter:
        """Initialize the report if needed and return a writer to update it from ``stream_df``."""
        with store.transaction() as tx:
            if self.name not in tx:
                self.start_from_zero(tx, empty_dataframe(tx.spark, stream_df.schema))
        return foreach_batch_writer(
            stream_df, checkpoint, partial(self._add_batch, store)
        )

    def _add_batch(self, store: Store, batch_df: DataFrame, batch_id: int) -> None:
        seen_dataset = f"{self.name}_seen"
        with store.transaction() as tx:
            next_batch_id = tx.batches.get(self.name, 0)
            if batch_id > next_batch_id:
                raise ValueError(
                    f"{self.name} lacks batch {next_batch_id}; begin with a new checkpoint"
                )
            new_df = deduplicate_deliveries(
                tx, seen_dataset, materialize(batch_df, tx.spark), self.row_id
            )
            tx.write(
                self.changes(tx, new_df)
                | {seen_dataset: append(new_df.select(self.row_id))}
            )
            tx.batches[self.name] = batch_id + 1
