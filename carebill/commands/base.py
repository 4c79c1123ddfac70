"""Base class and shared helpers for commands."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from carebill.functions.reasons import is_accepted
from carebill.operators.mutations import Change
from carebill.tables import Tables

REQUEST_ID = "request_id"


class Command(ABC):
    """Processes a batch of requests as if they ran sequentially in ``request_id`` order.

    Deciding requests and applying changes are separate steps. Decisions are materialized once, and
    every table change is derived from the accepted ones. A rejected request therefore changes
    nothing, and the tables modified by a request always stay consistent with each other.
    """

    name: str

    # Whether the store also quarantines the full rejected requests for manual correction.
    quarantines = False

    # Whether the command deletes rows. If so, the store's counters must prevent id reuse.
    deletes = False

    @abstractmethod
    def decide(self, db: Tables, requests: DataFrame) -> DataFrame:
        """Return one materialized decision per request. ``requests`` must be deduplicated."""

    @abstractmethod
    def changes(self, db: Tables, decisions: DataFrame) -> dict[str, Change]:
        """Return the changes to apply, keyed by table name."""

    def accepted(self, decisions: DataFrame) -> DataFrame:
        """Return only the accepted decisions."""
        return decisions.where(is_accepted())

    def outcomes(self, decisions: DataFrame) -> DataFrame:
        """Select the decision columns to persist and return to callers, ``request_id`` first."""
        return decisions.select(REQUEST_ID, *decisions.drop(REQUEST_ID).columns)

    @property
    def outcomes_dataset(self) -> str:
        return f"{self.name}_outcomes"

    @property
    def quarantine_dataset(self) -> str:
        return f"{self.name}_quarantine"

    @property
    def late_dataset(self) -> str:
        return f"{self.name}_late"

    def run(self, db: Tables, requests: DataFrame) -> tuple[Tables, DataFrame]:
        """Deduplicate and apply the requests, returning the updated tables and the outcomes."""
        decisions = self.decide(db, without_repeats(requests))
        return db.apply(self.changes(db, decisions)), self.outcomes(decisions)


def without_repeats(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Duplicates are dropped both before and after the shuffle."""
    return requests.dropDuplicates([REQUEST_ID])
