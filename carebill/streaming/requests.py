"""Streaming jobs for booking, billing and invoice item requests.

First deliveries must arrive in ``request_id`` order; duplicates may arrive at any time. The result
then matches a single batch run, regardless of micro-batch boundaries. A request that first arrives
after a higher id was processed is still applied, and is recorded in the command's ``<name>_late``
dataset.

These streams are stateless. A request is new if the store has no outcome for it, so streams and
batch jobs can share a queue, and losing a checkpoint is harmless.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from carebill.plans.queues import QUEUES, Queue
from carebill.plans.requests import apply_requests
from carebill.plans.upkeep import align_counters
from carebill.sources.store import Store
from carebill.streaming.feeds import foreach_batch_writer

Clock = Callable[[], datetime]


def stream_bookings(
    store: Store, requests: DataFrame, checkpoint: str, clock: Clock = datetime.now
) -> DataStreamWriter:
    """Book appointments as requests arrive, without double-booking a slot."""
    return stream_queue(QUEUES["bookings"], store, requests, checkpoint, clock)


def stream_billing(
    store: Store, requests: DataFrame, checkpoint: str, clock: Clock = datetime.now
) -> DataStreamWriter:
    """Complete and bill appointments as requests arrive, each exactly once."""
    return stream_queue(QUEUES["billing"], store, requests, checkpoint, clock)


def stream_invoice_items(
    store: Store, actions: DataFrame, checkpoint: str
) -> DataStreamWriter:
    """Validate invoice items from the staff log as they arrive, and update the invoice totals."""
    return stream_queue(QUEUES["items"], store, actions, checkpoint)


def stream_queue(
    queue: Queue,
    store: Store,
    feed_df: DataFrame,
    checkpoint: str,
    clock: Clock = datetime.now,
) -> DataStreamWriter:
    """Apply a queue's requests from its streaming feed. ``clock`` is called once per batch."""

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        apply_requests(store, queue.command(clock()), batch_df)

    # Without counters, every batch would scan for the max id.
    align_counters(store)
    return foreach_batch_writer(queue.pick(feed_df), checkpoint, apply_batch)
