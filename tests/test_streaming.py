"""Test that streaming results match a single batch run despite restarts, duplicates and replays."""

import os
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from carebill import Store
from carebill.queries import streams_sql
from carebill.schema import TABLES
from carebill.streaming import reports, requests
from carebill.streaming.feeds import read_inbox
from tests.one_at_a_time import ReferenceModel
from tests.practice import NOW
from tests.support import (
    assert_tables_match_model,
    to_multiset,
    connect_duckdb,
    listed,
    get_outcome_reasons,
    write_parquet,
)


@pytest.fixture
def drain(spark, tmp_path):
    """Run a streaming job until it has processed all available inbox files."""

    def run(job, store, feed, checkpoint="checkpoint"):
        writer = job(
            store, read_inbox(spark, tmp_path / "inbox", feed), tmp_path / checkpoint
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    return run


@pytest.fixture
def follow(spark, tmp_path, drain, awkward_folder, awkward_rows):
    """Run a job over two input batches with a restart in between, then replay all the input."""
    store = Store(spark, str(tmp_path / "store")).attach(awkward_folder)

    def run(job, feed, newest_first=False):
        rows = sorted(awkward_rows[feed], key=lambda row: row[0], reverse=newest_first)
        midpoint = len(rows) // 2
        for batch_index, batch in enumerate(
            [rows[:midpoint], rows[midpoint:] + rows[:midpoint:3]]
        ):
            write_parquet(tmp_path / "inbox" / f"{batch_index}.parquet", feed, batch)
            drain(job, store, feed)
        before_replay = store.snapshot()
        drain(job, store, feed, "new checkpoint")
        for name in before_replay.datasets.keys() - TABLES.keys():
            assert to_multiset(store.read(name)) == to_multiset(
                before_replay.read(name)
            ), name
        return store

    return run


def test_booking_stream_matches_reference_model(follow, awkward_rows):
    store = follow(
        partial(requests.stream_bookings, clock=lambda: NOW), "booking_requests"
    )
    model = ReferenceModel(awkward_rows, NOW)
    expected = model.run(model.book, model.booking_requests)
    assert to_multiset(
        store.read("booking_outcomes"), "request_id", "reason"
    ) == to_multiset(expected)
    assert_tables_match_model(store.tables(), model)


def test_billing_stream_matches_reference_model(follow, awkward_rows):
    store = follow(
        partial(requests.stream_billing, clock=lambda: NOW), "billing_requests"
    )
    model = ReferenceModel(awkward_rows, NOW)
    expected = model.run(model.bill, model.billing_requests)
    assert to_multiset(
        store.read("billing_outcomes"), "request_id", "reason"
    ) == to_multiset(expected)
    assert_tables_match_model(store.tables(), model)


def test_invoice_item_stream_matches_reference_model(follow, awkward_rows):
    store = follow(requests.stream_invoice_items, "staff_actions")
    model = ReferenceModel(awkward_rows, NOW)
    expected = model.run(model.admit, model.statements("INSERT", "invoice_items"))
    rejected = [outcome for outcome in expected if outcome[1]]
    assert to_multiset(
        store.read("item_quarantine"), "request_id", "reason"
    ) == to_multiset(rejected)
    assert_tables_match_model(store.tables(), model)


@pytest.mark.parametrize(
    ("job", "feed", "dataset", "shown"),
    [
        (reports.stream_agenda, "staff_actions", reports.LIVE_AGENDA, "true"),
        (
            reports.stream_monthly_billing,
            "invoice_items",
            reports.LIVE_MONTHLY_BILLING,
            "true",
        ),
        (
            reports.stream_denied_access,
            "staff_actions",
            reports.HOURLY_ACCESS,
            "denied_count > 0",
        ),
        (
            reports.stream_booking_demand,
            "booking_requests",
            reports.BOOKING_DEMAND,
            "true",
        ),
    ],
)
def test_reports_handle_out_of_order_rows(
    follow, awkward_folder, job, feed, dataset, shown
):
    store = follow(job, feed, newest_first=True)
    expected = (
        connect_duckdb(awkward_folder)
        .sql(getattr(streams_sql, job.__name__.upper()))
        .to_arrow_table()
    )
    assert to_multiset(
        store.read(dataset).where(shown), *expected.column_names
    ) == to_multiset(expected)


def test_lowest_pending_request_id_gets_slot_and_late_request_is_reported(
    store, tmp_path, drain
):
    job = partial(requests.stream_bookings, clock=lambda: NOW)

    def write_request(request_id, age_seconds):
        file = tmp_path / "inbox" / f"{request_id}.parquet"
        booking_request = (request_id, NOW, 1, 1, datetime(2026, 12, 1, 9), None)
        write_parquet(file, "booking_requests", [booking_request])
        os.utime(file, (file.stat().st_mtime - age_seconds,) * 2)

    write_request(3, age_seconds=60)
    write_request(2, age_seconds=0)
    drain(job, store, "booking_requests")
    write_request(1, age_seconds=0)
    drain(job, store, "booking_requests")
    assert get_outcome_reasons(store.read("booking_outcomes")) == [
        "SLOT_TAKEN",
        None,
        "SLOT_TAKEN",
    ]
    assert listed(store.read("booking_late")) == [(1, 3)]


class TestRunningReports:
    @pytest.fixture
    def deliver(self, tmp_path, drain):
        """Stream requests with the same doctor and timestamp, and return the cumulative count."""

        def run(store, *request_ids):
            if request_ids:
                rows = [
                    (request_id, NOW, 1, 1, None, None) for request_id in request_ids
                ]
                file = tmp_path / "inbox" / f"{max(request_ids)}.parquet"
                write_parquet(file, "booking_requests", rows)
            drain(reports.stream_booking_demand, store, "booking_requests")
            [(count,)] = set(
                listed(store.read(reports.BOOKING_DEMAND), "request_count")
            )
            return count

        return run

    @pytest.mark.parametrize("published", [False, True])
    def test_counts_exactly_once_on_failure_before_or_after_commit(
        self, store, deliver, published
    ):
        original_publish = Store._publish

        def failing_publish(self, draft):
            if published:
                original_publish(self, draft)
            raise InterruptedError

        assert deliver(store, 1, 2) == 2
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(Store, "_publish", failing_publish)
            deliver(store, 2, 3)
        assert deliver(store) == 3
        assert deliver(store, 1, 3, 4) == 4

    def test_rejects_checkpoint_ahead_of_store(self, spark, tmp_path, store, deliver):
        deliver(store, 1)
        with pytest.raises(StreamingQueryException, match="lacks batch 0"):
            deliver(Store(spark, str(tmp_path / "other")), 2)
