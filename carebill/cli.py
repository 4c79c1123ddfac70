"""The command line. Run ``python -m carebill --help`` for the list of jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from carebill.commands.base import Command
from carebill.commands.edits import Insert, Update
from carebill.plans import merge, upkeep
from carebill.plans.close import control_totals, daily_close
from carebill.plans.load import initial_load
from carebill.plans.queues import QUEUES
from carebill.plans.requests import apply_requests
from carebill.quality.constraints import summarize_violations
from carebill.queries import all_queries
from carebill.reports.catalog import register_store
from carebill.runtime import scratch_scope
from carebill.schema import TABLES
from carebill.session import build_session
from carebill.sources.files import verify_schemas, write_tables
from carebill.sources.store import Store
from carebill.streaming import reports
from carebill.streaming.feeds import read_inbox
from carebill.streaming.requests import stream_queue

MAINTENANCE_JOBS = {
    "counters": upkeep.align_counters,
    "totals": upkeep.repair_invoice_totals,
    "monthly-billing": upkeep.refresh_monthly_billing,
    "statements": upkeep.write_statements,
}

# Each report that can follow a stream, with the feed that it reads.
STREAMING_REPORTS = {
    "agenda": ("staff_actions", reports.stream_agenda),
    "monthly-billing": ("invoice_items", reports.stream_monthly_billing),
    "denied-access": ("staff_actions", reports.stream_denied_access),
    "booking-demand": ("booking_requests", reports.stream_booking_demand),
}

_PARAMETER_PARSERS = {
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("carebill").setLevel(logging.INFO)
    with scratch_scope():
        return args.job(build_session(args.master), args) or 0


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of tables into a store, quarantining rows that break a rule."""
    _show_summary(initial_load(spark, args.input, args.store))


def _attach(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a store from a folder of tables as they are, without copying them."""
    verify_schemas(spark, args.input, TABLES)
    upkeep.align_counters(Store(spark, args.store).attach(args.input))


def _apply(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the requests of one queue that the store hasn't decided yet."""
    queue = QUEUES[args.queue]
    verify_schemas(spark, args.input, [queue.feed])
    _run_command(
        queue.command(args.now or datetime.now()),
        queue.read(spark, args.input),
        args.store,
    )


def _insert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert Parquet rows, each with a request_id, into a table under its rules."""
    _run_command(
        Insert(args.table, args.now or datetime.now()),
        spark.read.parquet(args.rows),
        args.store,
    )


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a table from Parquet rows with a request_id, the key and the new values."""
    _run_command(Update(args.table), spark.read.parquet(args.rows), args.store)


def _close(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply all waiting work, repair totals and refresh the reports."""
    store = daily_close(spark, args.input, args.store, args.now, args.feed_prefix)
    _show_summary(control_totals(store.tables()))


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bill the completed appointments that have no invoice item."""
    store = _open_existing_store(spark, args.store)
    upkeep.catch_up_billing(store, args.now or datetime.now())
    _show_summary(store.read("catch_up_outcomes").groupBy("reason").count())


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a queue, or keep a report current, from the files that arrive in a folder."""
    store = _open_existing_store(spark, args.store)
    if args.name in QUEUES:
        queue = QUEUES[args.name]
        inbox = read_inbox(spark, args.inbox, queue.feed)
        clock = datetime.now if args.now is None else lambda: args.now
        writer = stream_queue(queue, store, inbox, args.checkpoint, clock)
    else:
        feed, job = STREAMING_REPORTS[args.name]
        writer = job(store, read_inbox(spark, args.inbox, feed), args.checkpoint)
    (
        writer.trigger(availableNow=True) if args.once else writer
    ).start().awaitTermination()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the id counters, invoice totals, monthly report or statements up to date."""
    if folder := MAINTENANCE_JOBS[args.what](_open_existing_store(spark, args.store)):
        print(folder)


def _audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check a store against all declared rules; the exit status is 1 if any is broken."""
    store = _open_existing_store(spark, args.store)
    if upkeep.audit_store(store):
        print("No rule is broken.")
        return 0
    _show_summary(summarize_violations(store.read("violations")))
    return 1


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL over a store's tables, reports and outcomes."""
    register_store(_open_existing_store(spark, args.store).snapshot())
    _write_or_show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, or try a job without changing anything."""
    query = all_queries()[args.name]
    _write_or_show(
        query(spark, args.input, **_parse_query_parameters(query, args.set)), args
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite one dataset as a single folder."""
    upkeep.compact(_open_existing_store(spark, args.store), args.dataset)


def _merge_patients(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the records of people who were registered several times."""
    merge.merge_duplicate_patients(_open_existing_store(spark, args.store))
    print(f"The removed and kept ids are in the dataset {merge.MERGES}.")


def _folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that the latest version of a store reads."""
    datasets = _open_existing_store(spark, args.store).snapshot().datasets.values()
    print(
        *sorted({folder.path for dataset in datasets for folder in dataset.folders}),
        sep="\n",
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a store's current tables to a new plain folder."""
    write_tables(_open_existing_store(spark, args.store).tables(), args.output)


def _run_command(command: Command, requests: DataFrame, folder: str) -> None:
    apply_requests(
        _open_existing_store(requests.sparkSession, folder), command, requests
    )
    print(f"The outcomes are in the dataset {command.outcomes_dataset}.")


def _open_existing_store(spark: SparkSession, folder: str) -> Store:
    store = Store(spark, folder)
    if not store.snapshot().version:
        raise SystemExit(
            f"There is no store at {folder}; start one with 'load' or 'attach'."
        )
    return store


def _parse_query_parameters(
    query: Callable, settings: Sequence[str]
) -> dict[str, object]:
    """``PARAMETER=VALUE`` texts as the query's keyword arguments, in their annotated types."""
    _, _, *known = inspect.signature(query).parameters
    types = typing.get_type_hints(query)
    parameters = {}
    for setting in settings:
        name, _, text = setting.partition("=")
        if name not in known:
            raise SystemExit(
                f"{query.__name__} has no parameter {name!r}; it takes {known}."
            )
        parameters[name] = _PARAMETER_PARSERS.get(types[name], str)(text)
    return parameters


def _show_summary(figures: DataFrame) -> None:
    figures.orderBy(*figures.columns).show(100, truncate=False)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="carebill", description="Booking and billing on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    jobs = parser.add_subparsers(required=True, metavar="JOB")

    def add(
        job: Callable, *plain: str, **chosen: Sequence[str]
    ) -> argparse.ArgumentParser:
        title = job.__name__.lstrip("_").replace("_", "-")
        about = inspect.getdoc(job)
        sub = jobs.add_parser(title, help=about, description=about)
        sub.set_defaults(job=job)
        for name, choices in chosen.items():
            sub.add_argument(
                name, choices=choices, metavar=name, help=", ".join(choices)
            )
        for name in plain:
            sub.add_argument(name)
        return sub

    clock = {
        "type": datetime.fromisoformat,
        "help": "wall-clock time, such as 2026-03-25T12:00",
    }
    add(_load, "input", "store")
    add(_attach, "input", "store")
    add(_apply, "input", "store", queue=list(QUEUES)).add_argument("--now", **clock)
    add(_insert, "rows", "store", table=list(TABLES)).add_argument("--now", **clock)
    add(_update, "rows", "store", table=list(TABLES))
    close = add(_close, "input", "store")
    close.add_argument("--now", required=True, **clock)
    close.add_argument(
        "--feed-prefix", default="", help="what precedes the names of the feeds"
    )
    add(_catch_up, "store").add_argument("--now", **clock)
    stream = add(
        _stream, "inbox", "store", "checkpoint", name=[*QUEUES, *STREAMING_REPORTS]
    )
    stream.add_argument("--now", **clock)
    stream.add_argument(
        "--once", action="store_true", help="stop after the files that are there"
    )
    add(_refresh, "store", what=list(MAINTENANCE_JOBS))
    add(_audit, "store")
    sql = add(_sql, "store", "statement")
    query = add(_query, "input", name=list(all_queries()))
    query.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")
    for sub in (sql, query):
        sub.add_argument(
            "--out", help="write the whole result to this new Parquet folder"
        )
        sub.add_argument(
            "--rows", type=int, default=20, help="rows to show without --out"
        )
    add(_compact, "store", "dataset")
    add(_merge_patients, "store")
    add(_folders, "store")
    add(_export, "store", "output")
    return parser
