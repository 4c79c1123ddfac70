"""Reports maintained incrementally from streams. Rows may be out of order, late or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from carebill.access.audit import (
    aggregate_access_by_hour,
    get_timestamped_access_decisions,
)
from carebill.access.policy import PRACTICE_POLICY, AccessPolicy
from carebill.commands.base import REQUEST_ID
from carebill.functions.money import total
from carebill.functions.status import has_allowed_status
from carebill.operators.joins import skew_safe_join, prefilter_by_keys
from carebill.operators.mutations import Change, append, last_per_key, update_rows
from carebill.reports.appointments import agenda
from carebill.reports.billing import MONTH_KEY, invoice_months, monthly_billing
from carebill.reports.schedule import booking_demand
from carebill.runtime import materialize
from carebill.sources import staff_log
from carebill.sources.store import (
    Snapshot,
    Store,
    Transaction,
    repartition_by_key_range,
)
from carebill.streaming.feeds import foreach_batch_writer
from carebill.streaming.running import RunningReport

LIVE_AGENDA = "live_agenda"
LIVE_MONTHLY_BILLING = "live_monthly_billing"
HOURLY_ACCESS = "hourly_access"
BOOKING_DEMAND = "booking_demand"


def stream_agenda(
    store: Store, actions: DataFrame, checkpoint: str
) -> DataStreamWriter:
    """Merge status updates from the staff log into ``live_agenda``.

    Each row stores the id of the update that set its status, and only a newer update can overwrite
    it. A batch rewrites only the id ranges it affects.
    """
    key_cols = ["appointment_id"]
    with store.transaction() as tx:
        if LIVE_AGENDA not in tx:
            agenda_df = agenda(tx.tables()).withColumn(
                REQUEST_ID, lit(None).cast("bigint")
            )
            tx.write(
                {
                    LIVE_AGENDA: repartition_by_key_range(
                        agenda_df, like=tx.read("appointments")
                    )
                }
            )

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        with store.transaction() as tx:
            latest_df = materialize(
                last_per_key(batch_df.dropna(subset=key_cols), key_cols, REQUEST_ID)
            )
            tx.write({LIVE_AGENDA: update_rows(latest_df, key_cols, newer=REQUEST_ID)})

    updates_df = staff_log.status_updates(actions, "appointments")
    valid_df = updates_df.where(has_allowed_status("appointments"))
    return foreach_batch_writer(
        valid_df.select(*key_cols, "status", REQUEST_ID), checkpoint, merge_batch
    )


def stream_monthly_billing(
    store: Store, items: DataFrame, checkpoint: str
) -> DataStreamWriter:
    """Update ``live_monthly_billing`` as invoice items arrive, without a full refresh.

    The report is initialized to zero for every invoice month in the store, so the stream must
    start from the first item.
    """
    return _MonthlyBillingReport().follow(store, items, checkpoint)


def stream_denied_access(
    store: Store,
    actions: DataFrame,
    checkpoint: str,
    policy: AccessPolicy = PRACTICE_POLICY,
) -> DataStreamWriter:
    """Maintain ``hourly_access``: total and denied statement counts per user and hour."""
    return _HourlyAccessReport().follow(
        store, get_timestamped_access_decisions(actions, policy), checkpoint
    )


def stream_booking_demand(
    store: Store, requests: DataFrame, checkpoint: str
) -> DataStreamWriter:
    """Maintain ``booking_demand``: request counts per specialty over a one-day sliding window."""
    projected_df = requests.select(REQUEST_ID, "requested_at", "doctor_id")
    return _BookingDemandReport().follow(store, projected_df, checkpoint)


class _HourlyAccessReport(RunningReport):
    name = HOURLY_ACCESS
    key = ("hour_start", "user_name")
    row_id = "action_id"

    def increments(self, snapshot: Snapshot, new_df: DataFrame) -> DataFrame:
        return aggregate_access_by_hour(new_df).select(
            *self.key, "action_count", "denied_count"
        )


class _BookingDemandReport(RunningReport):
    name = BOOKING_DEMAND
    key = ("window_start", "specialty")
    row_id = REQUEST_ID

    def increments(self, snapshot: Snapshot, new_df: DataFrame) -> DataFrame:
        return booking_demand(new_df, snapshot.read("doctors"))


class _MonthlyBillingReport(RunningReport):
    """Running sum of item amounts and distinct count of billed appointments per month."""

    name = LIVE_MONTHLY_BILLING
    key = MONTH_KEY
    row_id = "item_id"

    # State for the exact distinct count: the invoice and appointment ids of every processed item.
    counted = f"{LIVE_MONTHLY_BILLING}_counted"

    def increments(self, snapshot: Snapshot, new_df: DataFrame) -> DataFrame:
        keys_df = new_df.select("appointment_id").distinct()
        candidates_df = prefilter_by_keys(
            snapshot.read(self.counted), new_df, keys_df.columns
        )
        counted_df = skew_safe_join(
            candidates_df, keys_df, keys_df.columns, "left_semi"
        )
        new_appointment_id = when(isnull("counted"), col("appointment_id"))
        return (
            new_df.unionByName(
                counted_df.withColumn("counted", lit(True)), allowMissingColumns=True
            )
            .join(invoice_months(snapshot.tables()), "invoice_id")
            .groupBy(*MONTH_KEY, "appointment_id")
            .agg(F.sum("amount").alias("amount"), bool_or("counted").alias("counted"))
            .groupBy(*MONTH_KEY)
            .agg(
                count(new_appointment_id).alias("billed_appointments"),
                total("amount").alias("billed_total"),
            )
        )

    def changes(self, snapshot: Snapshot, new_df: DataFrame) -> dict[str, Change]:
        return super().changes(snapshot, new_df) | {self.counted: append(new_df)}

    def start_from_zero(self, tx: Transaction, empty_df: DataFrame) -> None:
        unbilled_db = tx.tables().replace(invoice_items=empty_df)
        tx.write({self.name: monthly_billing(unbilled_db).drop("insurer")})
        tx.clear(self.counted, empty_df.select("appointment_id", "invoice_id").schema)
