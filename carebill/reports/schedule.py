"""Reports on doctor availability, utilization and scheduling conflicts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    isnotnull,
    lit,
    row_number,
    sequence,
    when,
    window,
    zeroifnull,
)

from carebill.commands.booking import held_slots
from carebill.functions.bitmasks import count_distinct_in_span
from carebill.functions.calendar import (
    MAX_SLOTS_PER_MONTH,
    SLOT_MINUTES,
    SLOTS_PER_DAY,
    is_future,
    is_open,
    is_slot_start,
    microseconds,
    month_of,
    next_slot_number,
    slot_number,
    slot_start,
    workdays_in_month,
)
from carebill.functions.status import has_status
from carebill.operators.joins import skew_safe_join
from carebill.schema import CANCELLED, COMPLETED, SCHEDULED
from carebill.tables import Tables


def free_slots(db: Tables, now: datetime, days: int = 14) -> DataFrame:
    """Return ``(doctor_id, starts_at)`` for every bookable slot in the next ``days`` days.

    Each doctor's booked slots are subtracted from the calendar as arrays bounded by the horizon,
    so the many free slots are exploded last and never shuffled.
    """
    horizon_end = now + timedelta(days=days)
    first_slot = next_slot_number(now)
    last_slot = next_slot_number(horizon_end) - 1
    all_slots = (
        sequence(lit(first_slot), lit(last_slot))
        if first_slot <= last_slot
        else array()
    )
    booked_slots = (
        held_slots(db, now)
        .where(is_slot_start("starts_at") & ~is_future("starts_at", horizon_end))
        .groupBy("doctor_id")
        .agg(collect_set(slot_number("starts_at")).alias("taken"))
    )
    available_slots = array_except(all_slots, coalesce("taken", array()))
    return (
        db.doctors.join(booked_slots, "doctor_id", "left")
        .select("doctor_id", explode(available_slots).alias("slot"))
        .select("doctor_id", slot_start("slot").alias("starts_at"))
    )


def next_free_slots(db: Tables, now: datetime) -> DataFrame:
    """Return ``(doctor_id, next_free_at, third_free_at)``, with no limit on the horizon.

    The third free slot is the standard measure of waiting time, as the first is often a chance gap.
    No search is needed: each booked slot preceded by fewer than n free slots shifts the n-th free
    slot by one. Each doctor's window partition has at most one row per slot.
    """
    first_slot = next_slot_number(now)
    booked_before = (
        row_number().over(Window.partitionBy("doctor_id").orderBy("slot")) - 1
    )
    ranks = {"next_free_at": 1, "third_free_at": 3}
    offsets = (
        held_slots(db, now)
        .where(is_slot_start("starts_at"))
        .select("doctor_id", slot_number("starts_at").alias("slot"))
        .distinct()
        .withColumn("free_before", col("slot") - first_slot - booked_before)
        .groupBy("doctor_id")
        .agg(
            *(count_if(col("free_before") < n).alias(name) for name, n in ranks.items())
        )
    )
    return (
        db.doctors.join(offsets, "doctor_id", "left")
        .withColumns(
            {name: first_slot + n - 1 + zeroifnull(name) for name, n in ranks.items()}
        )
        .select("doctor_id", *(slot_start(name).alias(name) for name in ranks))
    )


def doctor_utilization(db: Tables, now: datetime) -> DataFrame:
    """Return each doctor's monthly counts and the fraction of slots in which a visit starts."""
    is_completed = has_status(COMPLETED)
    is_scheduled = has_status(SCHEDULED)
    used_slot = when(
        (is_completed | is_scheduled) & is_open("starts_at"), slot_number("starts_at")
    )
    monthly_stats = (
        db.appointments.where("starts_at IS NOT NULL")
        .withColumn("used_slot", used_slot)
        .groupBy("doctor_id", month_of("starts_at").alias("visit_month"))
        .agg(
            count("*").alias("appointment_count"),
            count_if(is_completed).alias("completed_count"),
            count_if(has_status(CANCELLED)).alias("cancelled_count"),
            count_if(is_scheduled & ~is_future("starts_at", now)).alias(
                "overdue_count"
            ),
            count_distinct_in_span("used_slot", MAX_SLOTS_PER_MONTH).alias(
                "slots_used"
            ),
        )
    )
    slot_capacity = workdays_in_month("visit_month") * SLOTS_PER_DAY
    doctor_stats = monthly_stats.join(db.doctors.select("doctor_id"), "doctor_id")
    return doctor_stats.withColumn("utilization", col("slots_used") / slot_capacity)


def patient_double_bookings(db: Tables) -> DataFrame:
    """Return patients scheduled more than once at the same time, which booking doesn't prevent."""
    return (
        _scheduled_appointments(db, "patient_id")
        .groupBy("patient_id", "starts_at")
        .agg(
            count("*").alias("appointment_count"),
            count_distinct("doctor_id").alias("doctor_count"),
            F.min("appointment_id").alias("first_appointment_id"),
            F.max("appointment_id").alias("last_appointment_id"),
        )
        .where("appointment_count > 1")
    )


def doctor_near_conflicts(db: Tables, minutes: int = SLOT_MINUTES) -> DataFrame:
    """Return scheduled appointments less than ``minutes`` from another with the same doctor.

    Conflicts are counted without enumerating pairs. Identical start times are aggregated into one
    weighted row, and each doctor's timeline is split into short buckets, with rows near a boundary
    replicated to the adjacent bucket.
    """
    radius_us = timedelta(minutes=minutes) // timedelta(microseconds=1)
    bucket_us = 8 * radius_us
    start_us = col("at")
    overlapping_buckets = sequence(
        floor((start_us - radius_us) / bucket_us),
        floor((start_us + radius_us) / bucket_us),
    )
    scheduled = _scheduled_appointments(db, "doctor_id").select(
        "appointment_id", "doctor_id", "starts_at"
    )
    bucketed_counts = (
        scheduled.groupBy("doctor_id", "starts_at")
        .count()
        .withColumn("at", microseconds("starts_at"))
        .withColumn("stretch", explode(overlapping_buckets))
    )
    # Two cumulative frames run in linear time, whereas a sliding frame is re-summed for every row.
    bucket_window = Window.partitionBy("doctor_id", "stretch").orderBy(start_us)
    count_to_range_end = F.sum("count").over(
        bucket_window.rangeBetween(Window.unboundedPreceding, radius_us - 1)
    )
    count_before_range = F.sum("count").over(
        bucket_window.rangeBetween(Window.unboundedPreceding, -radius_us)
    )
    conflicts = (
        bucketed_counts.withColumn(
            "clash_count", count_to_range_end - zeroifnull(count_before_range) - 1
        )
        .where(
            (col("stretch") == floor(start_us / bucket_us)) & (col("clash_count") > 0)
        )
        .select("doctor_id", "starts_at", "clash_count")
    )
    matched = skew_safe_join(scheduled, conflicts, ["doctor_id", "starts_at"], "inner")
    return matched.select(*scheduled.columns, "clash_count")


def booking_demand(requests: DataFrame, doctors: DataFrame) -> DataFrame:
    """Count already deduplicated requests per specialty and sliding 24-hour window."""
    return (
        requests.join(doctors.select("doctor_id", "specialty"), "doctor_id")
        .groupBy(window("requested_at", "24 hours", "6 hours"), "specialty")
        .count()
        .selectExpr(
            "window.start AS window_start", "specialty", "count AS request_count"
        )
    )


def _scheduled_appointments(db: Tables, id_column: str) -> DataFrame:
    has_id_and_time = isnotnull(id_column) & isnotnull("starts_at")
    return db.appointments.where(has_status(SCHEDULED) & has_id_and_time)
