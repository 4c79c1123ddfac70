"""Reports on appointments, schedules and patients."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from carebill.queries.trial import DEFAULT_NOW
from carebill.reports import appointments, catalog, patients, schedule
from carebill.sources.store import open_tables


def agenda(spark: SparkSession, folder: str) -> DataFrame:
    """Return all appointments with doctor, patient and status, ordered by day and time."""
    return appointments.agenda(open_tables(spark, folder), ordered=True)


def appointments_on(
    spark: SparkSession, folder: str, day: date = DEFAULT_NOW, status: str | None = None
) -> DataFrame:
    """Return the appointments on ``day``, optionally filtered by status."""
    return appointments.appointments_on(open_tables(spark, folder), day, status)


def completed_by_insurer(
    spark: SparkSession, folder: str, insurer_id: int = 1
) -> DataFrame:
    """Return the completed appointments of the given insurer's cardholders."""
    return appointments.completed_by_insurer(open_tables(spark, folder), insurer_id)


def sql_table_functions(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Union the SQL table function results for insurers 1 and 2 and for today and tomorrow."""
    catalog.register_functions(open_tables(spark, folder))
    calls = [("completed_by_insurer", insurer_id) for insurer_id in (1, 2)]
    calls += [("appointments_on", now.date() + timedelta(days)) for days in (0, 1)]
    return spark.sql(
        " UNION ALL ".join(
            f"SELECT '{report}' AS report, '{argument}' AS argument, patient, doctor, starts_at"
            f" FROM {report}('{argument}')"
            for report, argument in calls
        )
    )


def sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register SQL views for the tables, agenda and monthly billing, and return their row counts."""
    catalog.register_views(open_tables(spark, folder))
    return spark.sql(
        " UNION ALL ".join(
            f"SELECT '{name}' AS object_name, count(*) AS row_count FROM {name}"
            for name in catalog.VIEW_NAMES
        )
    )


def free_slots(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return all available slots in the next two weeks."""
    return schedule.free_slots(open_tables(spark, folder), now)


def next_free_slots(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return each doctor's next and third next available slots as a measure of patient wait time."""
    return schedule.next_free_slots(open_tables(spark, folder), now)


def doctor_utilization(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return appointment counts, cancellations and slot utilization per doctor and month."""
    return schedule.doctor_utilization(open_tables(spark, folder), now)


def patient_double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Find patients with multiple appointments scheduled at the same time."""
    return schedule.patient_double_bookings(open_tables(spark, folder))


def doctor_near_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find scheduled appointments less than 30 minutes apart for the same doctor."""
    return schedule.doctor_near_conflicts(open_tables(spark, folder))


def upcoming_without_coverage(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Find upcoming appointments for which the patient will have no valid insurance card."""
    return patients.upcoming_without_coverage(open_tables(spark, folder), now)


def overlapping_cards(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Find patients with multiple valid cards from the same insurer."""
    return patients.overlapping_cards(open_tables(spark, folder), now)


def return_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 30-day return visit rate per specialty."""
    return patients.return_visits(open_tables(spark, folder))


def patient_summary(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return one row per patient with visits, next appointment, valid cards and amount billed."""
    return patients.patient_summary(open_tables(spark, folder), now)
