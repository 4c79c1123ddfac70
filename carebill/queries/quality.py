"""Data quality checks and access audits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carebill.access import audit, changes
from carebill.plans.upkeep import audit_store
from carebill.quality import constraints, duplicates, feeds
from carebill.queries.trial import DEFAULT_NOW, create_trial_store
from carebill.schema import FEEDS
from carebill.sources.files import read_table
from carebill.sources.store import open_tables


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows with a null in a required column."""
    return constraints.check_not_null(open_tables(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows that violate a primary key or unique constraint."""
    return constraints.check_unique(open_tables(spark, folder))


def check_slot_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find scheduled appointments with the same doctor and start time."""
    return constraints.check_slot_conflicts(open_tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows whose foreign key has no matching parent row."""
    return constraints.check_foreign_keys(open_tables(spark, folder))


def check_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Find appointments and invoices whose status is not an allowed value."""
    return constraints.check_statuses(open_tables(spark, folder))


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find negative prices and amounts, and quantities below one."""
    return constraints.check_ranges(open_tables(spark, folder))


def check_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Find strings that exceed their maximum length and totals that overflow the money type."""
    return constraints.check_widths(open_tables(spark, folder))


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Write all constraint violations and return the count per rule."""
    store = create_trial_store(spark, folder)
    audit_store(store)
    return constraints.summarize_violations(store.read("violations"))


def duplicate_patient_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the patient records that belong to the same person."""
    return duplicates.duplicate_patient_groups(open_tables(spark, folder).patients)


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts, duplicate counts and late-arrival metrics per feed and day."""
    return feeds.feed_health({name: read_table(spark, folder, name) for name in FEEDS})


def unauthorized_changes(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Find logged statements that would modify the tables but are not authorized by any grant."""
    actions_df = read_table(spark, folder, "staff_actions")
    return changes.unauthorized_changes(open_tables(spark, folder), actions_df, now)


def audit_access(spark: SparkSession, folder: str) -> DataFrame:
    """Return each logged statement with a flag for whether a grant authorizes it."""
    return audit.audit_access(read_table(spark, folder, "staff_actions"))


def effective_privileges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the privileges each user inherits from their roles."""
    return audit.get_effective_privileges(read_table(spark, folder, "staff_actions"))


def unused_privileges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the privileges each user holds but has never used."""
    return audit.unused_privileges(read_table(spark, folder, "staff_actions"))


def routine_privilege_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the table privileges users lack for routines they are allowed to execute."""
    return audit.routine_privilege_gaps(read_table(spark, folder, "staff_actions"))
