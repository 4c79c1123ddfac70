"""Merge duplicate patient records."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, lit, min_by, when

from carebill.operators.joins import skew_safe_join, union_all
from carebill.operators.mutations import Change, append, delete_rows, update_rows
from carebill.plans.upkeep import sync_id_counters
from carebill.quality.duplicates import duplicate_patient_groups
from carebill.runtime import materialize, materialize_all
from carebill.schema import TABLES
from carebill.sources.store import Snapshot, Store

MERGES = "patient_merges"

_REFERENCING_TABLES = ("coverages", "appointments")


def merge_duplicate_patients(store: Store) -> None:
    """Merge each group from ``duplicate_patient_groups`` into one record with the lowest ID.

    Each column takes the first non-null value in ID order. Coverages and appointments are remapped
    to the surviving record, and ``patient_merges`` gets a ``(removed_id, kept_id)`` row for each
    removed record. Removed IDs are never reused.
    """
    with store.transaction() as tx:
        sync_id_counters(tx)
        db = tx.tables()
        groups = duplicate_patient_groups(db.patients).where("group_size > 1")
        members = materialize(groups.select("patient_id", "group_id"))
        id_mapping = members.where("patient_id != group_id")
        merged, *remapped = materialize_all(
            _merge_patient_records(db.patients.join(members, "patient_id")),
            *(
                _remap_patient_ids(db[name], TABLES[name].id_column, id_mapping)
                for name in _REFERENCING_TABLES
            ),
        )
        changes: dict[str, Change] = {
            name: update_rows(df, TABLES[name].key)
            for name, df in zip(_REFERENCING_TABLES, remapped, strict=True)
        }
        changes["patients"] = replace(
            delete_rows(members.select("patient_id")), added=merged
        )
        tx.write(changes | {MERGES: append(id_mapping.toDF("removed_id", "kept_id"))})


def merged_patients(snapshot: Snapshot) -> DataFrame:
    """Return every patient with ``record_count``, ``card_count`` and ``appointment_count``."""
    patients = snapshot.read("patients")
    merges = snapshot.read(MERGES)
    count_sources = {
        "record_count": patients.select("patient_id").union(merges.select("kept_id")),
        "card_count": snapshot.read("coverages"),
        "appointment_count": snapshot.read("appointments"),
    }
    counts = (
        union_all(
            df.select("patient_id", lit(name).alias("of"))
            for name, df in count_sources.items()
        )
        .groupBy("patient_id")
        .agg(*(count_if(col("of") == name).alias(name) for name in count_sources))
    )
    return patients.join(counts, "patient_id")


def _merge_patient_records(members: DataFrame) -> DataFrame:
    agg_exprs = (
        min_by(name, when(isnotnull(name), col("patient_id"))).alias(name)
        for name in TABLES["patients"].columns[1:]
    )
    return (
        members.groupBy("group_id")
        .agg(*agg_exprs)
        .withColumnRenamed("group_id", "patient_id")
    )


def _remap_patient_ids(
    df: DataFrame, id_column: str, id_mapping: DataFrame
) -> DataFrame:
    matched = skew_safe_join(
        df.select(id_column, "patient_id"), id_mapping, ["patient_id"], "inner"
    )
    return matched.select(id_column, col("group_id").alias("patient_id"))
