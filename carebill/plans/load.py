"""Bulk loading with constraint validation."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import date
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    substring_index,
    when,
)

from carebill.commands.base import REQUEST_ID
from carebill.commands.invoices import recompute_invoice_totals, update_invoice_totals
from carebill.commands.items import with_completed_flag
from carebill.filesystem import HadoopPath
from carebill.functions.reasons import first_failure_reason, is_accepted
from carebill.operators.joins import prefilter_by_keys, split, union_all
from carebill.plans.upkeep import sync_id_counters
from carebill.quality.constraints import (
    FOREIGN_KEYS,
    ROW_CHECKS,
    SLOT_CONFLICTS,
    UNIQUE,
)
from carebill.quality.screening import validate_rows, validate_unique, with_defaults
from carebill.reports.billing import monthly_billing
from carebill.runtime import map_concurrently, materialize, run_concurrently
from carebill.schema import TABLES, TEXT
from carebill.sources.files import read_tables
from carebill.sources.store import (
    Dataset,
    Folder,
    Snapshot,
    Store,
    Transaction,
    repartition_by_key_range,
)


def initial_load(
    spark: SparkSession, input_folder: str, store_folder: str
) -> DataFrame:
    """Load the nine tables from a plain folder into a store. See ``load_rows``."""
    source_tables = read_tables(spark, input_folder, verify=True)
    return load_rows(
        Store(spark, store_folder), {name: source_tables[name] for name in TABLES}
    )


def load_rows(
    store: Store, source_tables: Mapping[str, DataFrame], today: date | None = None
) -> DataFrame:
    """Insert new rows into any of the store's tables, never overwriting existing rows.

    Rows supply their own keys, so the load is idempotent. Parent tables load before child tables.
    A row that violates a constraint goes to ``<table>_quarantine`` with its ``reason``, and the
    rejection cascades to rows that reference it. Among rows that duplicate a unique value, the
    lowest ID is loaded. IDs must be unique within the input unless the rows have a ``request_id``,
    in which case the first valid row wins for both IDs and unique values.

    Only the initial load accepts historical data as is; it also recomputes all invoice totals and
    builds ``monthly_billing``. In incremental loads, an item requires a completed appointment as
    usual (``NOT_COMPLETED``), and only invoices that receive an item have their totals recomputed.
    ID counters are synced in both cases. Returns ``(table_name, rows_read, rows_loaded,
    rows_rejected, last_id)``, where rows that already existed count as loaded.
    """
    prepared = {
        name: _prepare_rows(name, df, today) for name, df in source_tables.items()
    }
    with store.transaction() as tx:
        before = store.snapshot(tx.version)
        for level in _tables_in_dependency_order():
            names = [name for name in level if name in prepared]
            loaded = map_concurrently(
                tx.spark, lambda name: _load(tx, name, prepared[name]), names
            )
            for datasets in loaded.values():
                tx.datasets.update(datasets)
        db, totals = tx.tables(), {}
        if not tx.version:
            totals["invoices"] = recompute_invoice_totals(db)
            totals["monthly_billing"] = monthly_billing(db)
        elif "invoice_items" in prepared:
            items = tx.read("invoice_items_loaded")
            totals["invoices"] = update_invoice_totals(before.tables(), items)
        run_concurrently(
            tx.spark, lambda: tx.write(totals), lambda: sync_id_counters(tx)
        )
    return union_all(
        _build_load_summary(before, tx, name, df) for name, df in prepared.items()
    )


def load_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return ``(table_name, row_key, reason)`` for the new rows in each table's latest load.

    The reason is null for a loaded row. For a quarantined row it is the violation category:
    ``NOT_COMPLETED``, ``INVALID_ROW``, ``DUPLICATE`` or ``UNKNOWN_REFERENCE``.
    """
    check = substring_index("reason", ":", 1)
    categories = {
        "INVALID_ROW": check.isin(*ROW_CHECKS),
        "DUPLICATE": check.isin(UNIQUE, SLOT_CONFLICTS),
        "UNKNOWN_REFERENCE": check == FOREIGN_KEYS,
    }
    return union_all(
        snapshot.read(f"{name}_quarantine")
        .unionByName(snapshot.read(f"{name}_loaded"), allowMissingColumns=True)
        .select(
            lit(name).alias("table_name"),
            concat_ws(":", *table.key).alias("row_key"),
            coalesce(first_failure_reason(categories), "reason").alias("reason"),
        )
        for name, table in TABLES.items()
        if f"{name}_loaded" in snapshot
    )


def _prepare_rows(name: str, df: DataFrame, today: date | None) -> DataFrame:
    table = TABLES[name]
    return with_defaults(table, df if table.id_column else df.distinct(), today)


def _tables_in_dependency_order() -> Iterator[tuple[str, ...]]:
    """Yield groups of table names in topological order; each depends only on earlier groups."""
    sorter: TopologicalSorter[str] = TopologicalSorter()
    for name, table in TABLES.items():
        sorter.add(
            name, *(field.references for field in table.fields if field.references)
        )
    sorter.prepare()
    while sorter.is_active():
        level = sorter.get_ready()
        yield level
        sorter.done(*level)


def _load(tx: Transaction, name: str, df: DataFrame) -> dict[str, Dataset]:
    """Validate one table's rows and write them partitioned by validation result.

    The input and each parent table are read once.
    """
    db, table = tx.tables(), TABLES[name]
    if REQUEST_ID in df.columns:
        constraints = (table.primary_key, *table.unique)
        order_column = REQUEST_ID
    else:
        constraints = table.unique
        order_column = table.key[0]
    new_rows = df
    if tx.has_files(name):
        existing_keys = prefilter_by_keys(db[name].select(*table.key), df, table.key)
        new_rows = materialize(split(df, existing_keys.distinct())[1])
    validated = validate_rows(db, table, new_rows)
    if tx.version and name == "invoice_items":
        reason = when(col("completed"), col("reason")).otherwise("NOT_COMPLETED")
        validated = with_completed_flag(db, materialize(validated)).withColumn(
            "reason", reason
        )
    if constraints:
        validated = validate_unique(
            db[name], materialize(validated), constraints, order_column
        )
    validated = repartition_by_key_range(
        validated.to(table.schema.add("reason", TEXT)), like=df
    )
    folder = tx.stage(name, validated.withColumn("loaded", is_accepted()), ["loaded"])

    def get_partition_folders(partition_value: str) -> tuple[Folder, ...]:
        path = f"{folder}/loaded={partition_value}"
        return (Folder(path),) if HadoopPath(tx.spark, path).exists() else ()

    return {
        name: tx.datasets[name].plus(*get_partition_folders("true")),
        f"{name}_loaded": Dataset(table.schema, get_partition_folders("true")),
        f"{name}_quarantine": Dataset(validated.schema, get_partition_folders("false")),
    }


def _build_load_summary(
    before: Snapshot, after: Snapshot, name: str, input_df: DataFrame
) -> DataFrame:
    """Summarize a table's load. A first load counts its output; only later ones rescan the input."""
    rows_rejected = count_if("rejected")
    if before.has_files(name):
        rows_to_count = input_df
        rows_read = count("*") - rows_rejected
    else:
        rows_to_count = after.read(name)
        rows_read = count("*")
    quarantined = after.read(f"{name}_quarantine").select(lit(True).alias("rejected"))
    return quarantined.union(rows_to_count.select(lit(False))).agg(
        lit(name).alias("table_name"),
        rows_read.alias("rows_read"),
        (rows_read - rows_rejected).alias("rows_loaded"),
        rows_rejected.alias("rows_rejected"),
        lit(after.counters.get(name)).cast("bigint").alias("last_id"),
    )
