"""Inserts, updates and deletes on immutable tables.

Each operation returns a ``Change``. ``change.apply(table)`` returns the updated DataFrame, and a
store uses the same ``Change`` to rewrite only the affected key ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, max_by, min_by, struct, when

from carebill.operators.joins import prefilter_by_keys, split_for_join, split, union_all


@dataclass(frozen=True)
class Change:
    """Rows to append and a transformation of existing rows.

    ``edit`` receives any subset of the table that includes all rows with a key in ``touched``, and
    returns the replacement for that subset.
    """

    added: DataFrame | None = None
    touched: DataFrame | None = None
    edit: Callable[[DataFrame], DataFrame] | None = None

    def apply(self, table: DataFrame) -> DataFrame:
        """Return ``table`` with the change applied, preserving its columns and types."""
        edited = (
            table
            if self.edit is None
            else _cast_to_table_schema(table, self.edit(table))
        )
        return (
            edited
            if self.added is None
            else edited.union(_cast_to_table_schema(table, self.added))
        )

    def keys(self, column: str) -> DataFrame:
        """Return the values of a key column across all added and touched rows."""
        affected = (rows for rows in (self.touched, self.added) if rows is not None)
        return union_all(rows.select(column) for rows in affected)


def chain_changes(table: DataFrame, *changes: Change) -> Change:
    """Compose changes to ``table`` into one, applying each to the result of the previous ones."""

    def edit(rows: DataFrame) -> DataFrame:
        return reduce(lambda acc, change: change.apply(acc), changes, rows)

    if all(change.edit is None for change in changes):
        return append(edit(table.limit(0)))
    return Change(
        touched=union_all(change.keys(table.columns[0]) for change in changes),
        edit=edit,
    )


def append(rows: DataFrame) -> Change:
    """Append ``rows``."""
    return Change(added=rows)


def insert_if_absent(
    target: DataFrame, rows: DataFrame, key: Sequence[str], order: str
) -> Change:
    """Insert the first row, by ``order``, for each key that is not already in ``target``."""
    first_rows = _deduplicate_by_key(rows, key, order, min_by)
    existing_keys = prefilter_by_keys(target.select(*key), rows, key).distinct()
    return append(first_rows.join(existing_keys, list(key), "left_anti"))


def upsert(rows: DataFrame, key: Sequence[str], order: str) -> Change:
    """Insert the latest row, by ``order``, for each key, replacing any existing rows with that key.

    Exact duplicates among the existing rows are removed first. They would all go to one join
    task, and they compress too well for Spark to detect the skew.
    """
    latest_rows = last_per_key(rows, key, order)
    deletion = delete_rows(latest_rows.select(*key))

    def edit(table: DataFrame) -> DataFrame:
        candidates, unaffected = split_for_join(table, rows.select(key[0]))
        retained = deletion.edit(candidates.distinct())
        return (
            retained
            if unaffected is None
            else retained.unionByName(unaffected.distinct())
        )

    return Change(latest_rows, deletion.touched, edit)


def update_rows(
    updates: DataFrame, key: Sequence[str], newer: str | None = None
) -> Change:
    """Overwrite existing rows with the non-key columns of ``updates``, which has one row per key.

    Nulls overwrite like any other value. If ``newer`` names a version column, a row is only
    overwritten by an update with a higher version, so updates may arrive out of order.
    """
    update_columns = [name for name in updates.columns if name not in key]
    packed_updates = updates.select(*key, struct(*update_columns).alias("_new"))
    new_values = col("_new")
    should_update = new_values.isNotNull()
    if newer:
        should_update &= isnull(newer) | (new_values[newer] > col(newer))

    def edit(table: DataFrame) -> DataFrame:
        assignments = {
            name: when(should_update, new_values[name]).otherwise(col(name))
            for name in update_columns
        }
        candidates, unaffected = split_for_join(table, updates.select(key[0]))
        edited = candidates.join(packed_updates, list(key), "left").withColumns(
            assignments
        )
        return (
            edited
            if unaffected is None
            else _cast_to_table_schema(table, edited).union(unaffected)
        )

    return Change(touched=updates.select(*key), edit=edit)


def delete_rows(keys: DataFrame) -> Change:
    """Delete the rows that match one of the distinct ``keys``."""
    return Change(touched=keys, edit=lambda table: split(table, keys)[1])


def increment_sums(increments: DataFrame, key: Sequence[str]) -> Change:
    """Add ``increments`` to a table of sums with the same columns, starting new keys at zero."""
    sums = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in increments.schema
        if field.name not in key
    ]
    return Change(
        touched=increments.select(*key),
        edit=lambda table: table.unionByName(increments).groupBy(*key).agg(*sums),
    )


def last_per_key(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the row with the highest ``order`` for each key."""
    return _deduplicate_by_key(rows, key, order, max_by)


def _cast_to_table_schema(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Cast ``rows`` so a union doesn't widen the table's types and mismatch its other files."""
    return rows.to(table.schema.toNullable())


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order: str,
    agg_fn: Callable[[str, str], Column],
) -> DataFrame:
    agg_exprs = [
        agg_fn(name, order).alias(name) for name in rows.columns if name not in key
    ]
    return rows.groupBy(*key).agg(*agg_exprs)
