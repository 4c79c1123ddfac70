"""Constraint validation for incoming rows.

Validation adds a ``reason`` column with the first rule that a row violates, formatted as
``<check>:<rule>`` using the audit's names, or null if the row is valid.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, coalesce, col, expr, lit, when

from carebill.functions.calendar import date_literal
from carebill.functions.reasons import first_failure_reason, is_accepted
from carebill.operators.joins import add_membership_flag, prefilter_by_keys
from carebill.operators.ordering import flag_key_conflicts
from carebill.quality.constraints import (
    FOREIGN_KEYS,
    get_check_name,
    parent_keys,
    row_rules,
)
from carebill.schema import TODAY, Field, Table, UniqueConstraint
from carebill.tables import Tables


def with_defaults(table: Table, df: DataFrame, today: date | None = None) -> DataFrame:
    """Fill omitted values with their column defaults, preserving explicit nulls.

    A value is omitted when ``df`` lacks its column, or when the row's optional ``omitted`` array
    lists it. A missing ID column is left to be generated from the table's counter.
    """
    filled_columns = {}
    for field in table.fields:
        name = field.name
        if name == table.id_column:
            continue
        if name not in df.columns:
            filled_columns[name] = _default_value(field, today)
        elif field.default and "omitted" in df.columns:
            is_omitted = array_contains("omitted", name)
            filled_columns[name] = when(
                is_omitted, _default_value(field, today)
            ).otherwise(col(name))
    return (df.withColumns(filled_columns) if filled_columns else df).drop("omitted")


def validate_rows(db: Tables, table: Table, df: DataFrame) -> DataFrame:
    """Validate row-level constraints, then foreign keys against ``db``."""
    checks = {
        f"{rule.check}:{rule.column}": rule.broken
        for rule in row_rules(table)
        if rule.column in df.columns
    }
    flagged = df
    for field in table.fields:
        if field.references:
            flag_column = f"_known_{field.name}"
            parents = prefilter_by_keys(
                parent_keys(db, field), df, [field.name], bound=df
            )
            flagged = add_membership_flag(flagged, parents, flag_column)
            checks[f"{FOREIGN_KEYS}:{field.name}"] = ~col(flag_column)
    return flagged.select(*df.columns, first_failure_reason(checks).alias("reason"))


def validate_unique(
    existing: DataFrame,
    validated: DataFrame,
    constraints: Iterable[UniqueConstraint],
    order_column: str,
    owner: str | None = None,
) -> DataFrame:
    """Also reject rows that duplicate a unique value of an existing row or an earlier valid row.

    Rows are ordered by ``order_column``, and rows with the same ``owner`` don't conflict with each
    other. Uniqueness violations take precedence over foreign key violations. Rows outside a
    constraint's scope, such as past appointments for the slot constraint, bypass its shuffle.
    ``validated`` is read more than once.
    """
    non_fk_reason = when(~col("reason").startswith(FOREIGN_KEYS), col("reason"))
    for constraint in constraints:
        in_scope = expr(constraint.scope).eqNullSafe(True)
        candidates = validated.where(in_scope)
        existing_in_scope = existing.where(in_scope)
        conflict_reason = when(
            col("too_late"), f"{get_check_name(constraint)}:{constraint.name}"
        )
        validated = (
            flag_key_conflicts(
                candidates,
                constraint.columns,
                order_column,
                is_accepted(),
                existing_in_scope,
                owner,
            )
            .withColumn("reason", coalesce(non_fk_reason, conflict_reason, "reason"))
            .drop("too_late")
            .unionByName(validated.where(~in_scope))
        )
    return validated


def _default_value(field: Field, today: date | None) -> Column:
    if field.default != TODAY:
        return lit(field.default).cast(field.type)
    if today is None:
        raise ValueError(
            f"{field.name} defaults to the current day, so a clock is needed"
        )
    return date_literal(today)
