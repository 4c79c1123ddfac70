"""The declared rules as checks over stored tables.

Each check returns ``(table_name, rule, row_key)`` with one row per violation, and ``audit`` runs
them all. The checks are independent: a row that breaks rules itself still counts as a parent and
still collides with others.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    char_length,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    rtrim,
    stack,
)

from carebill.functions.bitmasks import block_index, count_distinct_in_block
from carebill.functions.money import exceeds_max_amount
from carebill.operators.joins import (
    add_membership_flag,
    skew_safe_join,
    materialize_unless_small,
    union_all,
)
from carebill.schema import DOCTOR_SLOT, TABLES, Field, Table, UniqueConstraint
from carebill.tables import Tables

NOT_NULL = "check_not_null"
STATUSES = "check_statuses"
RANGES = "check_ranges"
WIDTHS = "check_widths"
FOREIGN_KEYS = "check_foreign_keys"
UNIQUE = "check_unique"
SLOT_CONFLICTS = "check_slot_conflicts"

# The checks that look at one row at a time.
ROW_CHECKS = (NOT_NULL, STATUSES, RANGES, WIDTHS)


class RowRule(NamedTuple):
    """A rule that one row can break on its own."""

    check: str
    column: str
    broken: Column


def row_rules(table: Table, checks: Collection[str] = ROW_CHECKS) -> Iterator[RowRule]:
    """The required, status, range and width rules of a table. Nulls only break the first kind."""
    for field in table.fields:
        name = field.name
        if field.required and NOT_NULL in checks:
            yield RowRule(NOT_NULL, name, isnull(name))
        if field.allowed and STATUSES in checks:
            yield RowRule(STATUSES, name, ~col(name).isin(*field.allowed))
        if field.minimum is not None and RANGES in checks:
            yield RowRule(RANGES, name, col(name) < field.minimum)
        if field.width is not None and WIDTHS in checks:
            yield RowRule(WIDTHS, name, char_length(rtrim(name)) > field.width)


def get_check_name(rule: UniqueConstraint) -> str:
    """The check that reports a uniqueness rule."""
    return SLOT_CONFLICTS if rule is DOCTOR_SLOT else UNIQUE


def parent_keys(db: Tables, field: Field) -> DataFrame:
    """The values that a referring column may have, under that column's name."""
    parent = TABLES[field.references]
    return db[parent.name].select(col(parent.id_column).alias(field.name))


def check_not_null(db: Tables) -> DataFrame:
    """Rows that lack a required value. Empty text is a value."""
    return union_all(_row_violations(db, [NOT_NULL])).drop("check_name")


def check_statuses(db: Tables) -> DataFrame:
    """Rows whose status is neither null nor exactly one of their table's list."""
    return union_all(_row_violations(db, [STATUSES])).drop("check_name")


def check_ranges(db: Tables) -> DataFrame:
    """Negative prices and amounts, and quantities below one."""
    return union_all(_row_violations(db, [RANGES])).drop("check_name")


def check_widths(db: Tables) -> DataFrame:
    """Text that is too long without its trailing spaces, and totals beyond the money range."""
    return union_all(_row_violations(db, [WIDTHS])).drop("check_name")


def check_unique(db: Tables) -> DataFrame:
    """Every row that shares its key, or a value declared unique, with another."""
    return union_all(_unique_violations(db)).drop("check_name")


def check_slot_conflicts(db: Tables) -> DataFrame:
    """Every scheduled appointment that shares its doctor and exact time with another."""
    return _find_duplicate_violations(db, TABLES["appointments"], DOCTOR_SLOT).drop(
        "check_name"
    )


def check_foreign_keys(db: Tables) -> DataFrame:
    """Rows that point at a row that doesn't exist. A null points at nothing and passes."""
    return union_all(_row_violations(db, [FOREIGN_KEYS])).drop("check_name")


def audit(db: Tables) -> DataFrame:
    """All violations, with ``check_name``. Row and reference checks share one scan per table."""
    return union_all(
        [
            *_row_violations(db, (*ROW_CHECKS, FOREIGN_KEYS)),
            *_unique_violations(db),
            _find_duplicate_violations(db, TABLES["appointments"], DOCTOR_SLOT),
        ]
    )


def summarize_violations(violations: DataFrame) -> DataFrame:
    """How often each rule is broken."""
    return violations.groupBy("check_name", "table_name", "rule").agg(
        count("*").alias("violations")
    )


def _row_violations(db: Tables, checks: Collection[str]) -> Iterator[DataFrame]:
    """One pass over each table finds its rows' own faults and flags all their references."""
    for table in TABLES.values():
        rows, rules = db[table.name], list(row_rules(table, checks))
        if table.name == "invoices" and WIDTHS in checks:
            # A total is derived from items, so one beyond the range is reported but never refused.
            rules.append(RowRule(WIDTHS, "total", exceeds_max_amount("total")))
        for field in table.fields:
            if field.references and FOREIGN_KEYS in checks:
                rows = add_membership_flag(
                    rows, parent_keys(db, field), f"known_{field.name}"
                )
                orphan = isnotnull(field.name) & ~col(f"known_{field.name}")
                rules.append(RowRule(FOREIGN_KEYS, field.name, orphan))
        if not rules:
            continue
        verdicts = chain(
            *((lit(rule.check), lit(rule.column), rule.broken) for rule in rules)
        )
        one_per_rule = stack(lit(len(rules)), *verdicts).alias(
            "check_name", "rule", "broken"
        )
        broken = (
            rows.where(reduce(operator.or_, (rule.broken for rule in rules)))
            .select(*table.key, one_per_rule)
            .where("broken")
        )
        yield _format_violations(
            table, _drop_exact_duplicates(table, broken), col("check_name"), col("rule")
        )


def _unique_violations(db: Tables) -> Iterator[DataFrame]:
    suspect = _tables_with_duplicate_ids(db)
    for table in TABLES.values():
        if table.id_column is None or table.name in suspect:
            yield _find_duplicate_violations(db, table, table.primary_key)
        yield from (
            _find_duplicate_violations(db, table, rule)
            for rule in table.unique
            if get_check_name(rule) == UNIQUE
        )


def _tables_with_duplicate_ids(db: Tables) -> set[str]:
    """The tables, normally none, whose ids have to be shuffled one by one to find the repeats."""
    ids = union_all(
        db[name].select(lit(name), table.id_column).toDF("table_name", "id")
        for name, table in TABLES.items()
        if table.id_column
    )
    has_repeats = count("id") > count_distinct_in_block("id")
    blocks = ids.groupBy("table_name", block_index("id")).agg(
        has_repeats.alias("has_repeats")
    )
    names = blocks.where("has_repeats").select("table_name").distinct()
    return {row["table_name"] for row in names.collect()}


def _find_duplicate_violations(
    db: Tables, table: Table, rule: UniqueConstraint
) -> DataFrame:
    """The shared values of a large table are found in a job of their own.

    As one branch of a union, the aggregate would get only its share of the cores, and a few tasks
    would hold all the table's keys.
    """
    rows = db[table.name].where(rule.scope).dropna(subset=rule.columns)
    sharers = materialize_unless_small(
        rows.groupBy(*rule.columns).count().where("count > 1")
    )
    if rule != table.primary_key:
        sharers = skew_safe_join(rows, sharers, rule.columns, "left_semi")
    return _format_violations(table, sharers, lit(get_check_name(rule)), lit(rule.name))


def _drop_exact_duplicates(table: Table, rows: DataFrame) -> DataFrame:
    return rows if table.id_column else rows.distinct()


def _format_violations(
    table: Table, rows: DataFrame, check: Column, rule: Column
) -> DataFrame:
    return rows.select(
        check.alias("check_name"),
        lit(table.name).alias("table_name"),
        rule.alias("rule"),
        concat_ws(":", *table.key).alias("row_key"),
    )
