"""Ordered validation checks that assign a rejection reason instead of raising an error."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)


def is_accepted() -> Column:
    """Return whether the row passed validation, i.e. its ``reason`` is null."""
    return isnull("reason")


def is_rejected() -> Column:
    """Return whether the row failed validation."""
    return isnotnull("reason")


def first_failure_reason(checks: Mapping[str, Column | str]) -> Column:
    """Return the first reason whose failure condition is true, or null if all checks pass.

    As in ``DataFrame.where``, each condition is a Column or a SQL expression string. A condition
    that evaluates to null counts as a pass.
    """
    conditions = (
        expr(condition) if isinstance(condition, str) else condition
        for condition in checks.values()
    )
    return coalesce(*map(when, conditions, checks))


def message(templates: Mapping[str, str]) -> Column:
    """Render the template for the row's ``reason``, filling each ``{name}`` from that column."""
    reason = col("reason")
    return coalesce(
        *(
            when(reason == code, concat(*_template_to_columns(template)))
            for code, template in templates.items()
        )
    )


def _template_to_columns(template: str) -> Iterator[Column]:
    for literal_text, column, _, _ in Formatter().parse(template):
        yield lit(literal_text)
        if column:
            yield coalesce(col(column).cast("string"), lit("null"))
