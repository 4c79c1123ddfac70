"""Id or timestamp ranges that cover a batch, used as a pushdown filter for Parquet data skipping."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, coalesce, col, floor, lit, unix_date
from pyspark.sql.types import IntegralType, TimestampNTZType

LOWEST, HIGHEST = -(2**63), 2**63 - 1

# Maximum ranges per batch. With several, one old outlier id doesn't pull in every id after it.
MAX_RANGES = 4

# Approximate limit of the timestamp range, in days before or after the Unix epoch.
_MAX_DAYS = 100_000_000


@dataclass(frozen=True)
class KeyRanges:
    """Sorted, inclusive integer ranges. Timestamps map to epoch days and null to ``LOWEST``."""

    spans: tuple[tuple[int, int], ...] = ()

    @classmethod
    def covering(cls, rows: DataFrame, column: str) -> KeyRanges:
        """Return ranges covering ``column``, or ``ALL_KEYS`` if it isn't an integer or timestamp.

        Values are bucketed on a logarithmic scale, so under 6,000 min/max pairs are collected.
        """
        if _is_timestamp_column(rows, column):
            numeric_key = unix_date(col(column).cast("date"))
        elif isinstance(rows.schema[column].dataType, IntegralType):
            numeric_key = col(column)
        else:
            return ALL_KEYS
        numeric_key = coalesce(numeric_key, lit(LOWEST))
        buckets = rows.groupBy(floor(asinh(numeric_key) * 64)).agg(
            F.min(numeric_key), F.max(numeric_key)
        )
        spans = sorted((low, high) for _, low, high in buckets.collect())
        if not spans:
            return cls()
        gaps = [
            (end + 1, start - 1)
            for (_, end), (start, _) in pairwise(spans)
            if start > end + 1
        ]
        widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
        return cls(((spans[0][0], spans[-1][1]),)) & ~cls(tuple(sorted(widest_gaps)))

    def __bool__(self) -> bool:
        return bool(self.spans)

    def __invert__(self) -> KeyRanges:
        padded = [(None, LOWEST - 1), *self.spans, (HIGHEST + 1, None)]
        gaps = ((end + 1, start - 1) for (_, end), (start, _) in pairwise(padded))
        return KeyRanges(tuple((low, high) for low, high in gaps if low <= high))

    def __and__(self, other: KeyRanges) -> KeyRanges:
        intersections = (
            (max(a, c), min(b, d)) for a, b in self.spans for c, d in other.spans
        )
        return KeyRanges(
            tuple((low, high) for low, high in intersections if low <= high)
        )

    def __or__(self, other: KeyRanges) -> KeyRanges:
        return ~(~self & ~other)

    @property
    def highest(self) -> int:
        return self.spans[-1][1] if self.spans else LOWEST

    def keep(self, rows: DataFrame, column: str) -> DataFrame:
        """Filter ``rows`` to those whose ``column`` falls in one of the ranges."""
        if self == ALL_KEYS:
            return rows
        column_sql, to_literal = f"`{column}`", "{}L".format
        if _is_timestamp_column(rows, column):
            column_sql, to_literal = f"CAST({column_sql} AS DATE)", _date_sql
        predicates = [
            f"{column_sql} BETWEEN {to_literal(low)} AND {to_literal(high)}"
            for low, high in self.spans
        ]
        if self.spans and self.spans[0][0] == LOWEST:
            predicates.append(f"`{column}` IS NULL")
        return rows.where(" OR ".join(predicates) or "false")


ALL_KEYS = ~KeyRanges()


def _is_timestamp_column(rows: DataFrame, column: str) -> bool:
    return isinstance(rows.schema[column].dataType, TimestampNTZType)


def _date_sql(number: int) -> str:
    return f"date_from_unix_date({max(-_MAX_DAYS, min(number, _MAX_DAYS))})"
