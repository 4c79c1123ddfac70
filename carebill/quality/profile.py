"""Exact column statistics for reconciling a copy of the tables against its source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_distinct, inline, lit, struct

from carebill.operators.joins import union_all
from carebill.schema import TABLES
from carebill.tables import Tables


def profile_columns(db: Tables) -> DataFrame:
    """Profile every column, using one scan per table.

    Returns ``(table_name, column_name, row_count, null_count, distinct_count)``.
    """
    return union_all(_profile_table(name, db[name]) for name in TABLES).selectExpr(
        "table_name",
        "column_name",
        "row_count",
        "row_count - filled AS null_count",
        "distinct_count",
    )


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    column_stats = (
        struct(lit(column), count(column), count_distinct(column))
        for column in df.columns
    )
    table_stats = df.agg(
        count("*").alias("row_count"), array(*column_stats).alias("columns")
    )
    return table_stats.select(
        lit(name).alias("table_name"),
        "row_count",
        inline("columns").alias("column_name", "filled", "distinct_count"),
    )
