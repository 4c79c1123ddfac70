"""Read and write tables as ``<name>.parquet`` files or directories, or build them from literals."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, StructType

from carebill.runtime import map_concurrently
from carebill.schema import TABLES_AND_FEEDS, TABLES, Field
from carebill.tables import Tables


class SchemaError(ValueError):
    """Raised when a declared column is missing from the files or has a different type."""


def table_path(base_dir: str, name: str) -> str:
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"


def read_folders(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read exactly the columns of ``schema``, in order, however the files are partitioned."""
    df = spark.read.schema(schema).parquet(*paths)
    return df if df.columns == schema.names else df.select(*schema.names)


def read_table(
    spark: SparkSession, base_dir: str, name: str, prefix: str = ""
) -> DataFrame:
    """Read a table or feed with its declared schema. ``prefix`` is prepended to the file name."""
    return read_folders(
        spark, TABLES_AND_FEEDS[name].schema, [table_path(base_dir, prefix + name)]
    )


def read_tables(spark: SparkSession, base_dir: str, verify: bool = False) -> Tables:
    """Read the nine tables in ``base_dir``. Set ``verify`` to check external files' schemas."""
    if verify:
        verify_schemas(spark, base_dir, TABLES)
    return Tables(lambda name: read_table(spark, base_dir, name))


def verify_schemas(
    spark: SparkSession, base_dir: str, names: Iterable[str], feed_prefix: str = ""
) -> None:
    """Raise ``SchemaError`` unless the files have every declared column with its declared type.

    Reading with an explicit schema alone would silently fill a missing column with nulls.
    """

    def find_mismatches(name: str) -> list[str]:
        path = table_path(base_dir, name if name in TABLES else feed_prefix + name)
        actual_types = dict(spark.read.parquet(path).dtypes)
        expected_types = {
            field.name: field.type.simpleString()
            for field in TABLES_AND_FEEDS[name].fields
        }
        return [
            f"{name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in expected_types.items()
            if actual_types.get(column) != expected_type
        ]

    errors = [
        error
        for mismatches in map_concurrently(spark, find_mismatches, names).values()
        for error in mismatches
    ]
    if errors:
        raise SchemaError("; ".join(errors))


def write_tables(db: Tables, base_dir: str) -> None:
    """Write the nine tables unchanged. Fails instead of overwriting an existing table."""
    map_concurrently(
        db.patients.sparkSession,
        lambda name: db[name].write.parquet(table_path(base_dir, name)),
        TABLES,
    )


def from_rows(
    spark: SparkSession,
    name: str,
    rows: Iterable[Sequence[object]],
    columns: Sequence[str] | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Build a table or feed from literal rows, cast to its types (``"2026-03-25"`` to a date).

    ``columns`` names the values of each row and defaults to all columns. ``numbered`` adds each
    row's 1-based position as ``request_id``, for inserts where row order matters.
    """
    table = TABLES_AND_FEEDS[name]
    columns = list(columns or table.columns)
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    arrays = {
        c: _to_string_array(table.field(c), [record[c] for record in records])
        for c in columns
    }
    if numbered:
        arrays["request_id"] = pa.array(range(1, len(records) + 1), "int64")
    casts = {column: col(column).cast(table.field(column).type) for column in columns}
    return spark.createDataFrame(pa.table(arrays)).withColumns(casts)


def _to_string_array(field: Field, values: list[object]) -> pa.Array:
    if isinstance(field.type, ArrayType):
        return pa.array(values, pa.list_(pa.string()))
    return pa.array(
        [None if value is None else str(value) for value in values], pa.string()
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).where(lit(False))
