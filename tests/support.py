"""Helpers for building test inputs and comparing results."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carebill import from_rows
from carebill.queries.trial import NEXT_FEED_PREFIX
from carebill.schema import TABLES_AND_FEEDS, FEEDS

# Maps each file name in an input directory to the table or feed it contains.
FILE_TO_TABLE = {name: name for name in TABLES_AND_FEEDS} | {
    NEXT_FEED_PREFIX + name: name for name in FEEDS
}


def make_arrow_table(schema, rows):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, ddl, rows):
    """Create a DataFrame from a DDL schema string and rows of matching Python values."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_parquet(path, table_name, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(TABLES_AND_FEEDS[table_name].schema, rows), path)


def write_dataset(data_dir, rows_by_file, without=()):
    """Write all tables and feeds as Parquet. Those missing from ``rows_by_file`` are empty."""
    for file in FILE_TO_TABLE.keys() - without:
        write_parquet(
            data_dir / f"{file}.parquet",
            FILE_TO_TABLE[file],
            rows_by_file.get(file, []),
        )
    return str(data_dir)


def read_dataset_rows(data_dir):
    """Read the rows of all tables and feeds in a directory, keyed by file name."""
    return {
        file: listed(pq.read_table(f"{data_dir}/{file}.parquet"))
        for file in FILE_TO_TABLE
    }


def replace_tables(db, **rows_by_table):
    """Return ``db`` with the given tables replaced by literal rows."""
    spark = db.patients.sparkSession
    return db.replace(
        **{name: from_rows(spark, name, rows) for name, rows in rows_by_table.items()}
    )


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in TABLES_AND_FEEDS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def listed(result, *columns):
    """Collect a DataFrame or Arrow table into a list of tuples, preserving row order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(columns) if columns else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def to_multiset(result, *columns):
    """Count rows for order-insensitive comparison, rounding floats to ten significant digits."""
    rows = result if isinstance(result, list) else listed(result, *columns)
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def get_outcome_reasons(outcomes_df):
    """Return the ``reason`` values ordered by ``request_id``."""
    return [reason for _, reason in sorted(listed(outcomes_df, "request_id", "reason"))]


def assert_tables_match_model(db, model):
    """Assert that the tables modified by jobs match the reference model.

    ``appointment_procedures`` is compared as a set because it may still contain duplicates.
    """
    for name in ("appointments", "invoices", "invoice_items"):
        assert to_multiset(db[name]) == to_multiset(model.rows(name)), name
    assert set(listed(db.appointment_procedures)) == set(
        model.rows("appointment_procedures")
    )
