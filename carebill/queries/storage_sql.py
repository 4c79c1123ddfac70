"""DuckDB reference SQL for the initial load, table copies and the daily close."""

from carebill.queries.billing_sql import BILLING_INVOICES, BILLING_ITEMS, BILLING_LINES
from carebill.queries.booking_sql import BOOKING_APPOINTMENTS, DELETE_APPOINTMENTS
from carebill.queries.invoices_sql import ADMISSION_CTES, RECOMPUTE_INVOICE_TOTALS
from carebill.queries.quality_sql import (
    CHECK_NOT_NULL,
    CHECK_RANGES,
    CHECK_STATUSES,
    CHECK_WIDTHS,
    DUPLICATE_PATIENT_GROUPS,
    REFERENCES,
    ROW_KEYS,
    UNIQUE_COLUMNS,
)
from carebill.schema import TABLES

_UNIQUE_VALUES = UNIQUE_COLUMNS | {
    "appointments": "CASE WHEN status = 'SCHEDULED' THEN doctor_id || '@' || starts_at END"
}


def _loaded(table: str) -> str:
    """Build a CTE for the rows of a table that pass all three validation stages of the load."""
    primary_key = ROW_KEYS[table]
    foreign_keys = REFERENCES.get(table, {})
    unique_key = _UNIQUE_VALUES.get(table, primary_key)
    return f"""loaded_{table} AS (
        SELECT * FROM (SELECT DISTINCT * FROM {table})
        {" ".join(f"SEMI JOIN loaded_{foreign_keys[column]} USING ({column})" for column in foreign_keys)}
        WHERE CAST({primary_key} AS VARCHAR)
            NOT IN (SELECT row_key FROM faults WHERE table_name = '{table}')
        QUALIFY {unique_key} IS NULL OR row_number() OVER (PARTITION BY {unique_key} ORDER BY {primary_key}) = 1
    )"""


def _last_id_sql(table: str) -> str:
    id_column = TABLES[table].id_column
    return f"coalesce(max({id_column}), 1)" if id_column else "NULL"


def _load_counts_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS given,
        count(*) AS loaded, {_last_id_sql(table)} AS last_id
    FROM loaded_{table}
    """


INITIAL_LOAD = f"""
WITH faults AS (
    SELECT * FROM (
        {CHECK_NOT_NULL} UNION ALL {CHECK_STATUSES}
        UNION ALL {CHECK_RANGES} UNION ALL {CHECK_WIDTHS}
    ) WHERE rule <> 'total'
),
{", ".join(map(_loaded, TABLES))}
SELECT table_name, given AS rows_read, loaded AS rows_loaded, given - loaded AS rows_rejected,
    last_id
FROM ({"UNION ALL".join(map(_load_counts_sql, TABLES))})
"""

ID_HIGH_WATER = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {_last_id_sql(name)} AS last_id FROM {name}"
    for name, table in TABLES.items()
    if table.id_column
)

_FIRST_NON_NULL_VALUES = ", ".join(
    f"first({column} ORDER BY patient_id) FILTER ({column} IS NOT NULL) AS {column}"
    for column in ("name", "tax_id", "birth_date", "phone", "email")
)

MERGE_DUPLICATE_PATIENTS = f"""
WITH members AS ({DUPLICATE_PATIENT_GROUPS}),
merged AS (
    SELECT group_id AS kept, {_FIRST_NON_NULL_VALUES}, count(*) AS record_count
    FROM patients JOIN members USING (patient_id) GROUP BY group_id
)
SELECT kept AS patient_id, * EXCLUDE (kept),
    (SELECT count(*) FROM coverages JOIN members USING (patient_id) WHERE group_id = kept)
        AS card_count,
    (SELECT count(*) FROM appointments JOIN members USING (patient_id) WHERE group_id = kept)
        AS appointment_count
FROM merged
"""

TABLE_ROUNDTRIP = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,"
    f" count(*) FILTER ({column} IS NULL) AS null_count,"
    f" count(DISTINCT {column}) AS distinct_count FROM {name}"
    for name, table in TABLES.items()
    for column in table.columns
)

# Each nested WITH shadows the tables a job modifies, so inner queries see the updated rows.
DAILY_CLOSE = f"""
WITH booked AS ({BOOKING_APPOINTMENTS})
SELECT * FROM (
    WITH appointments AS (SELECT * FROM booked),
    new_items AS (SELECT * EXCLUDE (request_id) FROM ({BILLING_ITEMS})),
    items_after_billing AS (SELECT * FROM invoice_items UNION ALL SELECT * FROM new_items),
    invoices_after_billing AS ({BILLING_INVOICES}),
    lines_after_billing AS ({BILLING_LINES})
    SELECT * FROM (
        WITH appointments AS (
            SELECT appointment_id, if(item_id IS NULL, status, 'COMPLETED') AS status
            FROM booked LEFT JOIN new_items USING (appointment_id)
        ),
        appointment_procedures AS (SELECT * FROM lines_after_billing),
        invoices AS (SELECT * FROM invoices_after_billing),
        invoice_items AS (SELECT * FROM items_after_billing),
        {ADMISSION_CTES}
        SELECT * FROM (
            WITH invoice_items AS (SELECT * FROM all_items),
            deleted AS (SELECT * FROM ({DELETE_APPOINTMENTS}) WHERE outcome = 'DELETED')
            SELECT 'appointments' AS table_name, status, count(*) AS row_count,
                CAST(NULL AS DECIMAL(18, 2)) AS amount
            FROM appointments ANTI JOIN deleted USING (appointment_id) GROUP BY status
            UNION ALL
            SELECT 'appointment_procedures', NULL, count(*), NULL FROM appointment_procedures
            UNION ALL
            SELECT 'invoices', status, count(*), CAST(sum(total) AS DECIMAL(18, 2))
            FROM ({RECOMPUTE_INVOICE_TOTALS}) GROUP BY status
            UNION ALL
            SELECT 'invoice_items', NULL, count(*), CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2))
            FROM invoice_items
        )
    )
)
"""
