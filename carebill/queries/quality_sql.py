"""DuckDB reference SQL for the data quality checks and access audits.

The rules are deliberately duplicated here rather than imported from ``carebill.schema`` or
``carebill.access``, so that a mistake in either place causes a result mismatch.
"""

from carebill.queries.booking_sql import APPLIED_STATUS_UPDATES, DELETE_APPOINTMENTS
from carebill.queries.invoices_sql import ADMISSION_CTES, LINE_CTES, NEW_INVOICE_CTES

ROW_KEYS = {
    "patients": "patient_id",
    "doctors": "doctor_id",
    "insurers": "insurer_id",
    "coverages": "coverage_id",
    "appointments": "appointment_id",
    "price_list": "procedure_id",
    "appointment_procedures": "appointment_id || ':' || procedure_id",
    "invoices": "invoice_id",
    "invoice_items": "item_id",
}

_REQUIRED_COLUMNS = {
    "patients": "patient_id name tax_id",
    "doctors": "doctor_id name license_no",
    "insurers": "insurer_id name",
    "coverages": "coverage_id patient_id insurer_id",
    "appointments": "appointment_id patient_id doctor_id starts_at",
    "price_list": "procedure_id description price",
    "invoices": "invoice_id insurer_id",
    "invoice_items": "item_id invoice_id appointment_id amount",
}

_MAX_LENGTHS = {
    "patients": {"name": 100, "tax_id": 14, "phone": 20, "email": 100},
    "doctors": {"name": 100, "license_no": 20, "specialty": 50},
    "insurers": {"name": 100, "tax_id": 18, "phone": 20},
    "coverages": {"card_no": 50},
    "appointments": {"status": 20},
    "price_list": {"description": 100},
    "invoices": {"status": 20},
}

REFERENCES = {
    "coverages": {"patient_id": "patients", "insurer_id": "insurers"},
    "appointments": {"patient_id": "patients", "doctor_id": "doctors"},
    "appointment_procedures": {
        "appointment_id": "appointments",
        "procedure_id": "price_list",
    },
    "invoices": {"insurer_id": "insurers"},
    "invoice_items": {"invoice_id": "invoices", "appointment_id": "appointments"},
}

UNIQUE_COLUMNS = {
    "patients": "tax_id",
    "doctors": "license_no",
    "insurers": "tax_id",
    "invoice_items": "appointment_id",
}


def _violations_sql(*rules: tuple[str, str, str]) -> str:
    """Build a query that unions the violations selected by each ``(table, rule, clause)``."""
    return "\nUNION ALL\n".join(
        f"(SELECT DISTINCT '{table}' AS table_name, '{rule}' AS rule,"
        f" CAST({ROW_KEYS[table]} AS VARCHAR) AS row_key FROM {table} {clause})"
        for table, rule, clause in rules
    )


def _duplicate_filter_sql(key_expr: str, predicate: str = "true") -> str:
    return f"WHERE {predicate} QUALIFY count({key_expr}) OVER (PARTITION BY {key_expr}) > 1"


CHECK_NOT_NULL = _violations_sql(
    *(
        (table, column, f"WHERE {column} IS NULL")
        for table, columns in _REQUIRED_COLUMNS.items()
        for column in columns.split()
    )
)

CHECK_UNIQUE = _violations_sql(
    *(
        (table, "primary_key", _duplicate_filter_sql(key))
        for table, key in ROW_KEYS.items()
    ),
    *(
        (table, column, _duplicate_filter_sql(column))
        for table, column in UNIQUE_COLUMNS.items()
    ),
)

_SLOT_CONFLICT_FILTER = _duplicate_filter_sql(
    "doctor_id || '@' || starts_at", "status = 'SCHEDULED'"
)

CHECK_SLOT_CONFLICTS = _violations_sql(
    ("appointments", "doctor_slot", _SLOT_CONFLICT_FILTER)
)

CHECK_FOREIGN_KEYS = _violations_sql(
    *(
        (
            table,
            column,
            f"ANTI JOIN {parent_table} USING ({column}) WHERE {column} IS NOT NULL",
        )
        for table, foreign_keys in REFERENCES.items()
        for column, parent_table in foreign_keys.items()
    )
)

CHECK_STATUSES = _violations_sql(
    (
        "appointments",
        "status",
        "WHERE status NOT IN ('SCHEDULED', 'COMPLETED', 'CANCELLED')",
    ),
    ("invoices", "status", "WHERE status NOT IN ('PENDING', 'PAID', 'CANCELLED')"),
)

CHECK_RANGES = _violations_sql(
    ("price_list", "price", "WHERE price < 0"),
    ("appointment_procedures", "quantity", "WHERE quantity < 1"),
    ("invoice_items", "amount", "WHERE amount < 0"),
)

CHECK_WIDTHS = _violations_sql(
    *(
        (table, column, f"WHERE length(rtrim({column}, ' ')) > {max_length}")
        for table, max_lengths in _MAX_LENGTHS.items()
        for column, max_length in max_lengths.items()
    ),
    ("invoices", "total", "WHERE abs(total) > 99999999.99"),
)

CONSTRAINT_AUDIT = f"""
SELECT check_name, table_name, rule, count(*) AS violations
FROM (
    SELECT 'check_not_null' AS check_name, * FROM ({CHECK_NOT_NULL})
    UNION ALL SELECT 'check_unique', * FROM ({CHECK_UNIQUE})
    UNION ALL SELECT 'check_slot_conflicts', * FROM ({CHECK_SLOT_CONFLICTS})
    UNION ALL SELECT 'check_foreign_keys', * FROM ({CHECK_FOREIGN_KEYS})
    UNION ALL SELECT 'check_statuses', * FROM ({CHECK_STATUSES})
    UNION ALL SELECT 'check_ranges', * FROM ({CHECK_RANGES})
    UNION ALL SELECT 'check_widths', * FROM ({CHECK_WIDTHS})
)
GROUP BY ALL
"""

DUPLICATE_PATIENT_GROUPS = """
WITH RECURSIVE identifiers AS (
    SELECT patient_id, unnest([
        'tax id ' || nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), ''),
        'phone ' || birth_date || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), ''),
        'email ' || birth_date || nullif(
            translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            ''
        )
    ]) AS identifier
    FROM patients
),
links AS (
    SELECT patient_id AS one, min(patient_id) OVER (PARTITION BY identifier) AS other
    FROM identifiers WHERE identifier IS NOT NULL
),
reached (patient_id, origin) AS (
    SELECT patient_id, patient_id FROM patients
    WHERE patient_id NOT IN (SELECT one FROM links WHERE other < one)
    UNION
    SELECT other, origin
    FROM reached JOIN (SELECT * FROM links UNION SELECT other, one FROM links) ON one = patient_id
)
SELECT patient_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY patient_id
"""

FEED_HEALTH = """
WITH deliveries (feed, arrival, sent_at) AS (
    SELECT 'booking_requests', request_id, requested_at FROM booking_requests
    UNION ALL SELECT 'billing_requests', request_id, requested_at FROM billing_requests
    UNION ALL SELECT 'staff_actions', action_id, logged_at FROM staff_actions
),
delays AS (
    SELECT *, (epoch_us(max(sent_at) OVER so_far) - epoch_us(sent_at)) // 1000000 AS delay
    FROM deliveries WINDOW so_far AS (PARTITION BY feed ORDER BY arrival)
)
SELECT feed, CAST(sent_at AS DATE) AS day, count(DISTINCT arrival) AS row_count,
    count(*) - row_count AS repeat_count,
    count(DISTINCT arrival) FILTER (delay > 3600) AS late_count,
    max(delay) AS longest_delay_seconds
FROM delays GROUP BY feed, day
"""

_GRANT_CTES = """
staff_grants (role, privileges, objects) AS (
    VALUES
    ('front_desk', ['SELECT'], ['doctors', 'insurers', 'price_list', 'agenda']),
    ('front_desk', ['SELECT', 'INSERT', 'UPDATE'], ['patients', 'coverages', 'appointments']),
    ('front_desk', ['EXECUTE'], ['appointments_on', 'book_appointments']),
    ('billing', ['SELECT'],
        ['patients', 'doctors', 'insurers', 'appointments', 'price_list', 'monthly_billing']),
    ('billing', ['SELECT', 'INSERT', 'UPDATE'],
        ['appointment_procedures', 'invoices', 'invoice_items']),
    ('billing', ['EXECUTE'], ['completed_by_insurer', 'complete_and_bill'])
),
granted_objects AS (SELECT role, unnest(objects) AS object_name, privileges FROM staff_grants),
grants AS (
    SELECT role, object_name, unnest(privileges) AS privilege FROM granted_objects
    UNION ALL
    SELECT 'admin', object_name, unnest(CASE
        WHEN object_name IN (SELECT object_name FROM granted_objects WHERE privileges = ['EXECUTE'])
            THEN ['EXECUTE']
        WHEN object_name IN ('agenda', 'monthly_billing') THEN ['SELECT']
        WHEN object_name IS NOT NULL THEN ['SELECT', 'INSERT', 'UPDATE', 'DELETE']
    END)
    FROM (SELECT object_name FROM granted_objects UNION SELECT object_name FROM staff_actions)
),
acting_roles AS (
    SELECT action_id, user_name, object_name, privilege, unnest(user_roles) AS role
    FROM staff_actions
)"""

AUDIT_ACCESS = f"""
WITH {_GRANT_CTES}
SELECT DISTINCT action_id, user_name, object_name, privilege, action_id IN (
    SELECT action_id FROM acting_roles JOIN grants USING (role, object_name, privilege)
) AS allowed
FROM staff_actions
"""

UNAUTHORIZED_CHANGES = f"""
WITH {ADMISSION_CTES}, {LINE_CTES}, {NEW_INVOICE_CTES},
accepted AS (
    SELECT action_id FROM admitted_items
    UNION SELECT action_id FROM valid_lines
    UNION SELECT action_id FROM valid_invoices
    UNION SELECT action_id FROM staff_actions SEMI JOIN invoices USING (invoice_id)
    WHERE privilege = 'UPDATE' AND object_name = 'invoices'
        AND (status IS NULL OR status IN ('PENDING', 'PAID', 'CANCELLED'))
    UNION SELECT action_id FROM ({APPLIED_STATUS_UPDATES})
    UNION SELECT action_id FROM staff_actions JOIN ({DELETE_APPOINTMENTS}) USING (appointment_id)
    WHERE privilege = 'DELETE' AND object_name = 'appointments' AND outcome = 'DELETED'
)
SELECT DISTINCT action_id, logged_at, user_name, privilege, object_name, appointment_id, invoice_id
FROM staff_actions SEMI JOIN accepted USING (action_id)
WHERE action_id IN (SELECT action_id FROM ({AUDIT_ACCESS}) WHERE NOT allowed)
"""

EFFECTIVE_PRIVILEGES = f"""
WITH {_GRANT_CTES}
SELECT DISTINCT user_name, object_name, privilege
FROM (SELECT DISTINCT user_name, role FROM acting_roles) JOIN grants USING (role)
WHERE user_name IS NOT NULL
"""

UNUSED_PRIVILEGES = f"""
SELECT * FROM ({EFFECTIVE_PRIVILEGES})
EXCEPT
SELECT user_name, object_name, privilege FROM staff_actions
"""

ROUTINE_PRIVILEGE_GAPS = f"""
WITH held AS ({EFFECTIVE_PRIVILEGES}),
needs (routine, privilege, objects) AS (
    VALUES
    ('appointments_on', 'SELECT', ['patients', 'doctors', 'appointments']),
    ('book_appointments', 'SELECT', ['patients', 'doctors', 'appointments']),
    ('book_appointments', 'INSERT', ['appointments']),
    ('completed_by_insurer', 'SELECT', ['patients', 'doctors', 'coverages', 'appointments']),
    ('complete_and_bill', 'SELECT', ['insurers', 'coverages', 'appointments', 'price_list']),
    ('complete_and_bill', 'SELECT', ['appointment_procedures', 'invoices', 'invoice_items']),
    ('complete_and_bill', 'INSERT', ['appointment_procedures', 'invoices', 'invoice_items']),
    ('complete_and_bill', 'UPDATE', ['appointments', 'appointment_procedures', 'invoices'])
)
SELECT * FROM (
    SELECT user_name, routine, unnest(objects) AS object_name, needs.privilege
    FROM held JOIN needs ON held.object_name = routine AND held.privilege = 'EXECUTE'
) ANTI JOIN held USING (user_name, object_name, privilege)
"""
