"""DuckDB reference SQL for manual billing entries. Names ending in ``_CTES`` are WITH clauses."""

from carebill.queries.booking_sql import TODAY

ADMISSION_CTES = """
offered_items AS (
    SELECT DISTINCT action_id, invoice_id, appointment_id, amount,
        appointment_id IN (SELECT appointment_id FROM appointments WHERE status = 'COMPLETED')
            AS completed,
        appointment_id IN (SELECT appointment_id FROM invoice_items) AS billed,
        invoice_id IN (SELECT invoice_id FROM invoices) AS invoice_known
    FROM staff_actions WHERE privilege = 'INSERT' AND object_name = 'invoice_items'
),
decided_items AS (
    SELECT *, CASE
        WHEN completed IS NOT TRUE THEN 'NOT_COMPLETED'
        WHEN invoice_id IS NULL OR amount IS NULL OR amount < 0 THEN 'INVALID_ITEM'
        WHEN billed OR bool_or(invoice_known AND amount >= 0) OVER earlier THEN 'ALREADY_BILLED'
        WHEN NOT invoice_known THEN 'UNKNOWN_INVOICE'
    END AS reason
    FROM offered_items
    WINDOW earlier AS (
        PARTITION BY appointment_id ORDER BY action_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
admitted_items AS (
    SELECT
        (SELECT coalesce(max(item_id), 1) FROM invoice_items)
        + row_number() OVER (ORDER BY action_id) AS item_id,
        invoice_id, appointment_id, amount, action_id
    FROM decided_items WHERE reason IS NULL
),
all_items AS (SELECT * FROM invoice_items UNION ALL BY NAME SELECT * FROM admitted_items)"""

ADMIT_INVOICE_ITEMS = f"""
WITH {ADMISSION_CTES}
SELECT action_id, reason, item_id FROM decided_items LEFT JOIN admitted_items USING (action_id)
"""

UPDATE_INVOICE_TOTALS = f"""
WITH {ADMISSION_CTES}
SELECT invoice_id, count(action_id) AS new_items,
    CAST(CASE WHEN new_items > 0 THEN sum(amount) ELSE i.total END AS DECIMAL(18, 2)) AS total
FROM invoices i LEFT JOIN all_items USING (invoice_id)
GROUP BY invoice_id, i.total
"""

RECOMPUTE_INVOICE_TOTALS = """
SELECT invoice_id, insurer_id, issued_on,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS total, status
FROM invoices LEFT JOIN invoice_items USING (invoice_id)
GROUP BY ALL
"""

MONTHLY_BILLING_SNAPSHOT = f"""
WITH {ADMISSION_CTES}
SELECT insurer_id, CAST(date_trunc('month', issued_on) AS DATE) AS billing_month,
    count(DISTINCT appointment_id) FILTER (action_id IS NULL) AS stale_appointments,
    CAST(coalesce(sum(amount) FILTER (action_id IS NULL), 0) AS DECIMAL(18, 2)) AS stale_total,
    count(DISTINCT appointment_id) AS fresh_appointments,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS fresh_total
FROM insurers LEFT JOIN invoices USING (insurer_id) LEFT JOIN all_items USING (invoice_id)
GROUP BY ALL
"""

NEW_INVOICE_CTES = f"""
offered_invoices AS (
    SELECT DISTINCT action_id, insurer_id,
        CASE WHEN list_contains(omitted, 'issued_on') THEN {TODAY} ELSE issued_on END AS issued_on,
        CASE WHEN list_contains(omitted, 'amount') THEN 0.00 ELSE amount END AS total,
        CASE WHEN list_contains(omitted, 'status') THEN 'PENDING' ELSE status END AS status
    FROM staff_actions WHERE privilege = 'INSERT' AND object_name = 'invoices'
),
valid_invoices AS (
    SELECT * FROM offered_invoices
    WHERE insurer_id IN (SELECT insurer_id FROM insurers)
        AND (status IS NULL OR status IN ('PENDING', 'PAID', 'CANCELLED'))
)"""

APPEND_WITH_DEFAULTS = f"""
WITH {NEW_INVOICE_CTES}
SELECT * FROM invoices
UNION ALL
SELECT (SELECT coalesce(max(invoice_id), 1) FROM invoices) + row_number() OVER (ORDER BY action_id),
    insurer_id, issued_on, total, status
FROM valid_invoices
"""

SETTLE_INVOICES = """
WITH deciding AS (
    SELECT * FROM staff_actions
    WHERE privilege = 'UPDATE' AND object_name = 'invoices'
        AND (status IS NULL OR status IN ('PENDING', 'PAID', 'CANCELLED'))
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY action_id DESC) = 1
)
SELECT invoice_id, i.insurer_id, total,
    CASE WHEN action_id IS NULL THEN i.status ELSE d.status END AS status,
    CASE WHEN d.status = 'PAID' THEN CAST(logged_at AS DATE) END AS paid_on,
    CAST(paid_on - i.issued_on AS INTEGER) AS days_to_pay
FROM invoices i LEFT JOIN deciding d USING (invoice_id)
"""

LINE_CTES = """
offered_lines AS (
    SELECT appointment_id, procedure_id,
        CASE WHEN list_contains(omitted, 'quantity') THEN 1 ELSE quantity END AS quantity, action_id
    FROM staff_actions
    WHERE privilege = 'INSERT' AND object_name = 'appointment_procedures'
        AND appointment_id IN (SELECT appointment_id FROM appointments)
        AND procedure_id IN (SELECT procedure_id FROM price_list)
),
valid_lines AS (SELECT * FROM offered_lines WHERE quantity IS NULL OR quantity > 0),
lines AS (SELECT * FROM appointment_procedures UNION ALL BY NAME SELECT * FROM valid_lines)"""

INSERT_IF_ABSENT = f"""
WITH {LINE_CTES}
SELECT appointment_id, procedure_id, first(quantity ORDER BY action_id NULLS FIRST) AS quantity
FROM lines GROUP BY ALL
"""

UPSERT_PROCEDURE_LINES = f"""
WITH {LINE_CTES}
SELECT appointment_id, procedure_id, last(quantity ORDER BY action_id NULLS FIRST) AS quantity
FROM lines GROUP BY ALL
"""
