"""DuckDB reference SQL for the billing and reconciliation reports."""

from carebill.queries.billing_sql import RESOLVE_COVERAGE
from carebill.queries.booking_sql import TODAY

_TOTAL_AMOUNT = "CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2))"

_LIST_VALUES = """(
    SELECT appointment_id, sum(CAST(price AS DECIMAL(28, 2)) * coalesce(quantity, 1)) AS worth
    FROM (SELECT DISTINCT * FROM appointment_procedures) JOIN price_list USING (procedure_id)
    GROUP BY ALL
)"""

MONTHLY_BILLING = f"""
WITH months AS (
    SELECT insurer_id, make_date(year(issued_on), month(issued_on), 1) AS billing_month,
        count(DISTINCT appointment_id) AS visits, {_TOTAL_AMOUNT} AS billed
    FROM invoices LEFT JOIN invoice_items USING (invoice_id)
    GROUP BY ALL
)
SELECT insurer_id, name AS insurer, billing_month,
    coalesce(visits, 0) AS billed_appointments, coalesce(billed, 0) AS billed_total
FROM insurers LEFT JOIN months USING (insurer_id)
"""

INVOICE_STATEMENTS = """
WITH cards AS (
    SELECT patient_id, insurer_id,
        first(card_no ORDER BY valid_until DESC NULLS LAST, coverage_id) AS card_no
    FROM coverages GROUP BY ALL
)
SELECT insurer_id, invoice_id, CAST(row_number() OVER lines AS INTEGER) AS line_no, item_id,
    starts_at, patients.name AS patient, card_no, amount,
    CAST(coalesce(sum(amount) OVER lines, 0) AS DECIMAL(18, 2)) AS running_total
FROM invoice_items
JOIN invoices USING (invoice_id)
JOIN insurers USING (insurer_id)
LEFT JOIN appointments USING (appointment_id)
LEFT JOIN patients USING (patient_id)
LEFT JOIN cards USING (patient_id, insurer_id)
WHERE invoices.status = 'PENDING'
WINDOW lines AS (PARTITION BY invoice_id ORDER BY starts_at NULLS LAST, item_id)
"""

BILLING_TREND = f"""
WITH report AS ({MONTHLY_BILLING}),
calendar AS (
    SELECT insurer_id,
        CAST(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS DATE)
            AS billing_month
    FROM (
        SELECT insurer_id, min(billing_month) AS first_month, max(billing_month) AS last_month
        FROM report GROUP BY ALL
    )
),
filled AS (
    SELECT insurer_id, billing_month, coalesce(billed_total, 0) AS billed_total
    FROM calendar LEFT JOIN report USING (insurer_id, billing_month)
)
SELECT *,
    CAST(billed_total - lag(billed_total) OVER in_order AS DECIMAL(18, 2)) AS monthly_change,
    CAST(sum(billed_total) OVER in_year AS DECIMAL(18, 2)) AS year_to_date
FROM filled
WINDOW in_order AS (PARTITION BY insurer_id ORDER BY billing_month),
    in_year AS (PARTITION BY insurer_id, year(billing_month) ORDER BY billing_month)
"""

RECEIVABLES_AGING = f"""
SELECT insurer_id, CASE
        WHEN issued_on IS NULL THEN 'undated'
        WHEN {TODAY} - issued_on <= 30 THEN '0-30'
        WHEN {TODAY} - issued_on <= 60 THEN '31-60'
        WHEN {TODAY} - issued_on <= 90 THEN '61-90'
        ELSE 'over_90'
    END AS age_band,
    count(DISTINCT invoice_id) AS invoice_count, {_TOTAL_AMOUNT} AS amount_due,
    min(issued_on) AS oldest_issued_on
FROM invoices LEFT JOIN invoice_items USING (invoice_id)
WHERE status = 'PENDING'
GROUP BY ALL
"""

REVENUE_BY_SPECIALTY = f"""
SELECT CASE grouping(specialty, doctor_id)
        WHEN 0 THEN 'doctor' WHEN 1 THEN 'specialty' ELSE 'total'
    END AS level,
    specialty, doctor_id, count(*) AS item_count, count(DISTINCT patient_id) AS patient_count,
    {_TOTAL_AMOUNT} AS billed_total
FROM invoice_items
JOIN invoices USING (invoice_id)
JOIN appointments USING (appointment_id)
JOIN doctors USING (doctor_id)
WHERE invoices.status IS DISTINCT FROM 'CANCELLED'
GROUP BY ROLLUP (specialty, doctor_id)
"""

INSURER_ACTIVITY = """
WITH billed AS (
    SELECT DISTINCT insurer_id, appointment_id, appointment_id AS billed_id
    FROM invoice_items JOIN invoices USING (invoice_id)
)
SELECT insurer_id, count(DISTINCT patient_id) AS holder_count,
    count(DISTINCT appointment_id) AS completed_count, count(appointment_id) AS card_rows,
    count(DISTINCT billed_id) AS billed_count
FROM insurers
LEFT JOIN coverages USING (insurer_id)
LEFT JOIN (SELECT * FROM appointments WHERE status = 'COMPLETED') USING (patient_id)
LEFT JOIN billed USING (insurer_id, appointment_id)
GROUP BY ALL
"""

INVOICE_ITEM_DETAILS = """
WITH lines AS (
    SELECT DISTINCT appointment_id, procedure_id, coalesce(quantity, 1) AS units,
        CAST(price * 100 AS HUGEINT) * units AS worth
    FROM appointment_procedures JOIN price_list USING (procedure_id)
    WHERE units > 0 AND price > 0
),
shares AS (
    SELECT *, CAST(amount * 100 AS HUGEINT)
        * sum(worth) OVER (PARTITION BY item_id ORDER BY procedure_id)
        // sum(worth) OVER (PARTITION BY item_id) AS cents
    FROM invoice_items LEFT JOIN lines USING (appointment_id)
)
SELECT item_id, invoice_id, procedure_id, units,
    coalesce(CAST((cents - lag(cents, 1, 0) OVER parts) * 0.01 AS DECIMAL(10, 2)), amount) AS amount
FROM shares
WINDOW parts AS (PARTITION BY item_id ORDER BY procedure_id)
"""

TOP_PROCEDURES_BY_INSURER = """
WITH used AS (
    SELECT insurer_id, procedure_id, CAST(sum(coalesce(quantity, 1)) AS BIGINT) AS units
    FROM (
        SELECT DISTINCT insurer_id, appointment_id, procedure_id, quantity
        FROM invoice_items
        JOIN invoices USING (invoice_id)
        JOIN appointment_procedures USING (appointment_id)
    )
    WHERE insurer_id IS NOT NULL AND coalesce(quantity, 1) >= 1
    GROUP BY ALL
),
valued AS (
    SELECT insurer_id, procedure_id, description, units,
        CAST(units * CAST(price AS DECIMAL(28, 2)) AS DECIMAL(28, 2)) AS list_value
    FROM used JOIN price_list USING (procedure_id) WHERE price IS NOT NULL
)
SELECT insurer_id, CAST(row_number() OVER by_value AS INTEGER) AS place, * EXCLUDE (insurer_id)
FROM valued
WINDOW by_value AS (PARTITION BY insurer_id ORDER BY list_value DESC, procedure_id)
QUALIFY place <= 10
"""

PROCEDURE_PAIRS = """
WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY procedure_id) AS uses
    FROM (SELECT DISTINCT appointment_id, procedure_id FROM appointment_procedures)
)
SELECT a.procedure_id AS procedure_a, b.procedure_id AS procedure_b, count(*) AS together,
    together / a.uses AS confidence,
    confidence / b.uses * (SELECT count(DISTINCT appointment_id) FROM lines) AS lift
FROM lines a JOIN lines b USING (appointment_id)
WHERE a.procedure_id < b.procedure_id
GROUP BY a.procedure_id, b.procedure_id, a.uses, b.uses
HAVING count(*) >= 3
"""

INVOICE_TOTAL_DRIFT = f"""
SELECT invoice_id, insurer_id, count(item_id) AS item_count, total AS stored_total,
    {_TOTAL_AMOUNT} AS item_total, CAST(total - item_total AS DECIMAL(19, 2)) AS drift
FROM invoices LEFT JOIN invoice_items USING (invoice_id)
GROUP BY invoice_id, insurer_id, total
HAVING total IS NULL OR total <> item_total
"""

UNBILLED_APPOINTMENTS = f"""
SELECT appointment_id, patient_id,
    CAST({TODAY} - CAST(starts_at AS DATE) AS INTEGER) AS days_waiting,
    CAST(coalesce(worth, 0) AS DECIMAL(28, 2)) AS list_value
FROM appointments
LEFT JOIN {_LIST_VALUES} USING (appointment_id)
ANTI JOIN invoice_items USING (appointment_id)
WHERE status = 'COMPLETED'
"""

ITEM_PRICE_RECONCILIATION = f"""
SELECT item_id, appointment_id, amount, CAST(coalesce(worth, 0) AS DECIMAL(28, 2)) AS list_value,
    CAST(amount - list_value AS DECIMAL(28, 2)) AS difference
FROM invoice_items LEFT JOIN {_LIST_VALUES} USING (appointment_id)
WHERE amount IS NULL OR amount <> list_value
"""

BILLED_ITEM_AUDIT = f"""
SELECT item_id, CASE
        WHEN a.appointment_id IS NULL THEN 'NO_APPOINTMENT'
        WHEN v.invoice_id IS NULL THEN 'NO_INVOICE'
        WHEN a.status IS DISTINCT FROM 'COMPLETED' THEN 'NOT_COMPLETED'
        WHEN card.insurer_id IS NULL THEN 'NO_VALID_COVERAGE'
        WHEN v.insurer_id IS DISTINCT FROM card.insurer_id THEN 'OTHER_INSURER'
    END AS finding,
    v.insurer_id AS billed_insurer_id, card.insurer_id AS expected_insurer_id, amount
FROM invoice_items i
LEFT JOIN invoices v ON v.invoice_id = i.invoice_id
LEFT JOIN appointments a ON a.appointment_id = i.appointment_id
LEFT JOIN ({RESOLVE_COVERAGE}) card ON card.appointment_id = i.appointment_id
WHERE finding IS NOT NULL
"""
