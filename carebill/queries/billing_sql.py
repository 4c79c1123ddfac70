"""DuckDB reference SQL for the billing queries. Names ending in ``_CTES`` are CTE definitions."""

from carebill.queries.booking_sql import BOOKING_CTES, TODAY
from carebill.queries.invoices_sql import ADMISSION_CTES

RESOLVE_COVERAGE = """
WITH candidates AS (
    SELECT appointment_id, coverage_id, insurer_id, valid_until
    FROM appointments JOIN coverages USING (patient_id) JOIN insurers USING (insurer_id)
    WHERE valid_until IS NULL OR valid_until >= CAST(starts_at AS DATE)
)
SELECT appointment_id, coverage_id, insurer_id, valid_until
FROM appointments LEFT JOIN candidates USING (appointment_id)
QUALIFY row_number() OVER (
    PARTITION BY appointment_id ORDER BY valid_until DESC NULLS LAST, coverage_id
) = 1
"""

PAYLOAD_CTES = """
payloads AS (
    SELECT request_id, appointment_id, CASE WHEN json_valid(payload) THEN
        CASE WHEN json_type(payload) = 'ARRAY' THEN json_extract(payload, '$[*]') END
    END AS elements
    FROM (SELECT DISTINCT * FROM billing_requests)
),
elements AS (
    SELECT request_id, CAST(generate_subscripts(elements, 1) AS INTEGER) AS element_no,
        unnest(elements) AS element
    FROM payloads
),
fields AS (
    SELECT request_id, element_no,
        list_reverse(json_keys(element)) AS names,
        list_reverse(json_extract_string(element, '$.*')) AS texts,
        texts[list_position(names, 'procedure_id')] AS id_text,
        coalesce(texts[list_position(names, 'quantity')], '1') AS quantity_text
    FROM elements
),
parsed_lines AS (
    SELECT request_id, element_no,
        CASE WHEN id_text SIMILAR TO ' *[+-]?[0-9]+ *'
            THEN TRY_CAST(id_text AS BIGINT) END AS procedure_id,
        CASE WHEN quantity_text SIMILAR TO ' *[+-]?[0-9]+ *'
            THEN TRY_CAST(quantity_text AS INTEGER) END AS quantity,
        id_text IS NOT NULL AND procedure_id IS NULL OR quantity IS NULL AS bad_integer
    FROM fields
),
priced_lines AS (
    SELECT l.*, price AS unit_price,
        CASE WHEN quantity >= 1
            THEN CAST(CAST(price AS DECIMAL(28, 2)) * quantity AS DECIMAL(28, 2))
        END AS line_amount,
        CAST(coalesce(sum(line_amount) OVER so_far, 0) AS DECIMAL(28, 2)) AS running_total,
        abs(running_total) > 99999999.99 AS overflow
    FROM parsed_lines l LEFT JOIN price_list USING (procedure_id)
    WINDOW so_far AS (PARTITION BY request_id ORDER BY element_no)
)"""

PARSE_PAYLOAD = f"WITH {PAYLOAD_CTES} SELECT * FROM parsed_lines"

PRICE_LINES = f"WITH {PAYLOAD_CTES} SELECT * EXCLUDE (bad_integer) FROM priced_lines"

_DECISION_CTES = f"""{PAYLOAD_CTES},
checked_lines AS (
    SELECT *, CASE
        WHEN bad_integer THEN 'INVALID_INTEGER'
        WHEN procedure_id IS NULL THEN 'MISSING_PROCEDURE_ID'
        WHEN quantity < 1 THEN 'INVALID_QUANTITY'
        WHEN unit_price IS NULL THEN 'UNKNOWN_PROCEDURE'
        WHEN overflow THEN 'AMOUNT_OVERFLOW'
    END AS line_fault
    FROM priced_lines
),
quotes AS (
    SELECT request_id, sum(line_amount) AS quoted,
        first(line_fault ORDER BY line_fault IS NULL, element_no) AS line_fault,
        first(element_no ORDER BY line_fault IS NULL, element_no) AS failed_element
    FROM checked_lines GROUP BY request_id
),
checked_bills AS (
    SELECT request_id, appointment_id, insurer_id AS payer, quoted, failed_element, CASE
        WHEN appointment_id IS NULL THEN 'MISSING_ARGUMENT'
        WHEN status IS NULL THEN 'APPOINTMENT_NOT_FOUND'
        WHEN status = 'COMPLETED' THEN 'ALREADY_COMPLETED'
        WHEN status = 'CANCELLED' THEN 'APPOINTMENT_CANCELLED'
        WHEN appointment_id IN (SELECT appointment_id FROM invoice_items) THEN 'ALREADY_BILLED'
        WHEN elements IS NULL THEN 'PAYLOAD_NOT_ARRAY'
        WHEN len(elements) = 0 THEN 'PAYLOAD_EMPTY'
        WHEN len(elements) > 3 THEN 'TOO_MANY_PROCEDURES'
        WHEN insurer_id IS NULL THEN 'NO_VALID_COVERAGE'
        ELSE coalesce(line_fault, if(quoted < 0, 'NEGATIVE_AMOUNT', NULL))
    END AS fault
    FROM payloads
    LEFT JOIN quotes USING (request_id)
    LEFT JOIN appointments USING (appointment_id)
    LEFT JOIN ({RESOLVE_COVERAGE}) USING (appointment_id)
),
bills AS (
    SELECT request_id, appointment_id, failed_element,
        CASE WHEN bool_or(fault IS NULL) OVER earlier THEN 'ALREADY_COMPLETED' ELSE fault END
            AS reason,
        CASE WHEN reason IS NULL THEN payer END AS insurer_id,
        CASE WHEN reason IS NULL THEN CAST(quoted AS DECIMAL(10, 2)) END AS amount
    FROM checked_bills
    WINDOW earlier AS (
        PARTITION BY appointment_id ORDER BY request_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)"""

_INVOICING_CTES = f"""
pending_invoices AS (
    SELECT insurer_id, max(invoice_id) AS pending_id FROM invoices
    WHERE status = 'PENDING' AND last_day(issued_on) = last_day({TODAY})
    GROUP BY insurer_id
),
chosen_invoices AS (
    SELECT insurer_id, pending_id IS NULL AS opened, coalesce(
        pending_id,
        (SELECT coalesce(max(invoice_id), 1) FROM invoices)
        + row_number() OVER (PARTITION BY pending_id ORDER BY min(request_id))
    ) AS invoice_id
    FROM bills LEFT JOIN pending_invoices USING (insurer_id)
    WHERE reason IS NULL
    GROUP BY insurer_id, pending_id
),
billed_items AS (
    SELECT
        (SELECT coalesce(max(item_id), 1) FROM invoice_items)
        + row_number() OVER (ORDER BY request_id) AS item_id,
        request_id, invoice_id, appointment_id, amount
    FROM bills JOIN chosen_invoices USING (insurer_id)
)"""

BILLING_CTES = f"{_DECISION_CTES}, {_INVOICING_CTES}"

COMPLETE_AND_BILL = f"""
WITH {BILLING_CTES}
SELECT request_id, reason, insurer_id, amount, CASE reason
    WHEN 'MISSING_ARGUMENT' THEN 'The request names no appointment.'
    WHEN 'APPOINTMENT_NOT_FOUND'
        THEN 'No appointment with a status has the id ' || appointment_id || '.'
    WHEN 'ALREADY_COMPLETED' THEN 'Appointment ' || appointment_id || ' was completed earlier.'
    WHEN 'APPOINTMENT_CANCELLED' THEN 'Appointment ' || appointment_id || ' was cancelled.'
    WHEN 'ALREADY_BILLED' THEN 'Appointment ' || appointment_id || ' is on an invoice already.'
    WHEN 'PAYLOAD_NOT_ARRAY' THEN 'The payload is not a JSON array.'
    WHEN 'PAYLOAD_EMPTY' THEN 'The payload lists no procedure.'
    WHEN 'TOO_MANY_PROCEDURES' THEN 'The payload lists more than 3 procedures.'
    WHEN 'NO_VALID_COVERAGE'
        THEN 'No insurance card covers the day of appointment ' || appointment_id || '.'
    WHEN 'NEGATIVE_AMOUNT' THEN 'The procedures add up to less than 0.00.'
    ELSE 'Element ' || failed_element || CASE reason
        WHEN 'INVALID_INTEGER' THEN ' has an id or quantity that is not an integer.'
        WHEN 'MISSING_PROCEDURE_ID' THEN ' names no procedure.'
        WHEN 'INVALID_QUANTITY' THEN ' has a quantity below 1.'
        WHEN 'UNKNOWN_PROCEDURE' THEN ' names a procedure without a list price.'
        WHEN 'AMOUNT_OVERFLOW' THEN ' takes the amount beyond 99999999.99.'
    END
END AS message
FROM bills
"""

BILLING_ITEMS = f"WITH {BILLING_CTES} SELECT * FROM billed_items"

BILLING_INVOICES = f"""
WITH {BILLING_CTES},
sums AS (
    SELECT invoice_id, coalesce(sum(amount), 0) AS item_total
    FROM (SELECT * FROM invoice_items UNION ALL BY NAME SELECT * FROM billed_items)
    WHERE invoice_id IN (SELECT invoice_id FROM billed_items)
    GROUP BY invoice_id
)
SELECT invoice_id, insurer_id, issued_on,
    CAST(coalesce(item_total, total) AS DECIMAL(18, 2)) AS total, status
FROM (
    SELECT * FROM invoices
    UNION ALL
    SELECT invoice_id, insurer_id, {TODAY}, NULL, 'PENDING' FROM chosen_invoices WHERE opened
) LEFT JOIN sums USING (invoice_id)
"""

BILLING_LINES = f"""
WITH {BILLING_CTES}
SELECT appointment_id, procedure_id, quantity
FROM (
    SELECT *, 0 AS element_no FROM appointment_procedures
    UNION ALL
    SELECT appointment_id, procedure_id, quantity, element_no
    FROM billed_items JOIN parsed_lines USING (request_id)
)
QUALIFY row_number() OVER (PARTITION BY appointment_id, procedure_id ORDER BY element_no DESC) = 1
"""

CATCH_UP_BILLING = f"""
WITH quotes AS (
    SELECT appointment_id, count(*) AS line_count,
        bool_or(price IS NULL OR price < 0 OR quantity < 1) AS has_invalid_line,
        sum(CAST(price AS DECIMAL(28, 2)) * coalesce(quantity, 1)) AS quoted
    FROM (SELECT DISTINCT * FROM appointment_procedures) LEFT JOIN price_list USING (procedure_id)
    GROUP BY appointment_id
),
bills AS (
    SELECT appointment_id AS request_id, appointment_id,
        CASE
            WHEN line_count IS NULL THEN 'NO_PROCEDURES'
            WHEN card.insurer_id IS NULL THEN 'NO_VALID_COVERAGE'
            WHEN has_invalid_line THEN 'INVALID_LINE'
            WHEN quoted > 99999999.99 THEN 'AMOUNT_OVERFLOW'
        END AS reason,
        CASE WHEN reason IS NULL THEN card.insurer_id END AS insurer_id,
        CASE WHEN reason IS NULL THEN CAST(quoted AS DECIMAL(10, 2)) END AS amount
    FROM appointments
    ANTI JOIN invoice_items USING (appointment_id)
    LEFT JOIN quotes USING (appointment_id)
    JOIN ({RESOLVE_COVERAGE}) card USING (appointment_id)
    WHERE status = 'COMPLETED'
),
{_INVOICING_CTES}
SELECT appointment_id, reason, insurer_id, bills.amount, invoice_id, item_id
FROM bills LEFT JOIN billed_items USING (appointment_id)
"""

REJECTION_SUMMARY = f"""
WITH {BOOKING_CTES}, {BILLING_CTES}, {ADMISSION_CTES}
SELECT job, coalesce(reason, 'ACCEPTED') AS outcome, count(*) AS request_count,
    count(*) / sum(count(*)) OVER (PARTITION BY job) AS share
FROM (
    SELECT 'book_appointments' AS job, reason FROM bookings
    UNION ALL SELECT 'complete_and_bill', reason FROM bills
    UNION ALL SELECT 'admit_invoice_items', reason FROM decided_items
)
GROUP BY job, reason
"""
