"""DuckDB reference SQL for the streaming jobs' expected results, computed over the full feed."""

from carebill.queries.billing_sql import BILLING_CTES
from carebill.queries.booking_sql import BOOKING_CTES
from carebill.queries.finance_sql import MONTHLY_BILLING
from carebill.queries.front_desk_sql import AGENDA
from carebill.queries.invoices_sql import UPDATE_INVOICE_TOTALS
from carebill.queries.quality_sql import AUDIT_ACCESS

STREAM_BOOKINGS = (
    f"WITH {BOOKING_CTES} SELECT request_id, reason, appointment_id FROM bookings"
)

STREAM_BILLING = f"""
WITH {BILLING_CTES}
SELECT request_id, reason, insurer_id, invoice_id, item_id, bills.amount
FROM bills LEFT JOIN billed_items USING (request_id)
"""

STREAM_INVOICE_TOTALS = UPDATE_INVOICE_TOTALS

STREAM_AGENDA = f"""
WITH deciding AS (
    SELECT * FROM staff_actions
    WHERE privilege = 'UPDATE' AND object_name = 'appointments'
        AND (status IS NULL OR status IN ('SCHEDULED', 'COMPLETED', 'CANCELLED'))
    QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY action_id DESC) = 1
)
SELECT appointment_id, day, time_of_day, doctor, patient,
    CASE WHEN action_id IS NULL THEN a.status ELSE d.status END AS status
FROM ({AGENDA}) a LEFT JOIN deciding d USING (appointment_id)
"""

STREAM_MONTHLY_BILLING = f"SELECT * EXCLUDE (insurer) FROM ({MONTHLY_BILLING})"

STREAM_DENIED_ACCESS = f"""
SELECT user_name, date_trunc('hour', logged_at) AS hour_start, count(*) AS action_count,
    count(*) FILTER (NOT allowed) AS denied_count
FROM ({AUDIT_ACCESS})
JOIN (SELECT DISTINCT action_id, logged_at FROM staff_actions) USING (action_id)
WHERE logged_at IS NOT NULL
GROUP BY ALL HAVING denied_count > 0
"""

STREAM_BOOKING_DEMAND = """
SELECT time_bucket(INTERVAL 6 HOUR, requested_at) - to_hours(earlier) AS window_start, specialty,
    count(*) AS request_count
FROM (
    SELECT requested_at, specialty, unnest([0, 6, 12, 18]) AS earlier
    FROM (SELECT DISTINCT * FROM booking_requests) JOIN doctors USING (doctor_id)
    WHERE requested_at IS NOT NULL
)
GROUP BY ALL
"""
