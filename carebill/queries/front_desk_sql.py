"""DuckDB reference SQL for the appointment, schedule and patient reports."""

from carebill.queries.booking_sql import NOW, TODAY
from carebill.queries.finance_sql import MONTHLY_BILLING
from carebill.schema import TABLES

_APPOINTMENTS_WITH_NAMES = """(
    SELECT a.*, p.name AS patient, d.name AS doctor
    FROM appointments a JOIN patients p USING (patient_id) JOIN doctors d USING (doctor_id)
)"""

AGENDA = f"""
SELECT appointment_id, CAST(starts_at AS DATE) AS day, strftime(starts_at, '%H:%M') AS time_of_day,
    doctor, patient, status
FROM {_APPOINTMENTS_WITH_NAMES}
"""

APPOINTMENTS_ON = f"""
SELECT patient, doctor, starts_at FROM {_APPOINTMENTS_WITH_NAMES} WHERE CAST(starts_at AS DATE) = {TODAY}
"""

COMPLETED_BY_INSURER = f"""
SELECT appointment_id, patient, doctor, starts_at, note
FROM {_APPOINTMENTS_WITH_NAMES} JOIN coverages USING (patient_id)
WHERE status = 'COMPLETED' AND insurer_id = 1
"""

SQL_TABLE_FUNCTIONS = f"""
SELECT 'completed_by_insurer' AS report, CAST(insurer_id AS VARCHAR) AS argument,
    patient, doctor, starts_at
FROM {_APPOINTMENTS_WITH_NAMES} JOIN coverages USING (patient_id)
WHERE status = 'COMPLETED' AND insurer_id IN (1, 2)
UNION ALL
SELECT 'appointments_on', strftime(starts_at, '%Y-%m-%d'), patient, doctor, starts_at
FROM {_APPOINTMENTS_WITH_NAMES} WHERE CAST(starts_at AS DATE) IN ({TODAY}, {TODAY} + 1)
"""

SQL_VIEWS = (
    f"WITH agenda AS ({AGENDA}), monthly_billing AS ({MONTHLY_BILLING})"
    + "UNION ALL".join(
        f" SELECT '{name}' AS object_name, count(*) AS row_count FROM {name} "
        for name in (*TABLES, "agenda", "monthly_billing")
    )
)

FREE_SLOTS = f"""
WITH half_hours AS (
    SELECT doctor_id,
        unnest(generate_series({NOW}, {NOW} + INTERVAL 14 DAY, INTERVAL 30 MINUTE)) AS starts_at
    FROM doctors
)
SELECT * FROM half_hours
WHERE starts_at > {NOW} AND isodow(starts_at) <= 5 AND hour(starts_at) BETWEEN 7 AND 18
EXCEPT
SELECT doctor_id, starts_at FROM appointments WHERE status = 'SCHEDULED'
"""

# A week has 120 slots, so a doctor with n bookings has three free slots within n // 120 + 2 weeks.
NEXT_FREE_SLOTS = f"""
WITH held AS (SELECT doctor_id, starts_at FROM appointments WHERE status = 'SCHEDULED'),
half_hours AS (
    SELECT doctor_id, unnest(generate_series(
        {NOW}, {NOW} + to_weeks(count(held.starts_at) // 120 + 2), INTERVAL 30 MINUTE
    )) AS slot
    FROM doctors LEFT JOIN held USING (doctor_id) GROUP BY doctor_id
)
SELECT doctor_id, min(slot) AS next_free_at, min(slot, 3)[3] AS third_free_at
FROM (SELECT * FROM half_hours EXCEPT SELECT * FROM held)
WHERE slot > {NOW} AND isodow(slot) <= 5 AND hour(slot) BETWEEN 7 AND 18
GROUP BY doctor_id
"""

DOCTOR_UTILIZATION = f"""
WITH months AS (
    SELECT doctor_id, CAST(date_trunc('month', starts_at) AS DATE) AS visit_month,
        count(*) AS appointment_count,
        count(*) FILTER (status = 'COMPLETED') AS completed_count,
        count(*) FILTER (status = 'CANCELLED') AS cancelled_count,
        count(*) FILTER (status = 'SCHEDULED' AND starts_at <= {NOW}) AS overdue_count,
        count(DISTINCT time_bucket(INTERVAL 30 MINUTE, starts_at)) FILTER (
            status IN ('COMPLETED', 'SCHEDULED')
            AND isodow(starts_at) <= 5 AND hour(starts_at) BETWEEN 7 AND 18
        ) AS slots_used
    FROM appointments JOIN doctors USING (doctor_id)
    WHERE starts_at IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT visit_month,
        unnest(generate_series(visit_month, last_day(visit_month), INTERVAL 1 DAY)) AS day
    FROM (SELECT DISTINCT visit_month FROM months)
)
SELECT months.*, slots_used / (24 * workdays) AS utilization
FROM months
JOIN (SELECT visit_month, count(*) AS workdays FROM days WHERE isodow(day) <= 5 GROUP BY ALL)
    USING (visit_month)
"""

PATIENT_DOUBLE_BOOKINGS = """
SELECT patient_id, starts_at, count(*) AS appointment_count,
    count(DISTINCT doctor_id) AS doctor_count,
    min(appointment_id) AS first_appointment_id, max(appointment_id) AS last_appointment_id
FROM appointments
WHERE status = 'SCHEDULED' AND patient_id IS NOT NULL AND starts_at IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

DOCTOR_NEAR_CONFLICTS = """
SELECT appointment_id, doctor_id, starts_at, count(*) OVER nearby - 1 AS clash_count
FROM appointments
WHERE status = 'SCHEDULED' AND doctor_id IS NOT NULL AND starts_at IS NOT NULL
WINDOW nearby AS (
    PARTITION BY doctor_id ORDER BY epoch_us(starts_at)
    RANGE BETWEEN 1799999999 PRECEDING AND 1799999999 FOLLOWING
)
QUALIFY clash_count > 0
"""

UPCOMING_WITHOUT_COVERAGE = f"""
SELECT appointment_id, patient_id, starts_at,
    CASE WHEN count(coverage_id) = 0 THEN 'NO_CARD' ELSE 'EXPIRED' END AS reason,
    max(valid_until) AS last_valid_until
FROM appointments
LEFT JOIN (SELECT * FROM coverages SEMI JOIN insurers USING (insurer_id)) USING (patient_id)
WHERE status = 'SCHEDULED' AND starts_at > {NOW}
GROUP BY appointment_id, patient_id, starts_at
HAVING count(coverage_id) FILTER (valid_until IS NULL OR valid_until >= CAST(starts_at AS DATE)) = 0
"""

OVERLAPPING_CARDS = f"""
SELECT patient_id, insurer_id, count(*) AS card_count, count(DISTINCT card_no) AS card_numbers,
    first(coverage_id ORDER BY valid_until DESC NULLS LAST, coverage_id) AS preferred_coverage_id
FROM coverages
WHERE patient_id IS NOT NULL AND insurer_id IS NOT NULL
    AND (valid_until IS NULL OR valid_until >= {TODAY})
GROUP BY ALL HAVING count(*) > 1
"""

RETURN_VISITS = """
WITH visits AS (
    SELECT patient_id, doctor_id, CAST(starts_at AS DATE) AS day FROM appointments
    WHERE status = 'COMPLETED' AND patient_id IS NOT NULL AND starts_at IS NOT NULL
)
SELECT specialty, count(*) AS visit_count,
    count(*) FILTER (later.day - v.day <= 30) AS returned_count,
    returned_count / visit_count AS return_rate
FROM visits v
ASOF LEFT JOIN (SELECT DISTINCT patient_id, day FROM visits) later
    ON later.patient_id = v.patient_id AND later.day > v.day
JOIN doctors USING (doctor_id)
GROUP BY specialty
"""

PATIENT_SUMMARY = f"""
WITH billed AS (
    SELECT patient_id, sum(amount) AS amount
    FROM invoice_items JOIN appointments USING (appointment_id) GROUP BY ALL
),
cards AS (
    SELECT patient_id, count(*) AS held FROM coverages
    WHERE valid_until IS NULL OR valid_until >= {TODAY} GROUP BY ALL
)
SELECT patient_id,
    count(*) FILTER (status = 'COMPLETED') AS completed_count,
    count(*) FILTER (status = 'CANCELLED') AS cancelled_count,
    max(starts_at) FILTER (status = 'COMPLETED') AS last_visit_at,
    min(starts_at) FILTER (status = 'SCHEDULED' AND starts_at > {NOW}) AS next_visit_at,
    coalesce(held, 0) AS valid_cards,
    CAST(coalesce(amount, 0) AS DECIMAL(18, 2)) AS billed_total
FROM patients
LEFT JOIN appointments USING (patient_id)
LEFT JOIN billed USING (patient_id)
LEFT JOIN cards USING (patient_id)
GROUP BY ALL
"""
