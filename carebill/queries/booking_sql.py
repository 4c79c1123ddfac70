"""DuckDB reference SQL for the booking queries. Names ending in ``_CTES`` are CTE definitions."""

NOW = "TIMESTAMP '2026-03-25 12:00:00'"
TODAY = "DATE '2026-03-25'"

BOOKING_CTES = f"""
checked_bookings AS (
    SELECT *, CASE
        WHEN patient_id IS NULL OR doctor_id IS NULL OR starts_at IS NULL THEN 'MISSING_ARGUMENT'
        WHEN patient_id NOT IN (SELECT patient_id FROM patients) THEN 'UNKNOWN_PATIENT'
        WHEN doctor_id NOT IN (SELECT doctor_id FROM doctors) THEN 'UNKNOWN_DOCTOR'
        WHEN starts_at <= {NOW} THEN 'NOT_IN_FUTURE'
        WHEN isodow(starts_at) > 5 THEN 'WEEKEND'
        WHEN hour(starts_at) NOT BETWEEN 7 AND 18 THEN 'OUTSIDE_HOURS'
        WHEN minute(starts_at) NOT IN (0, 30) THEN 'OFF_GRID'
        WHEN held THEN 'SLOT_TAKEN'
    END AS fault
    FROM (SELECT DISTINCT * FROM booking_requests)
    LEFT JOIN (
        SELECT DISTINCT doctor_id, starts_at, true AS held
        FROM appointments WHERE status = 'SCHEDULED'
    ) USING (doctor_id, starts_at)
),
decided_bookings AS (
    SELECT *, coalesce(fault, if(row_number() OVER rivals > 1, 'SLOT_TAKEN', NULL)) AS reason
    FROM checked_bookings
    WINDOW rivals AS (PARTITION BY doctor_id, starts_at, fault ORDER BY request_id)
),
bookings AS (
    SELECT *, CASE WHEN reason IS NULL THEN
        (SELECT coalesce(max(appointment_id), 1) FROM appointments)
        + row_number() OVER (PARTITION BY reason ORDER BY request_id)
    END AS appointment_id
    FROM decided_bookings
)"""

BOOK_APPOINTMENTS = f"""
WITH {BOOKING_CTES}
SELECT request_id, reason, appointment_id, CASE reason
    WHEN 'MISSING_ARGUMENT' THEN 'A booking needs a patient, a doctor and a time.'
    WHEN 'UNKNOWN_PATIENT' THEN 'No patient has the id ' || patient_id || '.'
    WHEN 'UNKNOWN_DOCTOR' THEN 'No doctor has the id ' || doctor_id || '.'
    WHEN 'NOT_IN_FUTURE' THEN starts_at || ' has already passed.'
    WHEN 'WEEKEND' THEN starts_at || ' falls on a weekend.'
    WHEN 'OUTSIDE_HOURS' THEN 'The practice is closed at ' || starts_at || '.'
    WHEN 'OFF_GRID' THEN 'No slot starts at ' || starts_at || '.'
    WHEN 'SLOT_TAKEN'
        THEN 'The slot at ' || starts_at || ' with doctor ' || doctor_id || ' is taken.'
END AS message
FROM bookings
"""

BOOKING_APPOINTMENTS = f"""
WITH {BOOKING_CTES}
SELECT * FROM appointments
UNION ALL
SELECT appointment_id, patient_id, doctor_id, starts_at, 'SCHEDULED', note
FROM bookings WHERE reason IS NULL
"""

ASSIGN_IDS = """
SELECT request_id,
    (SELECT coalesce(max(appointment_id), 1) FROM appointments)
    + row_number() OVER (ORDER BY requested_at NULLS LAST, request_id) AS appointment_id
FROM (SELECT DISTINCT * FROM booking_requests)
"""

# Apply each slot's updates sequentially, tracking its scheduled appointment IDs as state.
APPLIED_STATUS_UPDATES = """
WITH RECURSIVE slots AS (
    SELECT appointment_id, status AS stored,
        coalesce(doctor_id || '@' || starts_at, 'only ' || appointment_id) AS slot
    FROM appointments
),
updates AS (
    SELECT *, row_number() OVER (PARTITION BY slot ORDER BY action_id) AS step
    FROM (SELECT DISTINCT * FROM staff_actions) JOIN slots USING (appointment_id)
    WHERE privilege = 'UPDATE' AND object_name = 'appointments'
        AND (status IS NULL OR status IN ('SCHEDULED', 'COMPLETED', 'CANCELLED'))
),
states AS (
    SELECT slot, CAST(0 AS BIGINT) AS step, false AS refused,
        coalesce(list(appointment_id) FILTER (stored = 'SCHEDULED'), []) AS holders
    FROM slots GROUP BY slot
    UNION ALL
    SELECT u.slot, u.step,
        (status = 'SCHEDULED') IS TRUE AND len(holders) > 0
            AND NOT list_contains(holders, appointment_id),
        CASE WHEN status = 'SCHEDULED' THEN if(len(holders) > 0, holders, [appointment_id])
            ELSE [id FOR id IN holders IF id <> appointment_id] END
    FROM states s JOIN updates u ON u.slot = s.slot AND u.step = s.step + 1
)
SELECT action_id, appointment_id, status, user_name, logged_at
FROM updates JOIN states USING (slot, step) WHERE NOT refused
"""

UPDATE_APPOINTMENT_STATUS = f"""
WITH deciding AS (
    SELECT * FROM ({APPLIED_STATUS_UPDATES})
    QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY action_id DESC) = 1
)
SELECT appointment_id, a.status AS old_status,
    CASE WHEN action_id IS NULL THEN a.status ELSE d.status END AS status, action_id
FROM appointments a LEFT JOIN deciding d USING (appointment_id)
"""

APPOINTMENT_STATUS_HISTORY = f"""
WITH updates AS ({APPLIED_STATUS_UPDATES})
SELECT action_id, appointment_id, user_name, logged_at,
    if(row_number() OVER trail = 1, a.status, lag(u.status) OVER trail) AS old_status, u.status,
    (
        old_status = 'COMPLETED' AND u.status IS DISTINCT FROM 'COMPLETED'
        AND appointment_id IN (SELECT appointment_id FROM invoice_items)
    ) IS TRUE AS reopens_billed
FROM updates u JOIN appointments a USING (appointment_id)
WINDOW trail AS (PARTITION BY appointment_id ORDER BY action_id)
"""

DELETE_APPOINTMENTS = """
SELECT appointment_id, status, CASE
    WHEN status = 'COMPLETED' THEN 'PROTECTED'
    WHEN appointment_id IN (SELECT appointment_id FROM appointment_procedures)
        OR appointment_id IN (SELECT appointment_id FROM invoice_items) THEN 'REFERENCED'
    ELSE 'DELETED'
END AS outcome
FROM appointments
WHERE appointment_id IN (
    SELECT appointment_id FROM staff_actions
    WHERE privilege = 'DELETE' AND object_name = 'appointments'
)
"""
