"""Booking calendar expressions, in wall-clock time.

Nothing here depends on the session time zone. That rules out ``date_format``, ``date_trunc``
and ``timestampdiff``, which convert a ``timestamp_ntz`` through that zone and shift it when it
falls into a daylight-saving gap.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    datediff,
    expr,
    extract,
    floor,
    hour,
    last_day,
    lit,
    lpad,
    make_dt_interval,
    minute,
    month,
    to_date,
    to_timestamp_ntz,
    trunc,
    year,
)

# Doctors can be booked Monday to Friday from 07:00 until 19:00, on the hour and the half hour.
WORKDAYS_PER_WEEK = 5
OPENING_HOUR = 7
CLOSING_HOUR = 19
SLOT_MINUTES = 30

SLOTS_PER_DAY = (CLOSING_HOUR - OPENING_HOUR) * 60 // SLOT_MINUTES
SLOTS_PER_WEEK = WORKDAYS_PER_WEEK * SLOTS_PER_DAY
MAX_SLOTS_PER_MONTH = 4 * SLOTS_PER_WEEK + 3 * SLOTS_PER_DAY

# Slots are numbered from this Monday, so slot numbers are never negative.
_EPOCH_MONDAY = datetime(1, 1, 1)


def wall_clock(timestamp: datetime) -> Column:
    """A time as a literal without a zone. ``F.lit`` would give it the machine's zone."""
    if timestamp.tzinfo is not None:
        raise ValueError(
            f"Expected a wall-clock time without a zone, got {timestamp.isoformat()}"
        )
    return to_timestamp_ntz(lit(timestamp.isoformat()))


def date_literal(value: date) -> Column:
    """Return the date part of a date or datetime as a literal."""
    return to_date(lit(date.isoformat(value)))


def is_future(time: str, now: datetime) -> Column:
    """Check whether ``time`` is strictly after ``now``."""
    return col(time) > wall_clock(now)


def slot_checks(time: str) -> dict[str, Column]:
    """Map booking rejection reasons to conditions on ``time``, in order. Seconds are ignored."""
    return {
        "WEEKEND": ~_is_workday(time),
        "OUTSIDE_HOURS": ~_is_within_hours(time),
        "OFF_GRID": ~_is_slot_aligned(time),
    }


def is_open(time: str) -> Column:
    """Check whether ``time`` falls within the opening hours of a workday."""
    return _is_workday(time) & _is_within_hours(time)


def is_slot_start(time: str) -> Column:
    """Check whether a slot starts at exactly ``time``, to the microsecond."""
    return is_open(time) & _is_slot_aligned(time) & (extract(lit("SECOND"), time) == 0)


def time_label(time: str) -> Column:
    """Format ``time`` as ``HH:mm``, dropping seconds."""
    return concat(lpad(hour(time), 2, "0"), lit(":"), lpad(minute(time), 2, "0"))


def hour_of(time: str) -> Column:
    """Truncate ``time`` to the start of its hour."""
    return to_date(time).cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def month_of(day: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(day), "month")


def month_number(day: str | Column) -> Column:
    """Return a month index that increases by one each calendar month."""
    return year(day) * 12 + month(day)


def microseconds(time: str) -> Column:
    """Return wall-clock microseconds since 1970, for exact timestamp differences."""
    seconds = (col(time) - wall_clock(datetime(1970, 1, 1))).cast("decimal(18, 6)")
    return (seconds * 1_000_000).cast("bigint")


def slot_number(time: str) -> Column:
    """Return the sequence number of the slot containing ``time``, which must be in opening hours.

    Numbering skips nights and weekends: Monday 07:00 directly follows Friday 18:30.
    """
    week = floor(datediff(time, date_literal(_EPOCH_MONDAY)) / 7)
    minutes_since_opening = (hour(time) - OPENING_HOUR) * 60 + minute(time)
    slot_in_week = F.weekday(time) * SLOTS_PER_DAY + floor(
        minutes_since_opening / SLOT_MINUTES
    )
    return week * SLOTS_PER_WEEK + slot_in_week


def slot_start(slot_number_column: str) -> Column:
    """Return the start time for a slot number. Inverse of ``slot_number``."""
    slot = col(slot_number_column)
    days = floor(slot / SLOTS_PER_WEEK) * 7 + floor(
        slot % SLOTS_PER_WEEK / SLOTS_PER_DAY
    )
    minutes = (days * 24 + OPENING_HOUR) * 60 + slot % SLOTS_PER_DAY * SLOT_MINUTES
    return wall_clock(_EPOCH_MONDAY) + minutes * expr("INTERVAL 1 MINUTE")


def next_slot_number(timestamp: datetime) -> int:
    """Return the sequence number of the first slot that starts after ``timestamp``."""
    week, weekday = divmod((timestamp - _EPOCH_MONDAY).days, 7)
    minutes_since_opening = (timestamp.hour - OPENING_HOUR) * 60 + timestamp.minute
    slots_started = min(
        max(minutes_since_opening // SLOT_MINUTES + 1, 0), SLOTS_PER_DAY
    )
    return week * SLOTS_PER_WEEK + min(
        weekday * SLOTS_PER_DAY + slots_started, SLOTS_PER_WEEK
    )


def workdays_in_month(month_start: str) -> Column:
    """Count the workdays (Monday to Friday) in the month beginning on ``month_start``."""
    days_in_month = F.day(last_day(month_start))
    first_weekday = F.weekday(month_start)
    extra_workday_flags = (
        (days_in_month > day) & ((first_weekday + day) % 7 < WORKDAYS_PER_WEEK)
        for day in (28, 29, 30)
    )
    return sum(
        (is_workday.cast("int") for is_workday in extra_workday_flags),
        lit(4 * WORKDAYS_PER_WEEK),
    )


def _is_workday(time: str) -> Column:
    return F.weekday(time) < WORKDAYS_PER_WEEK


def _is_within_hours(time: str) -> Column:
    return hour(time).between(OPENING_HOUR, CLOSING_HOUR - 1)


def _is_slot_aligned(time: str) -> Column:
    return minute(time) % SLOT_MINUTES == 0
