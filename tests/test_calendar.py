from calendar import monthrange
from datetime import date, datetime, timedelta
from itertools import islice

import pytest

from carebill.functions import calendar
from carebill.reports.schedule import free_slots, next_free_slots
from tests.one_at_a_time import slots_after
from tests.practice import NOW
from tests.support import make_df, listed, replace_tables


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Kathmandu"])
def test_timestamp_in_dst_gap_is_not_shifted(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    timestamp = datetime(2018, 11, 4, 0, 30, 59, 999999)
    extractors = (
        calendar.time_label,
        calendar.hour_of,
        calendar.month_of,
        calendar.microseconds,
    )
    result_df = make_df(spark, "t timestamp_ntz", [(timestamp,), (None,)]).select(
        *(f("t") for f in extractors)
    )
    epoch_micros = (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    assert listed(result_df) == [
        ("00:30", datetime(2018, 11, 4), date(2018, 11, 1), epoch_micros),
        (None, None, None, None),
    ]


def test_slot_numbers_are_contiguous_across_nights_and_weekends(spark):
    slots = list(islice(slots_after(NOW), 300))
    slot_numbers_df = make_df(spark, "t timestamp_ntz", zip(slots)).select(
        calendar.slot_number("t")
    )
    round_trip_df = slot_numbers_df.toDF("n").select("n", calendar.slot_start("n"))
    assert listed(round_trip_df) == list(
        enumerate(slots, start=calendar.next_slot_number(NOW))
    )


def test_next_slot_number_across_full_week():
    first_slot_number = calendar.next_slot_number(NOW)
    slot_numbers = {
        slot: n
        for n, slot in enumerate(islice(slots_after(NOW), 200), start=first_slot_number)
    }
    for timestamp in (NOW + timedelta(minutes=10 * step) for step in range(6 * 24 * 7)):
        assert (
            calendar.next_slot_number(timestamp)
            == slot_numbers[next(slots_after(timestamp))]
        )


def test_workdays_in_month(spark):
    months = [
        date(year, month, 1) for year in range(2020, 2029) for month in range(1, 13)
    ]
    result_df = make_df(spark, "m date", zip(months)).select(
        calendar.workdays_in_month("m")
    )
    assert listed(result_df) == [
        (
            sum(
                (m + timedelta(day)).weekday() < 5
                for day in range(monthrange(m.year, m.month)[1])
            ),
        )
        for m in months
    ]


def test_weekend_only_horizon_has_no_free_slots(db):
    assert free_slots(db, datetime(2026, 3, 28, 9), days=1).count() == 0
    assert free_slots(db, NOW).count() == 2 * 240


def test_next_free_slots_searches_past_a_month_of_bookings(db):
    slots = list(islice(slots_after(NOW), 700))
    booked_slots = (
        slots[:500] + slots[501:600] + slots[:10] + [slots[500] + timedelta(seconds=15)]
    )
    appointments = [
        (n, 1, 1, slot, "SCHEDULED", None) for n, slot in enumerate(booked_slots)
    ]
    result_df = next_free_slots(replace_tables(db, appointments=appointments), NOW)
    assert sorted(listed(result_df)) == [
        (1, slots[500], slots[601]),
        (2, slots[0], slots[2]),
    ]
