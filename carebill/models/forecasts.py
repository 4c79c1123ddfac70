"""Demand and billing forecasts, reported alongside actuals.

Both aggregate the tables to one row per series and period in a single pass, then fit using
aggregate expressions. ``ahead`` is the offset from the first forecast period, so historical periods
are negative. Data from the first forecast period onwards never affects a forecast.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from carebill.functions.calendar import date_literal, month_number
from carebill.functions.money import zero_if_null
from carebill.reports.billing import invoice_months
from carebill.runtime import materialize
from carebill.tables import Tables

# Smoothing prior: with this many appointments, a specialty's weekday profile has the same weight
# as the practice-wide profile.
PRIOR_APPOINTMENTS = 200

# Weight of last year's seasonality and subsequent growth in the billing forecast; 0 disables both.
SEASONALITY_WEIGHT = 0.5

# Number of most recent months over which year-over-year growth is measured.
GROWTH_MONTHS = 6

# Cap on the seasonal factor, since sparse history can produce extreme values.
MAX_SEASONAL_FACTOR = 2


def forecast_demand(
    db: Tables, start: date, days: int = 28, weeks_back: int = 8
) -> DataFrame:
    """Forecast daily appointment counts for ``days`` days from ``start``.

    Returns ``(specialty, day, actual, forecast)``. The forecast is the specialty's weekly mean over
    the ``weeks_back`` weeks before ``start``, distributed across weekdays. Weekday shares of small
    specialties are shrunk towards the practice-wide profile.
    """
    first_day = date_literal(start)
    ahead = col("ahead")
    daily = materialize(
        db.appointments.where(to_date("starts_at") < date_add(first_day, days))
        .join(db.doctors.where("specialty IS NOT NULL"), "doctor_id")
        .groupBy("specialty", datediff("starts_at", first_day).alias("ahead"))
        .count()
    )
    history = daily.where(ahead < 0)
    weekday = pmod(ahead, 7)
    recent_count = when(ahead >= -7 * weeks_back, col("count")).otherwise(0)
    by_weekday = array(
        *(F.sum(when(weekday == day, recent_count).otherwise(0)) for day in range(7))
    )
    profile = struct(
        by_weekday.alias("by_weekday"), F.sum(recent_count).alias("in_all")
    )

    specialty_profile = col("own")
    practice_profile = col("practice")
    prior_share = practice_profile["by_weekday"][weekday] / greatest(
        practice_profile["in_all"], lit(1)
    )
    pseudo_count = PRIOR_APPOINTMENTS * prior_share
    share = (specialty_profile["by_weekday"][weekday] + pseudo_count) / (
        specialty_profile["in_all"] + PRIOR_APPOINTMENTS
    )
    return (
        history.groupBy("specialty")
        .agg(profile.alias("own"))
        .withColumn("practice", history.agg(profile).scalar())
        .withColumn("ahead", _explode_periods(days))
        .join(daily, ["specialty", "ahead"], "left")
        .select(
            "specialty",
            date_add(first_day, ahead).alias("day"),
            zeroifnull("count").alias("actual"),
            (specialty_profile["in_all"] / weeks_back * share).alias("forecast"),
        )
    )


def forecast_billing(db: Tables, start: date, months: int = 3) -> DataFrame:
    """Forecast monthly billing per insurer for up to twelve months from ``start``.

    Returns ``(insurer_id, visit_month, actual, forecast)``. The forecast is the insurer's monthly
    mean over the preceding year, multiplied by a practice-wide seasonal factor. Per-insurer series
    are too noisy to estimate their own seasonality.
    """
    if not 1 <= months <= 12:
        raise ValueError("The forecast reaches one to twelve months ahead")
    first_month = date_literal(start.replace(day=1))
    ahead = col("ahead")
    months_ahead = month_number("starts_at") - month_number(first_month)
    appointments = db.appointments.select("appointment_id", months_ahead.alias("ahead"))
    monthly = materialize(
        db.invoice_items.join(invoice_months(db), "invoice_id")
        .join(
            appointments.where(ahead.between(-12 - GROWTH_MONTHS, months - 1)),
            "appointment_id",
        )
        .groupBy("insurer_id", "ahead")
        .agg(F.sum("amount").alias("amount"), count("amount").alias("items"))
    )
    levels = (
        monthly.where(ahead.between(-12, -1))
        .groupBy("insurer_id")
        .agg((F.sum("amount").cast("double") / 12).alias("level"))
    )
    factors = monthly.agg(array(*map(_seasonal_factor, range(months))))
    return (
        db.insurers.join(levels, "insurer_id", "left")
        .withColumn("factors", factors.scalar())
        .withColumn("ahead", _explode_periods(months))
        .join(monthly, ["insurer_id", "ahead"], "left")
        .select(
            "insurer_id",
            add_months(first_month, ahead).alias("visit_month"),
            zero_if_null("amount").alias("actual"),
            (greatest("level", lit(0.0)) * col("factors")[ahead]).alias("forecast"),
        )
    )


def _explode_periods(periods: int) -> Column:
    return explode(sequence(lit(0), lit(periods - 1)))


def _seasonal_factor(month: int) -> Column:
    """Return a forecast month's multiplier relative to the past year's monthly mean.

    It is based on the same month last year, adjusted for year-over-year growth, and defaults to 1
    without history. Item counts are used so that a single expensive procedure cannot skew it.
    """

    def count_items(first: int, last: int) -> Column:
        return F.sum(when(col("ahead").between(first, last), col("items")).otherwise(0))

    growth = try_divide(
        count_items(-GROWTH_MONTHS, -1), count_items(-12 - GROWTH_MONTHS, -13)
    )
    factor = try_divide(
        count_items(month - 12, month - 12) * growth, count_items(-12, -1) / 12
    )
    capped_factor = least(coalesce(factor, lit(1)), lit(MAX_SEASONAL_FACTOR))
    return 1 + SEASONALITY_WEIGHT * (capped_factor - 1)
