"""Sketch, sampling and model queries. Results are approximate and subject to error bounds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carebill.models import cancellation, forecasts, outliers, segments
from carebill.reports import estimates
from carebill.sources.store import open_tables

# Default training cutoffs. They leave a holdout period for comparing predictions with actuals.
LAST_QUARTER = date(2025, 10, 1)
LAST_FOUR_WEEKS = date(2026, 2, 23)


def approx_patients_billed(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of patients billed to each insurer, per month and overall."""
    return estimates.approx_patients_billed(open_tables(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of invoice item amounts per insurer."""
    return estimates.approx_amount_quantiles(open_tables(spark, folder))


def approx_frequent_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Find patient records with a disproportionate share of all appointments (heavy hitters)."""
    return estimates.approx_frequent_patients(open_tables(spark, folder))


def audit_sample_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample of each insurer's invoice items for manual review."""
    return estimates.audit_sample_items(open_tables(spark, folder))


def cancellation_risk(
    spark: SparkSession, folder: str, start: date = LAST_QUARTER
) -> DataFrame:
    """Train on appointments before ``start`` and predict cancellation probability for later ones."""
    return cancellation.predict_cancellation_risk(open_tables(spark, folder), start)


def demand_forecast(
    spark: SparkSession, folder: str, start: date = LAST_FOUR_WEEKS
) -> DataFrame:
    """Forecast daily appointment counts per specialty over a four-week horizon."""
    return forecasts.forecast_demand(open_tables(spark, folder), start)


def billing_forecast(
    spark: SparkSession, folder: str, start: date = LAST_QUARTER
) -> DataFrame:
    """Forecast the amount billed to each insurer for visits in the next three months."""
    return forecasts.forecast_billing(open_tables(spark, folder), start)


def patient_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster patients into five segments by visits, cancellations and amount billed."""
    return segments.segment_patients(open_tables(spark, folder))


def unusual_billing_doctors(spark: SparkSession, folder: str) -> DataFrame:
    """Rank doctors by how far their procedures and charges deviate from their specialty's norm."""
    return outliers.rank_billing_outliers(open_tables(spark, folder))
