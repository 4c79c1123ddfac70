"""Tests for model quality against simple baselines on held-out data, and for target leakage."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from carebill import read_tables
from carebill.models.cancellation import predict_cancellation_risk
from carebill.models.forecasts import forecast_billing, forecast_demand
from carebill.models.outliers import rank_billing_outliers
from carebill.models.segments import FEATURE_COLUMNS, segment_patients
from carebill.queries.estimates import LAST_FOUR_WEEKS, LAST_QUARTER
from carebill.queries.front_desk_sql import PATIENT_SUMMARY
from tests.practice import NOW
from tests.support import to_multiset, connect_duckdb, listed, replace_tables


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.1")


@pytest.fixture(scope="module")
def sample(spark, folder):
    return read_tables(spark, folder)


def before(db, cutoff):
    return db.replace(
        appointments=db.appointments.where(f"starts_at < TIMESTAMP_NTZ'{cutoff}'")
    )


def test_cancellation_risk_ranks_holdout_appointments_without_label_leakage(sample):
    is_holdout = expr(f"starts_at >= TIMESTAMP_NTZ'{LAST_QUARTER}'")
    scores = predict_cancellation_risk(sample, LAST_QUARTER).toArrow().to_pandas()
    assert len(scores) == sample.appointments.where(is_holdout).count()
    assert scores.risk.between(0, 1).all()

    def get_labeled_scores_before(cutoff):
        ids_df = before(sample, cutoff).appointments.select("appointment_id")
        return (
            scores.dropna()
            .astype({"cancelled": bool})
            .merge(ids_df.toArrow().to_pandas())
        )

    past_scores = get_labeled_scores_before(NOW.date())
    mean_rank = past_scores.risk.rank()[past_scores.cancelled].mean()
    assert (mean_rank - (past_scores.cancelled.sum() + 1) / 2) / (
        ~past_scores.cancelled
    ).sum() > 0.68

    # Many recent appointments are not yet marked completed, which inflates their cancellation rate.
    mature_scores = get_labeled_scores_before("2025-12-01")
    assert mature_scores.risk.mean() == pytest.approx(
        mature_scores.cancelled.mean(), abs=0.02
    )

    masked_status = when(is_holdout, "CANCELLED").otherwise(col("status"))
    masked_db = sample.replace(
        appointments=sample.appointments.withColumn("status", masked_status)
    )
    masked_risks = dict(
        listed(
            predict_cancellation_risk(masked_db, LAST_QUARTER), "appointment_id", "risk"
        )
    )
    assert scores.appointment_id.map(masked_risks).equals(scores.risk)


def test_demand_forecast_beats_recent_mean_baseline(sample, folder):
    daily_counts = connect_duckdb(folder).sql("""
        SELECT specialty, CAST(starts_at AS DATE), count(*)
        FROM appointments JOIN doctors USING (doctor_id)
        WHERE specialty IS NOT NULL AND starts_at IS NOT NULL GROUP BY ALL
    """)
    observed = {
        (name, (day - LAST_FOUR_WEEKS).days): n
        for name, day, n in daily_counts.fetchall()
    }
    forecast_df = forecast_demand(sample, LAST_FOUR_WEEKS)
    rows = [
        (name, (day - LAST_FOUR_WEEKS).days, *rest)
        for name, day, *rest in listed(forecast_df)
    ]
    specialties = {name for name, offset in observed if offset < 0}
    assert to_multiset([row[:3] for row in rows]) == to_multiset(
        [
            (name, offset, observed.get((name, offset), 0))
            for name in specialties
            for offset in range(28)
        ]
    )
    baseline = {
        name: sum(observed.get((name, -lag), 0) for lag in range(1, 57)) / 56
        for name in specialties
    }
    squared_error = sum((actual - forecast) ** 2 for _, _, actual, forecast in rows)
    assert squared_error < 0.5 * sum(
        (actual - baseline[name]) ** 2 for name, _, actual, _ in rows
    )
    train_only_forecast_df = forecast_demand(
        before(sample, LAST_FOUR_WEEKS), LAST_FOUR_WEEKS
    )
    assert to_multiset(train_only_forecast_df.drop("actual")) == to_multiset(
        forecast_df.drop("actual")
    )


def test_billing_forecast_is_competitive_with_yearly_mean_baseline(sample, folder):
    monthly_totals = connect_duckdb(folder).sql(f"""
        SELECT insurer_id, datediff('month', DATE '{LAST_QUARTER}', starts_at), sum(amount)
        FROM invoice_items JOIN invoices USING (invoice_id) JOIN appointments USING (appointment_id)
        WHERE amount IS NOT NULL GROUP BY ALL
    """)
    observed = {
        (insurer, offset): amount
        for insurer, offset, amount in monthly_totals.fetchall()
    }
    forecast_df = forecast_billing(sample, LAST_QUARTER)
    rows = listed(forecast_df)
    model_error = 0
    baseline_error = 0
    assert len(rows) == 3 * sample.insurers.count()
    for insurer, month, actual, forecast in rows:
        assert (
            actual == observed.get((insurer, month.month - LAST_QUARTER.month), 0)
            and forecast >= 0
        )
        model_error += abs(actual - Decimal(forecast))
        prior_year_total = Decimal(
            sum(observed.get((insurer, -lag), 0) for lag in range(1, 13))
        )
        baseline_error += abs(actual - prior_year_total / 12)
    assert model_error / baseline_error < 1.1
    train_only_forecast_df = forecast_billing(
        before(sample, LAST_QUARTER), LAST_QUARTER
    )
    assert to_multiset(train_only_forecast_df.drop("actual")) == to_multiset(
        forecast_df.drop("actual")
    )


def test_segments_are_compact_and_patients_are_assigned_to_nearest_centroid(
    sample, folder
):
    result = segment_patients(sample).toArrow()
    summary = connect_duckdb(folder).sql(PATIENT_SUMMARY).to_arrow_table()
    assert to_multiset(result, "patient_id", *FEATURE_COLUMNS) == to_multiset(
        summary, "patient_id", *FEATURE_COLUMNS
    )

    log_features = np.log1p(
        np.array(listed(result, *FEATURE_COLUMNS), dtype=float).clip(0)
    )
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    segments = result["segment"].to_numpy()
    centroids = pd.DataFrame(points).groupby(segments).mean().to_numpy()
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert set(segments) == set(range(5))
    assert (squared_distances.argmin(1) == segments).mean() > 0.98
    assert ((points - centroids[segments]) ** 2).sum() < 0.3 * (points**2).sum()


def test_patients_with_identical_features_share_one_segment(db):
    assert to_multiset(
        segment_patients(replace_tables(db, appointments=[])), "segment"
    ) == {(0,): 3}


def test_injected_outliers_rank_first(db):
    """Doctor 1 overcharges, doctor 2 has a unique procedure mix, and doctor 20 has no specialty."""
    doctors = [(n, "Dr.", "L", "Skin" if n % 2 else "skin ") for n in range(20)]
    appointments = [(n, 1, n % 21, NOW, "COMPLETED", None) for n in range(21 * 40)]
    procedure_lines = [
        (n, 3 if doctor_id == 2 else 1 + n // 21 % 2, 1)
        for n, _, doctor_id, *_ in appointments
    ]
    prices = {1: 100, 2: 200, 3: 80}
    items = [
        (n, 1, n, prices[procedure_id] * (1.3 if n % 21 == 1 else 1))
        for n, procedure_id, _ in procedure_lines
    ]
    db = replace_tables(
        db,
        doctors=[*doctors, (20, "Dr.", "L", None)],
        appointments=appointments,
        appointment_procedures=procedure_lines,
        invoice_items=items,
    )
    result_df = rank_billing_outliers(db).orderBy("place")
    ranked_rows = listed(result_df, "place", "doctor_id", "main_signal", "score")
    assert [row[0] for row in ranked_rows] == list(range(1, 22))
    assert {row[1:3] for row in ranked_rows[:2]} == {(1, "markup"), (2, "mix")}
    assert ranked_rows[1][3] > 5 * ranked_rows[2][3]
    assert listed(result_df.where("doctor_id = 20"), "mix_z", "charge_z") == [
        (None, None)
    ]
