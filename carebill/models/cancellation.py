"""Appointment cancellation risk model, used by the front desk to target reminders."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    ln,
    rint,
    to_date,
    when,
    year,
    zeroifnull,
)

from carebill.functions.calendar import date_literal
from carebill.functions.status import has_status
from carebill.models.peers import assign_peer_groups
from carebill.operators.joins import skew_safe_join
from carebill.runtime import materialize, materialize_all
from carebill.schema import CANCELLED, COMPLETED
from carebill.tables import Tables

# Smoothing priors: a history with this many appointments has the same weight as the overall rate.
PRIOR_APPOINTMENTS = {"patient": 6, "doctor": 60, "specialty": 60}

# Bin width for history features, in log-odds. Binning keeps every feature low-cardinality, so
# training iterates over a bounded number of weighted combinations instead of all appointments.
HISTORY_BIN_WIDTH = 0.1

# Weekdays that get an indicator feature (Monday is 0), and the bin edges for hour and age.
WEEKDAYS = (0, 1, 3, 4)
HOUR_BIN_EDGES = (10, 13, 16)
AGE_BIN_EDGES = (18, 35, 50, 65)


def predict_cancellation_risk(db: Tables, cutoff: date) -> DataFrame:
    """Return ``(appointment_id, cancelled, risk)`` for every appointment on or after ``cutoff``.

    A logistic regression is trained on the cancelled and completed appointments before ``cutoff``.
    Its features are weekday, time, age, insurance, and the cancellation rates of the patient,
    doctor and specialty before ``cutoff``. No later status leaks into the model. ``cancelled`` is
    the actual outcome, or null if it is not yet known.
    """
    appointments = _prepare_appointments(db, cutoff)
    doctors, patients = materialize_all(
        _build_doctor_features(db, appointments),
        _build_patient_features(db, appointments),
    )
    num_labelled, num_cancelled = doctors.agg(*_group_history_aggregates()).first()
    base_rate = (num_cancelled + 1) / (num_labelled + 2)
    if num_cancelled in (0, num_labelled):
        constant_risk = lit(base_rate).alias("risk")
        return appointments.where("scored").select(
            "appointment_id", "cancelled", constant_risk
        )

    features = _build_history_features(base_rate) | _build_indicator_features()
    specialties = doctors.groupBy("peer_group").agg(*_group_history_aggregates())
    features_df = (
        skew_safe_join(
            appointments,
            skew_safe_join(doctors, specialties, ["peer_group"]),
            ["doctor_id"],
        )
        .join(patients, "patient_id", "left")
        .withColumns(features)
    )
    model = _fit_pipeline(features_df.where("NOT scored"), list(features))
    # Round to six decimals to hide noise in the weights caused by floating-point summation order.
    risk = bround(vector_to_array(col("probability"))[1], 6).alias("risk")
    return model.transform(features_df.where("scored")).select(
        "appointment_id", "cancelled", risk
    )


def _prepare_appointments(db: Tables, cutoff: date) -> DataFrame:
    """Return the training appointments (non-null ``label``) and those to score (``scored``)."""
    cancelled = when(has_status(CANCELLED), True).when(has_status(COMPLETED), False)
    is_scored = to_date("starts_at") >= date_literal(cutoff)
    label = when(~is_scored, cancelled.cast("int"))
    labelled = db.appointments.withColumns(
        {"cancelled": cancelled, "scored": is_scored, "label": label}
    )
    return labelled.where("scored OR label IS NOT NULL")


def _build_doctor_features(db: Tables, appointments: DataFrame) -> DataFrame:
    return _aggregate_history(appointments, "doctor").join(
        assign_peer_groups(db.doctors), "doctor_id", "left"
    )


def _build_patient_features(db: Tables, appointments: DataFrame) -> DataFrame:
    coverage_end = coalesce("valid_until", date_literal(date.max))
    coverage = db.coverages.groupBy("patient_id").agg(
        F.max(coverage_end).alias("covered_until")
    )
    birth_years = db.patients.select("patient_id", year("birth_date").alias("born"))
    history = _aggregate_history(appointments, "patient")
    return history.join(birth_years, "patient_id", "left").join(
        coverage, "patient_id", "left"
    )


def _aggregate_history(appointments: DataFrame, entity: str) -> DataFrame:
    return appointments.groupBy(f"{entity}_id").agg(
        count("label").alias(f"{entity}_seen"),
        F.sum("label").alias(f"{entity}_cancelled"),
    )


def _group_history_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up per-doctor history counts to a group."""
    return [
        zeroifnull(F.sum("doctor_seen")).alias("specialty_seen"),
        zeroifnull(F.sum("doctor_cancelled")).alias("specialty_cancelled"),
    ]


def _build_history_features(base_rate: float) -> dict[str, Column]:
    """Return binned cancellation log-odds per entity, leaving out the row's own label."""
    own_cancelled = zeroifnull("label")
    own_count = isnotnull("label").cast("int")
    features = {}
    for entity, prior in PRIOR_APPOINTMENTS.items():
        cancelled = zeroifnull(col(f"{entity}_cancelled") - own_cancelled)
        completed = zeroifnull(col(f"{entity}_seen") - own_count) - cancelled
        odds = (cancelled + prior * base_rate) / (completed + prior * (1 - base_rate))
        features[f"{entity}_log_odds"] = rint(ln(odds) / HISTORY_BIN_WIDTH).cast("int")
    return features


def _build_indicator_features() -> dict[str, Column]:
    weekday = F.weekday("starts_at")
    hour = F.hour("starts_at")
    age = year("starts_at") - col("born")
    conditions = {
        **{f"on_weekday_{day}": weekday == day for day in WEEKDAYS},
        **{f"from_hour_{edge}": hour >= edge for edge in HOUR_BIN_EDGES},
        **{f"from_age_{edge}": age >= edge for edge in AGE_BIN_EDGES},
        "age_unknown": age.isNull(),
        "no_card": isnull("covered_until"),
        "cards_expired": col("covered_until") < to_date("starts_at"),
    }
    return {name: condition.eqNullSafe(True) for name, condition in conditions.items()}


def _fit_pipeline(training_df: DataFrame, feature_cols: list[str]) -> PipelineModel:
    weighted_examples = materialize(training_df.groupBy("label", *feature_cols).count())
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    regression = LogisticRegression(
        weightCol="count", regParam=1e-4, maxIter=25, tol=1e-4
    )
    return Pipeline(stages=[assembler, regression]).fit(weighted_examples)
