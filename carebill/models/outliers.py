"""Outlier detection for doctors whose procedure mix or charges deviate from their specialty's."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    desc,
    greatest,
    hypot,
    lit,
    ln,
    nullifzero,
    sqrt,
    when,
    zeroifnull,
)

from carebill.models.peers import assign_peer_groups
from carebill.operators.joins import skew_safe_join
from carebill.operators.ordering import assign_ids
from carebill.reports.procedures import list_price_totals, priced_lines
from carebill.runtime import materialize, materialize_all
from carebill.tables import Tables

METRICS = ("mix", "charge", "markup")

# Expected variation between peers, as a fraction of the per-visit standard deviation. Without it,
# high-volume doctors would be flagged for statistically significant but negligible differences.
BASELINE_DIFFERENCE = 0.1

# Floor on the per-visit standard deviation, on the log scale used by all three metrics.
MIN_SPREAD = 0.05


def rank_billing_outliers(db: Tables) -> DataFrame:
    """Rank all doctors with procedure lines or invoice items for audit, most anomalous first.

    * ``mix_z``: how rare the doctor's procedures are among peers in the same specialty;
    * ``charge_z``: the amount charged per item, compared with those peers;
    * ``markup_z``: the amount relative to the procedures' list value, compared with all doctors.

    Each z-score is a difference of means in standard errors, so a few unusual visits carry little
    weight, and is null if the doctor has no peers. ``score`` combines them, ``main_signal`` names
    the largest, and ``place`` is the 1-based rank. A negative ``mix_z`` (mostly common procedures)
    does not increase the score.
    """
    procedure_counts, charge_moments = materialize_all(
        _count_procedures_by_doctor(db), _compute_moments(db, _compute_log_charges(db))
    )
    moments = materialize(
        _compute_moments(db, _compute_surprisal(procedure_counts))
    ).unionByName(charge_moments)

    def pivot_metric(metric: str, value: Column) -> Column:
        return F.max(when(col("measure") == metric, value))

    doctor_stats = (
        _with_peer_z_score(moments)
        .groupBy("doctor_id")
        .agg(
            zeroifnull(pivot_metric("mix", col("n"))).alias("line_count"),
            zeroifnull(pivot_metric("charge", col("n"))).alias("item_count"),
            *(
                pivot_metric(metric, bround("z", 4)).alias(f"{metric}_z")
                for metric in METRICS
            ),
        )
    )
    doctors = db.doctors.selectExpr("doctor_id", "name AS doctor", "specialty")
    scored = _with_score(doctors.join(doctor_stats, "doctor_id"))
    ranked = assign_ids(scored, "place", 0, [desc("score"), "doctor_id"])
    return ranked.select("place", *scored.columns)


def _count_procedures_by_doctor(db: Tables) -> DataFrame:
    """Count lines per doctor and procedure. Rows per doctor are bounded by the price list size."""
    return (
        priced_lines(db)
        .join(db.appointments, "appointment_id")
        .groupBy("doctor_id", "procedure_id")
        .agg(count("*").alias("uses"))
        .withColumn("lines", F.sum("uses").over(Window.partitionBy("doctor_id")))
        .join(assign_peer_groups(db.doctors), "doctor_id")
    )


def _compute_surprisal(procedure_counts: DataFrame) -> DataFrame:
    """Compute each line's surprisal: the negative log of its procedure's share among peers."""
    peer_counts = (
        procedure_counts.groupBy("peer_group", "procedure_id")
        .agg(F.sum("uses").alias("group_uses"))
        .withColumn(
            "group_lines", F.sum("group_uses").over(Window.partitionBy("peer_group"))
        )
    )
    share = (_leave_one_out_sum("uses") + 0.5) / (_leave_one_out_sum("lines") + 1)
    return skew_safe_join(
        procedure_counts, peer_counts, ["peer_group", "procedure_id"]
    ).withColumns({"measure": lit("mix"), "value": -ln(share), "weight": col("uses")})


def _compute_log_charges(db: Tables) -> DataFrame:
    """Compute the log of each item's amount and of its ratio to the list value."""
    appointments = db.appointments.join(list_price_totals(db), "appointment_id", "left")
    return (
        skew_safe_join(
            db.invoice_items.where("amount > 0"),
            appointments,
            ["appointment_id"],
            "inner",
        )
        .withColumns(
            {"charge": ln("amount"), "markup": ln("amount") - ln("list_value")}
        )
        .unpivot("doctor_id", ["charge", "markup"], "measure", "value")
        .where("value IS NOT NULL")
        .withColumn("weight", lit(1))
    )


def _compute_moments(db: Tables, observations: DataFrame) -> DataFrame:
    """Compute count, sum and sum of squares per doctor and metric, which roll up to any group."""
    weight, value = col("weight"), col("value")
    moments = observations.groupBy("doctor_id", "measure").agg(
        F.sum(weight).alias("n"),
        F.sum(weight * value).alias("total"),
        F.sum(weight * value * value).alias("squares"),
    )
    return moments.join(assign_peer_groups(db.doctors), "doctor_id")


def _with_peer_z_score(moments: DataFrame) -> DataFrame:
    """Add ``z``: the z-score of the doctor's mean against the leave-one-out peer group mean."""
    global_group = when(col("measure") == "markup", "")
    moments = moments.withColumn("peer_group", coalesce(global_group, "peer_group"))
    group_moments = moments.groupBy("peer_group", "measure").agg(
        *(F.sum(name).alias(f"group_{name}") for name in ("n", "total", "squares"))
    )
    n = col("n")
    peer_n = nullifzero(_leave_one_out_sum("n"))
    peer_mean = _leave_one_out_sum("total") / peer_n
    variance = greatest(
        _leave_one_out_sum("squares") / peer_n - peer_mean * peer_mean,
        lit(MIN_SPREAD**2),
    )
    std_error = sqrt(variance * (1 / n + 1 / peer_n + BASELINE_DIFFERENCE**2))
    joined = skew_safe_join(moments, group_moments, ["peer_group", "measure"])
    return joined.withColumn("z", (col("total") / n - peer_mean) / std_error)


def _leave_one_out_sum(col_name: str) -> Column:
    """Return the peer group's sum, excluding the doctor's own contribution."""
    return col(f"group_{col_name}") - col(col_name)


def _with_score(doctor_stats: DataFrame) -> DataFrame:
    deviations = {
        "mix": col("mix_z"),
        "charge": F.abs("charge_z"),
        "markup": F.abs("markup_z"),
    }
    magnitudes = {metric: greatest(z, lit(0)) for metric, z in deviations.items()}
    largest = nullifzero(greatest(*magnitudes.values()))
    score = bround(reduce(hypot, magnitudes.values()), 4)
    signal = coalesce(
        *(
            when(magnitude == largest, metric)
            for metric, magnitude in magnitudes.items()
        )
    )
    return doctor_stats.withColumns({"score": score, "main_signal": signal})
