"""Sketch-based estimates and samples whose size is independent of the input size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    row_number,
    xxhash64,
)

from carebill.functions.calendar import month_of
from carebill.functions.money import from_cents, to_cents
from carebill.reports.billing import MONTH_KEY, items_by_insurer
from carebill.tables import Tables

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_patients_billed(db: Tables, log2_buckets: int = 13) -> DataFrame:
    """Estimate distinct patients per insurer and month, and across all months (null month).

    The overall estimate merges the monthly HyperLogLog sketches, so the items are scanned only
    once. The default sketch size gives a standard error of about 1%.
    """
    appointments = db.appointments.where("patient_id IS NOT NULL")
    return (
        items_by_insurer(db)
        .where("issued_on IS NOT NULL")
        .join(appointments, "appointment_id")
        .groupBy("insurer_id", month_of("issued_on").alias("billing_month"))
        .agg(hll_sketch_agg("patient_id", log2_buckets).alias("sketch"))
        .withColumn("billing_month", explode(array("billing_month", lit(None))))
        .groupBy(*MONTH_KEY)
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("patient_estimate"))
    )


def approx_amount_quantiles(db: Tables, accuracy: int = 2000) -> DataFrame:
    """Return each insurer's item count and approximate median, 90th and 99th percentile amount.

    Each quantile is an actual amount, with a relative rank error of at most about ``1 / accuracy``.
    """
    cents = percentile_approx(to_cents("amount"), list(QUANTILES.values()), accuracy)
    amounts = (
        from_cents(col("cents")[i]).alias(name) for i, name in enumerate(QUANTILES)
    )
    return (
        items_by_insurer(db)
        .where("amount IS NOT NULL")
        .groupBy("insurer_id")
        .agg(count("*").alias("item_count"), cents.alias("cents"))
        .select("insurer_id", "item_count", *amounts)
    )


def approx_frequent_patients(db: Tables, support: float = 0.002) -> DataFrame:
    """Return patients whose fraction of all appointments is about ``support`` or more.

    A fixed-size frequent-items summary yields at most ``2 / support`` candidates, with no false
    negatives above ``support``. A second scan counts only those, avoiding a per-patient shuffle.
    """
    appointments = db.appointments.where("patient_id IS NOT NULL")
    summary = appointments.freqItems(["patient_id"], support / 2)
    candidates = summary.select(explode("patient_id_freqItems").alias("candidate"))
    counts = (
        appointments.join(
            broadcast(candidates), col("patient_id") == col("candidate"), "left"
        )
        .groupBy("candidate")
        .count()
    )
    # Lower the threshold slightly so floating-point error can't drop a patient exactly at it.
    threshold = counts.agg(F.sum("count")).scalar() * (0.99 * support)
    return (
        counts.where(col("count") >= threshold)
        .dropna()
        .toDF("patient_id", "appointment_estimate")
    )


def audit_sample_items(db: Tables, sample_size: int = 25, seed: int = 0) -> DataFrame:
    """Return a uniform sample of ``sample_size`` items per insurer for manual review.

    Items with the lowest hash of ID and ``seed`` are selected, so the sample is reproducible
    regardless of input order. Each task shuffles only its lowest ``sample_size`` per insurer.
    """
    invoice_counts = (
        db.invoice_items.groupBy("invoice_id").count().join(db.invoices, "invoice_id")
    )
    populations = invoice_counts.groupBy("insurer_id").agg(
        F.sum("count").alias("population")
    )
    item_hash = xxhash64(lit(seed).cast("bigint"), "item_id")
    sample_window = Window.partitionBy("insurer_id").orderBy(item_hash, "item_id")
    return (
        items_by_insurer(db)
        .withColumn("draw", row_number().over(sample_window))
        .where(col("draw") <= sample_size)
        .join(populations, "insurer_id")
        .select("item_id", "insurer_id", "amount", "population")
    )
