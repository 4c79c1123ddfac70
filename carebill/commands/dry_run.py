"""Preview the outcomes of pending requests without applying them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from carebill.commands.base import without_repeats
from carebill.commands.billing import validate_billing_requests
from carebill.commands.booking import validate_bookings
from carebill.commands.items import validate_items
from carebill.operators.joins import union_all
from carebill.runtime import map_concurrently
from carebill.tables import Tables


def rejection_summary(
    db: Tables,
    bookings: DataFrame,
    billings: DataFrame,
    items: DataFrame,
    now: datetime,
) -> DataFrame:
    """Return ``(job, outcome, request_count, share)`` for the pending requests.

    Each queue is validated independently against ``db``.
    """
    bookings, billings, items = map(
        without_repeats, (bookings.drop("note"), billings, items)
    )
    validators = {
        "book_appointments": lambda: validate_bookings(db, bookings, now),
        "complete_and_bill": lambda: validate_billing_requests(db, billings),
        "admit_invoice_items": lambda: validate_items(db, items),
    }
    results_by_job = map_concurrently(
        bookings.sparkSession, lambda job: validators[job](), validators
    )
    job_total = F.sum("request_count").over(Window.partitionBy("job"))
    return (
        union_all(
            df.select(lit(job).alias("job"), "reason")
            for job, df in results_by_job.items()
        )
        .groupBy("job", coalesce("reason", lit("ACCEPTED")).alias("outcome"))
        .agg(count("*").alias("request_count"))
        .withColumn("share", col("request_count") / job_total)
    )
