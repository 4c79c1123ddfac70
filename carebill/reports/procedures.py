"""Reports on procedure volume, list value and co-occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, desc, row_number

from carebill.functions.money import WIDE_TOTAL_TYPE, from_cents, to_cents, total
from carebill.operators.cooccurrence import frequent_pairs
from carebill.operators.joins import skew_safe_join
from carebill.reports.billing import items_by_insurer
from carebill.tables import Tables


def priced_lines(db: Tables) -> DataFrame:
    """Return ``(appointment_id, procedure_id, units, price)`` per distinct line with a list price.

    A null quantity counts as one unit. An appointment has at most one such line per price list
    entry, regardless of how many rows it has in the table.
    """
    prices = db.price_list.where("price IS NOT NULL").select("procedure_id", "price")
    return (
        db.appointment_procedures.distinct()
        .join(prices, "procedure_id")
        .selectExpr(
            "appointment_id", "procedure_id", "coalesce(quantity, 1) AS units", "price"
        )
    )


def list_price_totals(db: Tables) -> DataFrame:
    """Return ``(appointment_id, list_value)``, each appointment's total at current list prices."""
    list_value = total(col("price") * col("units"), WIDE_TOTAL_TYPE)
    return (
        priced_lines(db).groupBy("appointment_id").agg(list_value.alias("list_value"))
    )


def invoice_item_details(db: Tables) -> DataFrame:
    """Return ``(item_id, invoice_id, procedure_id, units, amount)`` per item and procedure.

    An item stores one amount for the whole visit, which is allocated pro rata by the lines' list
    values. The cumulative allocation is truncated to whole cents, so the parts sum to the amount
    exactly. An item with no positive-value line is returned unsplit, with a null procedure.
    """
    running_window = Window.partitionBy("appointment_id").orderBy("procedure_id")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lines = (
        priced_lines(db)
        .where("units > 0 AND price > 0")
        .withColumn("worth", to_cents("price").cast("decimal(10, 0)") * col("units"))
        .withColumns(
            {
                "so_far": F.sum("worth").over(running_window),
                "in_all": F.sum("worth").over(total_window),
            }
        )
    )

    def prorate_cents(weight: Column) -> Column:
        return call_function("div", to_cents("amount") * weight, "in_all")

    running_total = col("so_far")
    allocated_amount = from_cents(
        prorate_cents(running_total) - prorate_cents(running_total - col("worth"))
    )
    return (
        skew_safe_join(db.invoice_items, lines, ["appointment_id"])
        .withColumn("amount", coalesce(allocated_amount, "amount"))
        .select("item_id", "invoice_id", "procedure_id", "units", "amount")
    )


def top_procedures_by_insurer(db: Tables, top_n: int = 10) -> DataFrame:
    """Return the top procedures by list value among the appointments billed to each insurer."""
    billed = items_by_insurer(db).select("appointment_id", "insurer_id").distinct()
    rank_window = Window.partitionBy("insurer_id").orderBy(
        desc("list_value"), "procedure_id"
    )
    return (
        priced_lines(db)
        .where("units > 0")
        .join(billed, "appointment_id")
        .groupBy("insurer_id", "procedure_id")
        .agg(F.sum("units").alias("units"))
        .join(db.price_list, "procedure_id")
        .withColumn("list_value", (col("units") * col("price")).cast(WIDE_TOTAL_TYPE))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select(
            "insurer_id", "place", "procedure_id", "description", "units", "list_value"
        )
    )


def procedure_pairs(db: Tables, min_count: int = 3) -> DataFrame:
    """Return procedure pairs that co-occur in at least ``min_count`` appointments.

    These are candidates for package pricing. ``confidence`` is the fraction of appointments with
    ``procedure_a`` that also have ``procedure_b``, and ``lift`` divides that by the fraction of
    all appointments that have ``procedure_b``.
    """
    lines = db.appointment_procedures.selectExpr(
        "appointment_id AS basket", "procedure_id AS item"
    )
    return frequent_pairs(lines, min_count).selectExpr(
        "a AS procedure_a",
        "b AS procedure_b",
        "together",
        "together / with_a AS confidence",
        "together / with_a / with_b * baskets AS lift",
    )
