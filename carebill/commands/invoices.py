"""Assign new items to invoices and keep invoice totals in sync with their items."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    last_day,
    trunc,
    zeroifnull,
)

from carebill.functions.calendar import date_literal
from carebill.functions.money import zero_if_null, total
from carebill.functions.status import has_status
from carebill.operators.joins import skew_safe_join, prefilter_by_keys
from carebill.operators.mutations import Change, append, update_rows
from carebill.operators.ordering import assign_ids
from carebill.quality.screening import with_defaults
from carebill.schema import PENDING, TABLES
from carebill.tables import Tables


def get_or_create_invoices(
    db: Tables, charges: DataFrame, order_column: str, today: date
) -> DataFrame:
    """Return ``(insurer_id, invoice_id, opened)`` for each ``insurer_id`` in ``charges``.

    Uses the insurer's latest pending invoice for the current month. Insurers without one get new
    invoice ids, ordered by the ``order_column`` of their first charge.
    """
    current_date = date_literal(today)
    in_current_month = col("issued_on").between(
        trunc(current_date, "month"), last_day(current_date)
    )
    pending = db.invoices.where(has_status(PENDING) & in_current_month).select(
        "insurer_id", "invoice_id"
    )
    insurers = (
        charges.select("insurer_id", order_column)
        .unionByName(pending, allowMissingColumns=True)
        .groupBy("insurer_id")
        .agg(
            F.min(order_column).alias("first_charge"),
            F.max("invoice_id").alias("pending_id"),
        )
        .where("first_charge IS NOT NULL")
    )
    needs_invoice = isnull("pending_id")
    with_ids = assign_ids(
        insurers, "new_id", db.last_id("invoices"), ["first_charge"], needs_invoice
    )
    return with_ids.select(
        "insurer_id",
        coalesce("pending_id", "new_id").alias("invoice_id"),
        needs_invoice.alias("opened"),
    )


def build_invoice_changes(
    db: Tables, items: DataFrame, today: date
) -> dict[str, Change]:
    """Build the changes that append ``items``, create new invoices and update invoice totals.

    ``items`` must include the columns returned by ``get_or_create_invoices``.
    """
    new_invoice_keys = (
        items.where("opened").select("invoice_id", "insurer_id").distinct()
    )
    totals_change = update_invoice_totals(db, items)
    new_invoices = totals_change.apply(
        with_defaults(TABLES["invoices"], new_invoice_keys, today)
    )
    return {
        "invoices": replace(totals_change, added=new_invoices),
        "invoice_items": append(items),
    }


def update_invoice_totals(db: Tables, new_items: DataFrame) -> Change:
    """Recompute the total of each invoice in ``new_items`` from its existing and new items.

    ``db`` is the state before the items are added. Other invoices keep their stored total.
    """
    key = ["invoice_id"]
    affected_ids = new_items.select(*key).distinct()
    candidate_items = prefilter_by_keys(
        db.invoice_items.select(*key, "amount"), affected_ids, key
    )
    items = skew_safe_join(candidate_items, affected_ids, key, "left_semi").union(
        new_items.select(*key, "amount")
    )
    totals = items.groupBy(*key).agg(total("amount").alias("total"))
    return replace(update_rows(totals, key), touched=new_items.select(*key))


def with_item_totals(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Add each invoice's ``item_count`` and ``item_total``, defaulting to 0 and 0.00."""
    item_totals = items.groupBy("invoice_id").agg(
        count("*").alias("item_count"), F.sum("amount").alias("item_total")
    )
    return invoices.join(item_totals, "invoice_id", "left").withColumns(
        {
            "item_count": zeroifnull("item_count"),
            "item_total": zero_if_null("item_total"),
        }
    )


def recompute_invoice_totals(db: Tables) -> DataFrame:
    """Return the invoices table with every total recomputed from its items."""
    with_totals = with_item_totals(db.invoices, db.invoice_items)
    return with_totals.withColumn("total", col("item_total")).select(
        *db.invoices.columns
    )
