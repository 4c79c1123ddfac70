"""Parse billing request payloads into priced lines and a total amount.

Requests must already be deduplicated; that deduplication is the only shuffle needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from carebill.commands.base import REQUEST_ID
from carebill.functions.money import WIDE_TOTAL_TYPE, zero_if_null, exceeds_max_amount
from carebill.functions.payload import MAX_PROCEDURES, payload_checks, payload_lines
from carebill.functions.reasons import first_failure_reason
from carebill.schema import AMOUNT

LINE_CHECKS = {
    "INVALID_INTEGER": "bad_integer",
    "MISSING_PROCEDURE_ID": "procedure_id IS NULL",
    "INVALID_QUANTITY": "quantity < 1",
    "UNKNOWN_PROCEDURE": "unit_price IS NULL",
}


def parse_payload(requests: DataFrame) -> DataFrame:
    """Explode payloads into ``(request_id, element_no, procedure_id, quantity, bad_integer)``.

    A missing or null quantity defaults to 1. A field that is present but isn't an integer becomes
    null and sets ``bad_integer``. Payloads that aren't JSON arrays produce no rows.
    """
    elements = posexplode(payload_lines("payload")).alias("position", "line")
    lines = requests.select(REQUEST_ID, elements)
    return lines.selectExpr(REQUEST_ID, "position + 1 AS element_no", "line.*")


def price_lines(lines: DataFrame, price_list: DataFrame) -> DataFrame:
    """Add ``unit_price``, ``line_amount``, the request's ``running_total`` and ``overflow``.

    All lines of a request come from one payload, which bounds the window partition size.
    """
    running_window = (
        Window.partitionBy(REQUEST_ID)
        .orderBy("element_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = zero_if_null(
        F.sum("line_amount").over(running_window), WIDE_TOTAL_TYPE
    )
    return (
        _with_prices(lines, price_list)
        .select(
            *lines.columns,
            "unit_price",
            "line_amount",
            running_total.alias("running_total"),
        )
        .withColumn("overflow", exceeds_max_amount("running_total"))
    )


def price_requests(requests: DataFrame, price_list: DataFrame) -> DataFrame:
    """Replace each request's ``payload`` with its parsed lines, amount and validation errors.

    ``payload_error`` applies to the array as a whole, and ``failed_line`` has the ``reason`` and
    ``element_no`` of its first failing element. ``amount`` sums every element, including duplicate
    procedures, and ``lines`` holds the parsed elements.

    At most ``MAX_PROCEDURES`` elements can be billed, so they are priced by array index within the
    request row, which avoids an explode followed by an aggregation.
    """
    parsed = requests.withColumn("lines", payload_lines("payload")).drop("payload")
    priced = parsed.withColumns({"amount": lit(0), "failed_line": lit(None)})
    amount = col("amount") + zeroifnull("line_amount")
    reason = first_failure_reason(
        {**LINE_CHECKS, "AMOUNT_OVERFLOW": exceeds_max_amount(amount)}
    )
    is_invalid = isnotnull("line") & reason.isNotNull()
    for position in range(MAX_PROCEDURES):
        failure = struct(reason.alias("reason"), lit(position + 1).alias("element_no"))
        first_failure = coalesce("failed_line", when(is_invalid, failure))
        with_line = priced.withColumn("line", get("lines", position)).select(
            "*", "line.*"
        )
        priced = (
            _with_prices(with_line, price_list)
            .withColumns({"amount": amount, "failed_line": first_failure})
            .drop(
                "line",
                "procedure_id",
                "quantity",
                "bad_integer",
                "unit_price",
                "line_amount",
            )
        )
    return priced.withColumns(
        {
            "amount": col("amount").try_cast(AMOUNT),
            "payload_error": first_failure_reason(payload_checks("lines")),
        }
    )


def _with_prices(lines: DataFrame, price_list: DataFrame) -> DataFrame:
    """Add ``unit_price`` and ``line_amount``, which is null unless the line is billable."""
    prices = price_list.selectExpr("procedure_id", "price AS unit_price")
    amount = expr("IF(quantity > 0, unit_price * quantity, NULL)").cast(WIDE_TOTAL_TYPE)
    return lines.join(prices, "procedure_id", "left").withColumn("line_amount", amount)
