"""Feed health metrics: duplicate deliveries and late-arriving data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, to_date

from carebill.operators.joins import union_all
from carebill.operators.ordering import running_maxima
from carebill.schema import FEEDS


def feed_health(feeds: Mapping[str, DataFrame], late_seconds: int = 3600) -> DataFrame:
    """Count rows, duplicate deliveries and late rows per ``feed`` and event-time ``day``.

    A row's delay is how far its event time lags the maximum event time that arrived before it, in
    whole seconds. This is the watermark delay a stream would need in order to include the row.
    Rows with no event time are counted under a null day.
    """
    deliveries = union_all(
        df.select(lit(name), *FEEDS[name].columns[:2]).toDF(
            "feed", "arrival", "sent_at"
        )
        for name, df in feeds.items()
    )
    deduplicated = deliveries.groupBy(*deliveries.columns).agg(
        (count("*") - 1).alias("repeats")
    )
    delay = (col("latest") - col("sent_at")).cast("bigint")
    return (
        running_maxima(deduplicated, ["feed"], ["arrival"], {"latest": col("sent_at")})
        .groupBy("feed", to_date("sent_at").alias("day"))
        .agg(
            count("*").alias("row_count"),
            F.sum("repeats").alias("repeat_count"),
            count_if(delay > late_seconds).alias("late_count"),
            F.max(delay).alias("longest_delay_seconds"),
        )
    )
