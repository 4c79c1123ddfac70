"""Tests that query plans use the optimizations needed to scale to large tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr, spark_partition_id

from carebill import (
    appointments_on,
    completed_by_insurer,
    monthly_billing,
    register_functions,
)
from carebill.commands.base import without_repeats
from carebill.commands.invoices import update_invoice_totals
from carebill.commands.pricing import price_requests
from carebill.operators.joins import (
    add_membership_flag,
    skew_safe_join,
    prefilter_by_keys,
)
from carebill.queries import all_queries
from carebill.reports.estimates import audit_sample_items
from carebill.runtime import materialize
from carebill.sources.files import read_table
from tests.practice import NOW
from tests.support import to_multiset


@pytest.fixture
def explain(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def get_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_plan


def test_report_filters_are_pushed_down_from_python_and_sql(spark, db, explain):
    register_functions(db)
    by_day_dfs = [
        appointments_on(db, NOW),
        spark.sql("FROM appointments_on('2026-03-25')"),
    ]
    by_insurer_dfs = [
        completed_by_insurer(db, 2),
        spark.sql("FROM completed_by_insurer(2)"),
    ]
    for df in by_day_dfs:
        assert "GreaterThanOrEqual(starts_at,2026-03-25T00:00)" in explain(df)
        assert "note" not in explain(df)
    for df in by_insurer_dfs:
        assert "EqualTo(insurer_id,2)" in explain(df)
        assert "EqualTo(status,COMPLETED)" in explain(df)


def test_monthly_billing_prunes_unused_columns(db, explain):
    assert not re.search(
        r"ReadSchema.*(total|item_id|tax_id):", explain(monthly_billing(db))
    )


def test_pricing_shuffles_only_for_deduplication(spark, db, awkward_folder, explain):
    requests_df = without_repeats(read_table(spark, awkward_folder, "billing_requests"))
    plan = explain(price_requests(requests_df, db.price_list))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan


def test_audit_sample_applies_group_limit_before_shuffle(db, explain):
    assert re.search(r"WindowGroupLimit .* Partial", explain(audit_sample_items(db)))


def test_skew_safe_join_to_aggregate_splits_hot_key_unlike_plain_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "xxhash64(id) v"
    )
    counts_df = spark.range(1000).groupBy(expr("id % 500").alias("k")).count()

    def get_max_partition_rows(joined_df):
        return max(
            to_multiset(
                joined_df.withColumn("task", spark_partition_id()), "task"
            ).values()
        )

    assert get_max_partition_rows(skewed_df.join(counts_df, "k", "left")) > 30_000
    assert get_max_partition_rows(skew_safe_join(skewed_df, counts_df, ["k"])) < 6_000


def test_prefilter_pushes_down_key_range_and_broadcasts_only_small_batches(
    spark, configure, explain
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    table_df, small_batch_df, large_batch_df = (
        materialize(spark.range(0, n, 1, 1)) for n in (100_000, 5, 50_000)
    )
    assert prefilter_by_keys(table_df, small_batch_df, ["id"]).count() == 5
    assert "Broadcast" in explain(prefilter_by_keys(table_df, small_batch_df, ["id"]))
    plan = explain(prefilter_by_keys(table_df, large_batch_df, ["id"]))
    assert "LessThanOrEqual(id,49999)" in plan and "Broadcast" not in plan
    assert prefilter_by_keys(large_batch_df, table_df, ["id"]) is large_batch_df


def test_invoice_totals_aggregate_only_affected_invoices_regardless_of_batch_size(
    db, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    change = update_invoice_totals(db, materialize(db.invoice_items))
    plan = change.apply(db.invoices)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"(?s)Aggregate .*sum\(.*Join LeftSemi", plan)


@pytest.mark.parametrize(
    ("name", "most_scans"),
    [
        ("initial_load", {"appointments": 1, "patients": 1, "invoice_items": 1}),
        ("constraint_audit", {"appointments": 5, "coverages": 1, "invoice_items": 3}),
        ("daily_close", {"appointments": 3}),
    ],
)
def test_large_table_scan_counts_are_bounded(
    spark, sample_data, configure, monkeypatch, name, most_scans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    all_queries()[name](spark, str(sample_data / "sf0.001"))
    scan_counts = Counter(re.findall(r"sf0\.001/(\w+)\.parquet", "".join(plans)))
    assert all(
        0 < scan_counts[table] <= limit for table, limit in most_scans.items()
    ), scan_counts


def test_large_id_sets_are_shuffled_only_as_bitmasks(
    db, explain, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("carebill.operators.joins.MASKED_IDS_BYTES", 0)
    billed_ids_df = db.invoice_items.select("appointment_id").distinct()
    plan = explain(add_membership_flag(db.appointments, billed_ids_df, "billed"))
    assert (
        "hashpartitioning(_block" in plan
        and "hashpartitioning(appointment_id" not in plan
    )
