"""Tests of scan and shuffle volumes, based on Spark task metrics. All test data is synthetic."""

import uuid

import pytest

from carebill import ItemAdmission, Store, apply_requests, load_rows
from carebill.operators.joins import prefilter_by_keys
from carebill.operators.mutations import delete_rows, chain_changes, update_rows
from carebill.plans.upkeep import align_counters
from carebill.quality.constraints import check_slot_conflicts
from carebill.queries import all_queries
from carebill.runtime import materialize
from tests.practice import ROWS, statement
from tests.support import make_df, listed, write_dataset


@pytest.fixture
def tasks_of(spark):
    """Return a function that runs a Spark action and collects the metrics of each task."""
    sc = spark.sparkContext

    def collect_task_metrics(action):
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        action()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        status_store = sc._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_tasks = [
            status_store.taskList(n, 0, 1000)
            for n in {n for job in jobs for n in job.stageIds}
        ]
        return [
            tasks.apply(n).taskMetrics().get()
            for tasks in stage_tasks
            for n in range(tasks.size())
        ]

    return collect_task_metrics


def write_large_dataset(folder, row_overrides, **table_dfs):
    """Write the base test dataset, replacing some tables with the given rows or DataFrames."""
    write_dataset(folder, ROWS | row_overrides, without=table_dfs)
    for name, df in table_dfs.items():
        df.write.option("parquet.page.row.count.limit", 1000).parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def appointments(ids_df, person_id_expr, status):
    return ids_df.selectExpr(
        "id AS appointment_id",
        f"{person_id_expr} AS patient_id",
        f"{person_id_expr} AS doctor_id",
        "TIMESTAMP_NTZ'2026-03-25 09:00' AS starts_at",
        f"'{status}' AS status",
        "'' AS note",
    )


def test_rows_read_for_batch_of_recent_ids_do_not_scale_with_store_size(
    spark, tmp_path, configure, tasks_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "5k"})

    def count_rows_read(num_rows):
        ids_df = spark.range(1, num_rows + 1, numPartitions=2)
        folder = write_large_dataset(
            tmp_path / f"{num_rows}",
            {},
            appointments=appointments(ids_df, "1L", "COMPLETED"),
            invoices=ids_df.selectExpr("id AS invoice_id", "1L AS insurer_id"),
            invoice_items=ids_df.where(f"id < {num_rows - 50}").selectExpr(
                "id AS item_id",
                "id + 50 AS invoice_id",
                "id AS appointment_id",
                "CAST(2 AS DECIMAL(10, 2)) AS amount",
            ),
        )
        store = Store(spark, f"{folder}-store").attach(folder)
        align_counters(store)
        schema = "request_id long, invoice_id long, appointment_id long, amount decimal(10, 2)"
        batch_df = make_df(
            spark, schema, [(n, num_rows - n, num_rows - n, 5) for n in range(1, 21)]
        )
        task_metrics = tasks_of(
            lambda: apply_requests(store, ItemAdmission(), batch_df)
        )
        assert store.read("invoices").where("total = 7").count() == 20
        return sum(metrics.inputMetrics().recordsRead() for metrics in task_metrics)

    assert count_rows_read(200_000) <= 1.2 * count_rows_read(20_000) < 20_000


@pytest.mark.parametrize(
    "name", ["complete_and_bill", "upsert_procedure_lines", "agenda"]
)
def test_hot_key_is_split_across_tasks(spark, tmp_path, configure, tasks_of, name):
    """One hot key covers a third of the procedure lines, billing requests and appointments."""
    num_rows = 30_000
    ids_df = spark.range(1, num_rows + 1, numPartitions=8)
    skewed_key = "IF(id % 3 = 0, 1L, id)"
    insert_statement = statement(
        1, "INSERT", "appointment_procedures", appointment_id=1, procedure_id=2
    )
    folder = write_large_dataset(
        tmp_path,
        {"staff_actions": [insert_statement], "invoice_items": []},
        patients=ids_df.selectExpr("id AS patient_id", "md5(STRING(id)) AS name"),
        appointments=appointments(ids_df, skewed_key, "SCHEDULED"),
        doctors=ids_df.selectExpr("id AS doctor_id", "md5(STRING(id)) AS name"),
        appointment_procedures=ids_df.selectExpr(
            f"{skewed_key} AS appointment_id", "1L AS procedure_id"
        ),
        billing_requests=ids_df.selectExpr(
            "id AS request_id",
            f"{skewed_key} AS appointment_id",
            """'[{"procedure_id":2}]' AS payload""",
        ),
    )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.files.minPartitionNum": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    task_metrics = tasks_of(lambda: materialize(all_queries()[name](spark, folder)))
    assert (
        0
        < max(metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics)
        < num_rows / 3
    )


def test_prefilter_deduplicates_highly_compressible_keys(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "200k"})
    table_df = materialize(spark.range(200_000))
    duplicate_keys_df = materialize(
        spark.range(0, 3_000_000, 1, 2).selectExpr("id DIV 62500 AS id")
    )
    filtered_df = prefilter_by_keys(table_df, duplicate_keys_df, ["id"])
    assert sorted(listed(filtered_df)) == list(zip(range(48)))
    assert not set(duplicate_keys_df.inputFiles()) & set(filtered_df.inputFiles())


def count_shuffled_rows(task_metrics):
    return sum(
        metrics.shuffleWriteMetrics().recordsWritten() for metrics in task_metrics
    )


def test_bulk_update_and_delete_shuffle_only_affected_rows(
    spark, configure, monkeypatch, tasks_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    monkeypatch.setattr("carebill.operators.joins.MASKED_IDS_BYTES", 0)
    target_df = materialize(spark.range(100_000).selectExpr("id", "'old' AS state"))
    updates_df = materialize(
        spark.range(0, 100_000, 20).selectExpr("id", "'new' AS state")
    )
    deletes_df = materialize(spark.range(1, 100_000, 10))
    change = chain_changes(
        target_df, update_rows(updates_df, ["id"]), delete_rows(deletes_df)
    )
    assert (
        0
        < count_shuffled_rows(tasks_of(lambda: materialize(change.apply(target_df))))
        < 20_000
    )
    assert dict(listed(change.apply(target_df).groupBy("state").count())) == {
        "old": 85000,
        "new": 5000,
    }


def test_slot_conflict_check_aggregates_large_table_in_separate_job(
    spark, db, configure, tasks_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    appointments_df = appointments(spark.range(100_000), "greatest(id, 1)", "SCHEDULED")
    conflicts_df = check_slot_conflicts(
        db.replace(appointments=materialize(appointments_df))
    )
    assert count_shuffled_rows(tasks_of(lambda: materialize(conflicts_df))) < 1000
    assert sorted(listed(conflicts_df, "row_key")) == [("0",), ("1",)]


def test_incremental_load_does_not_shuffle_existing_rows(
    spark, tmp_path, configure, monkeypatch, tasks_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "5k"})
    monkeypatch.setattr("carebill.operators.joins.MASKED_IDS_BYTES", 0)
    source_df = materialize(appointments(spark.range(100_000), "1L", "COMPLETED"))
    existing_df = source_df.where("appointment_id % 10000 > 0")
    folder = write_large_dataset(tmp_path / "input", {}, appointments=existing_df)
    store = Store(spark, str(tmp_path / "store")).attach(folder)
    assert (
        0
        < count_shuffled_rows(
            tasks_of(lambda: load_rows(store, {"appointments": source_df}))
        )
        < 10_000
    )
    loaded_ids = listed(store.read("appointments_loaded"), "appointment_id")
    assert sorted(loaded_ids) == list(zip(range(0, 100_000, 10_000)))
