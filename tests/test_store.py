import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from carebill import (
    Billing,
    Booking,
    Deletion,
    Store,
    apply_requests,
    from_rows,
    load_rows,
    read_table,
    read_tables,
    write_tables,
)
from carebill.operators.mutations import increment_sums, append, update_rows
from carebill.plans import upkeep
from carebill.runtime import checkpoint_root, materialize, scratch_scope
from carebill.schema import TABLES
from carebill.sources import store as store_module
from carebill.sources.files import SchemaError
from carebill.sources.store import ConcurrentWriteError, Transaction, open_tables
from tests.one_at_a_time import ReferenceModel
from tests.practice import NOW, ROWS
from tests.support import (
    assert_tables_match_model,
    to_multiset,
    make_df,
    listed,
    write_dataset,
)


def local(path):
    return Path(unquote(path.removeprefix("file:")))


def test_tables_round_trip_losslessly(spark, awkward_db, awkward_rows, tmp_path):
    write_tables(awkward_db, str(tmp_path))
    reloaded = read_tables(spark, str(tmp_path), verify=True)
    for name in TABLES:
        assert to_multiset(reloaded[name]) == to_multiset(awkward_rows[name]), name
    with pytest.raises(AnalysisException, match="already exists"):
        write_tables(reloaded, str(tmp_path))


def test_schema_validation_rejects_missing_and_mistyped_columns(spark, tmp_path):
    input_dir = write_dataset(tmp_path, ROWS)
    pq.write_table(
        pa.table({"procedure_id": [1], "price": [1.5]}), tmp_path / "price_list.parquet"
    )
    with pytest.raises(
        SchemaError, match="description .* missing; price_list.price .* double"
    ):
        read_tables(spark, input_dir, verify=True)


def test_failed_job_commits_nothing_and_retry_is_idempotent(spark, store, monkeypatch):
    billing_request = (1, NOW, 2, '[{"procedure_id": 2}]')
    requests = from_rows(spark, "billing_requests", [billing_request])
    model = ReferenceModel({**ROWS, "billing_requests": [billing_request]}, NOW)
    original_stage = Transaction.stage

    def fail_on_invoices(tx, name, rows):
        if name == "invoices":
            raise OSError("disk full")
        return original_stage(tx, name, rows)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Transaction, "stage", fail_on_invoices)
        apply_requests(store, Billing(NOW), requests)
    assert_tables_match_model(store.tables(), model)
    assert "billing_outcomes" not in store.snapshot()

    for _ in range(2):
        apply_requests(store, Billing(NOW), requests)
    model.run(model.bill, model.billing_requests)
    assert_tables_match_model(store.tables(), model)
    assert listed(store.read("billing_outcomes"), "reason") == [(None,)]
    assert store.snapshot().version == 2


def test_small_batches_against_large_tables_match_single_batch(
    spark, tmp_path, awkward_folder, awkward_rows, monkeypatch, configure
):
    """Lower the size thresholds so the tables count as large and are pre-filtered per batch."""
    monkeypatch.setattr("carebill.operators.joins.MASKED_IDS_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "2500"})
    store = Store(spark, str(tmp_path)).attach(awkward_folder)
    upkeep.align_counters(store)
    requests = read_table(spark, awkward_folder, "billing_requests")
    for id_offset in (700, 1000, 7000):
        apply_requests(
            store, Billing(NOW), requests.where(f"request_id < {2**40 + id_offset}")
        )
    model = ReferenceModel(awkward_rows, NOW)
    expected = model.run(model.bill, model.billing_requests)
    assert to_multiset(
        store.read("billing_outcomes"), "request_id", "reason"
    ) == to_multiset(expected)
    assert_tables_match_model(store.tables(), model)


def test_update_rewrites_only_affected_key_ranges_and_manifest_lists_only_directories(
    spark, store
):
    with store.transaction() as tx:
        tx.write({"numbers": spark.range(-50, 1000, 1, 20).selectExpr("id", "0 AS v")})
    expected = dict.fromkeys(range(-50, 1000), 0)
    for value, keys in enumerate(
        [(-7, 990, 992), (991, 999), (1, 3, 50, 300, 991)], start=1
    ):
        before = store.snapshot()
        with store.transaction() as tx:
            updates_df = make_df(spark, "id int, v int", [(key, value) for key in keys])
            tx.write({"numbers": update_rows(updates_df, ["id"])})
        expected |= dict.fromkeys(keys, value)
        assert to_multiset(store.read("numbers")) == to_multiset(list(expected.items()))
        assert store.snapshot().added_since(before, "numbers").count() < 10
    folders = store.snapshot().datasets["numbers"].folders
    assert len(folders) == 4 and all(local(folder.path).is_dir() for folder in folders)
    assert to_multiset(store.snapshot(2).read("numbers"), "v") == {(0,): 1050}


@pytest.mark.parametrize(
    ("kind", "keys"),
    [
        ("long", [-(2**63), 0, 2**63 - 1]),
        (
            "timestamp_ntz",
            [datetime(1969, 1, 1), datetime(2018, 11, 4, 0, 30), datetime.max],
        ),
        ("string", ["", "a", "b"]),
    ],
)
def test_null_and_extreme_keys_are_not_dropped_or_duplicated(spark, store, kind, keys):
    def make_increments_df(batch_keys):
        return make_df(spark, f"k {kind}, v int", [(key, 1) for key in batch_keys])

    with store.transaction() as tx:
        tx.write({"sums": append(make_increments_df([None, *keys]))})
        for batch_keys in ([None, keys[1]], keys[::2]):
            tx.write({"sums": increment_sums(make_increments_df(batch_keys), ["k"])})
    assert to_multiset(store.read("sums")) == to_multiset(
        [(key, 2) for key in [None, *keys]]
    )


def test_large_tables_stay_range_partitioned_after_joins(
    spark, store, monkeypatch, configure, many_partitions
):
    monkeypatch.setattr(store_module, "KEY_RANGES_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def is_range_partitioned():
        files = local(store.snapshot().datasets["invoices"].folders[-1].path).glob(
            "*.parquet"
        )
        keys_by_file = sorted(
            sorted(listed(pq.ParquetFile(f).read(), "invoice_id")) for f in files
        )
        return len(keys_by_file) > 4 and all(
            low[-1] < high[0] for low, high in pairwise(keys_by_file)
        )

    invoices = spark.range(3, 400).selectExpr(
        "CAST(id AS INT) AS invoice_id", "id % 2 + 1"
    )
    load_rows(store, {"invoices": invoices.toDF("invoice_id", "insurer_id")}, NOW)
    assert is_range_partitioned()
    with store.transaction() as tx:
        paid_df = invoices.selectExpr("CAST(invoice_id AS BIGINT)", "'PAID' AS status")
        tx.write({"invoices": update_rows(paid_df, ["invoice_id"])})
    assert is_range_partitioned()
    assert to_multiset(store.read("invoices"), "status") == {
        ("PAID",): 397,
        ("PENDING",): 2,
    }


def test_snapshot_resolves_latest_version_and_compaction_leaves_one_directory(
    spark, store
):
    for number in range(8):
        with store.transaction() as tx:
            tx.write({"numbers": append(spark.range(number, number + 1))})
        assert store.snapshot().version == number + 2
    upkeep.compact(store, "numbers")
    assert len(store.snapshot().datasets["numbers"].folders) == 1
    assert sorted(listed(store.read("numbers"))) == list(zip(range(8)))


def test_write_conflict_aborts_later_commit(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as slow_tx:
        slow_tx.write({"slow": spark.range(1)})
        with store.transaction() as fast_tx:
            fast_tx.write({"fast": spark.range(1)})
    assert "fast" in store.snapshot() and "slow" not in store.snapshot()


def test_concurrent_writers_in_one_application_are_serialized(spark, store):
    def append_row(number):
        with store.transaction() as tx:
            tx.write({"numbers": append(spark.range(number, number + 1))})

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(append_row, range(3)))
    assert sorted(listed(store.read("numbers"))) == [(0,), (1,), (2,)]


def test_copied_store_reads_files_from_new_root(spark, store, tmp_path):
    upkeep.repair_invoice_totals(store)
    shutil.copytree(local(store.root), tmp_path / "elsewhere")
    invoices = open_tables(spark, str(tmp_path / "elsewhere")).invoices
    assert all("/elsewhere/" in file for file in invoices.inputFiles())
    assert dict(listed(invoices, "invoice_id", "total")) == {1: 180, 2: 0}


def test_attach_rejects_store_already_in_use(store, practice_folder):
    with pytest.raises(ValueError, match="already in use"):
        store.attach(practice_folder)


def test_counters_prevent_reuse_of_deleted_ids(spark, store):
    delete_max_id_df = make_df(spark, "request_id long, appointment_id long", [(1, 3)])
    apply_requests(store, Deletion(), delete_max_id_df)
    upkeep.align_counters(store)
    booking_request = (1, NOW, 1, 1, "2026-12-01 10:00", None)
    apply_requests(
        store, Booking(NOW), from_rows(spark, "booking_requests", [booking_request])
    )
    assert sorted(listed(store.read("appointments"), "appointment_id")) == [
        (1,),
        (2,),
        (4,),
    ]
    assert store.snapshot().counters["appointments"] == 4


def test_statements_are_sorted_and_partitioned_by_insurer(
    spark, tmp_path, awkward_folder, many_partitions
):
    store = Store(spark, str(tmp_path)).attach(awkward_folder)
    first_path = upkeep.write_statements(store)
    second_path = upkeep.write_statements(store)
    written_lines = [
        (int(file.parent.name.removeprefix("insurer_id=")), *line)
        for file in sorted(local(second_path).glob("*/*.parquet"))
        for line in listed(pq.ParquetFile(file).read(), "invoice_id", "line_no")
    ]
    assert first_path != second_path and len(written_lines) > 10
    lines = listed(store.read("statements"), "insurer_id", "invoice_id", "line_no")
    assert written_lines == sorted(lines)


def test_materialized_results_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        [file] = materialize(spark.range(0, 1, 1, 1)).inputFiles()
        assert local(file).is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert local(file).exists()
    assert not local(file).exists()
    assert Path(spark.conf.get("spark.checkpoint.dir")).exists()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
