from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carebill.cli import main
from tests.practice import NOW, ROWS
from tests.support import listed, get_outcome_reasons, write_parquet, write_dataset

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return main([str(arg) for arg in args])


def make_booking_request(request_id, hour):
    return (request_id, NOW, 1, 1, datetime(2026, 12, 1, hour), None)


def test_end_to_end_load_to_export(tmp_path, capsys):
    input_dir = write_dataset(
        tmp_path / "input", {**ROWS, "booking_requests": [make_booking_request(1, 9)]}
    )
    store_dir = tmp_path / "store"
    landing_dir = tmp_path / "inbox"
    now_option = f"--now={NOW}"
    write_parquet(
        landing_dir / "1.parquet",
        "booking_requests",
        [
            make_booking_request(1, 9),
            make_booking_request(2, 9),
            make_booking_request(3, 10),
        ],
    )
    assert run("load", input_dir, store_dir) == 0
    assert run("apply", "bookings", input_dir, store_dir, now_option) == 0
    assert (
        run(
            "stream",
            "bookings",
            landing_dir,
            store_dir,
            tmp_path / "checkpoint",
            now_option,
            "--once",
        )
        == 0
    )
    assert run("catch-up", store_dir, now_option) == 0
    assert run("merge-patients", store_dir) == 0
    assert run("compact", store_dir, "appointments") == 0

    run(
        "sql",
        store_dir,
        "SELECT request_id, reason FROM booking_outcomes",
        "--out",
        tmp_path / "sql",
    )
    assert dict(listed(pq.read_table(tmp_path / "sql"))) == {
        1: None,
        2: "SLOT_TAKEN",
        3: None,
    }
    run(
        "query",
        "appointments_on",
        store_dir,
        "--set",
        "day=2026-12-01",
        "--out",
        tmp_path / "day",
    )
    assert pq.read_table(tmp_path / "day").num_rows == 2
    run("export", store_dir, tmp_path / "export")
    assert pq.read_table(tmp_path / "export" / "appointments.parquet").num_rows == 5

    capsys.readouterr()
    run("folders", store_dir)
    assert "/appointments/" in capsys.readouterr().out


def test_inserts_and_updates_with_varying_input_schemas(store, tmp_path):
    batches = [
        ("insert", {"request_id": [1], "description": ["Stitches"], "price": [40.5]}),
        ("update", {"request_id": [1, 2], "procedure_id": [1, 4], "price": [-1, 45]}),
        ("update", {"request_id": [3], "procedure_id": [4], "description": ["Suture"]}),
    ]
    for batch_id, (command, columns) in enumerate(batches):
        pq.write_table(pa.table(columns), tmp_path / f"{batch_id}.parquet")
        assert (
            run(command, "price_list", tmp_path / f"{batch_id}.parquet", store.root)
            == 0
        )
    assert sorted(listed(store.read("price_list"))) == [
        *ROWS["price_list"],
        (4, "Suture", 45),
    ]
    assert get_outcome_reasons(store.read("price_list_update_outcomes")) == [
        "check_ranges:price",
        None,
        None,
    ]


def test_audit_exit_code_distinguishes_valid_from_invalid_data(
    tmp_path, practice_folder, awkward_folder
):
    for exit_code, data_dir in enumerate([practice_folder, awkward_folder]):
        run("attach", data_dir, tmp_path / str(exit_code))
        assert run("audit", tmp_path / str(exit_code)) == exit_code


def test_invalid_store_path_is_not_treated_as_empty_store(tmp_path):
    with pytest.raises(SystemExit, match="no store"):
        run("refresh", "totals", tmp_path)


def test_unknown_parameter_is_reported_by_name(practice_folder):
    with pytest.raises(SystemExit, match="no parameter 'date'.*day"):
        run("query", "appointments_on", practice_folder, "--set", "date=2026-03-25")
