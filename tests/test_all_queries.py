"""Check each query's plans and compare its result to SQL on sample, edge-case and empty data."""

import importlib
import re
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from carebill.queries import all_queries, estimates
from tests.support import to_multiset, connect_duckdb, write_dataset

QUERIES = all_queries()

# These are tested separately, against a brute-force implementation or an error bound.
QUERIES_WITHOUT_SQL = {
    "rebook_taken_slots",
    "second_daily_close",
    "apply_staff_actions",
}
QUERIES_WITHOUT_SQL |= {name for name in QUERIES if hasattr(estimates, name)}

# One representative query for each update, append and streaming write path.
MUTATING_QUERIES = [
    "booking_appointments",
    "billing_invoices",
    "settle_invoices",
    "append_with_defaults",
    "update_appointment_status",
    "monthly_billing_snapshot",
    "merge_duplicate_patients",
    "daily_close",
    "stream_bookings",
    "stream_invoice_totals",
]

# Setting these thresholds to zero forces small tables through the large-table code paths.
SIZE_THRESHOLD_TARGETS = (
    "carebill.operators.joins.MASKED_IDS_BYTES",
    "carebill.sources.store.KEY_RANGES_BYTES",
)

# Matches cross joins, row-at-a-time Python UDFs, and single-partition sorts or windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|(Sort|Window) \[.*\n.*Exchange SinglePartition"
)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def create_large_scale_session(spark, patch):
    """Create a session with automatic broadcast joins and AQE partition coalescing disabled."""
    for target in SIZE_THRESHOLD_TARGETS:
        patch.setattr(target, 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(
    scope="module", params=["sample", "awkward", "awkward as if large", "empty"]
)
def run(request, spark, sample_data, awkward_folder, tmp_path_factory):
    """Run the selected queries, capturing results and the plan of each DataFrame returned or written."""
    empty_dir = write_dataset(tmp_path_factory.mktemp("empty"), {})
    data_dirs = {"sample": str(sample_data / "sf0.001"), "empty": empty_dir}
    data_dir = data_dirs.get(request.param, awkward_folder)
    callspecs = [getattr(item, "callspec", None) for item in request.session.items]
    selected = (
        QUERIES.keys() & {spec.params.get("query") for spec in callspecs if spec}
        or QUERIES
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def run_query(name):
        df = QUERIES[name](session, data_dir)
        plans.append(get_physical_plan(df))
        return df.toArrow()

    # Small queries spend most of their time waiting, so run them concurrently.
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        session = (
            create_large_scale_session(spark, patch)
            if "large" in request.param
            else spark
        )
        futures = {
            name: pool.submit(run_query, name) for name in QUERIES if name in selected
        }
    return SimpleNamespace(folder=data_dir, results=futures, plans=plans)


def assert_matches_sql(actual, query, data_dir):
    sql_module = importlib.import_module(f"{QUERIES[query].__module__}_sql")
    expected = (
        connect_duckdb(data_dir)
        .sql(getattr(sql_module, query.upper()))
        .to_arrow_table()
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize(
    "query", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_reference_sql(run, query):
    assert_matches_sql(run.results[query].result(), query, run.folder)


def test_partitioned_and_unpartitioned_tables_give_same_results(
    spark, tmp_path, awkward_folder, awkward_rows, awkward_db
):
    data_dir = write_dataset(
        tmp_path, awkward_rows, without={"invoices", "appointments"}
    )
    awkward_db.invoices.write.parquet(
        f"{data_dir}/invoices.parquet", partitionBy="status"
    )
    appointments_df = awkward_db.appointments.selectExpr(
        "*", "trunc(starts_at, 'month') AS month"
    )
    appointments_df.write.parquet(
        f"{data_dir}/appointments.parquet", partitionBy="month"
    )
    with ThreadPoolExecutor(6) as pool:
        results = pool.map(
            lambda query: QUERIES[query](spark, data_dir).toArrow(), MUTATING_QUERIES
        )
    for query, actual in zip(MUTATING_QUERIES, results, strict=True):
        assert_matches_sql(actual, query, awkward_folder)


@pytest.mark.parametrize("query", sorted(QUERIES_WITHOUT_SQL))
def test_queries_without_sql_return_no_duplicates(run, query):
    assert set(to_multiset(run.results[query].result()).values()) <= {1}


def test_plans_contain_no_unscalable_operators(run, spark):
    assert UNSCALABLE_PLAN_PATTERN.search(
        get_physical_plan(spark.range(9).selectExpr("sum(id) OVER (ORDER BY id)"))
    )
    assert (
        run.plans
        and [plan for plan in run.plans if UNSCALABLE_PLAN_PATTERN.search(plan)] == []
    )
