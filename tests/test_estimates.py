"""Tests that sketches and samples stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import mean

import pytest

from carebill import read_tables
from carebill.reports import estimates
from tests.support import to_multiset, connect_duckdb, listed

INVOICE_ITEMS_JOIN = "invoice_items JOIN invoices USING (invoice_id)"


@pytest.fixture(params=["sample", "awkward"])
def folder(request, sample_data, awkward_folder):
    return awkward_folder if request.param == "awkward" else str(sample_data / "sf0.1")


@pytest.fixture
def split(spark, folder):
    """Return the tables repartitioned so that partial aggregates have to be merged."""
    db = read_tables(spark, folder)
    return db.replace(
        **{name: db[name].repartition(7) for name in ("appointments", "invoice_items")}
    )


def test_approx_distinct_patients_within_error_bound(split, folder):
    exact_result = connect_duckdb(folder).sql(f"""
        SELECT insurer_id, CAST(date_trunc('month', issued_on) AS DATE) AS month,
            count(DISTINCT patient_id)
        FROM {INVOICE_ITEMS_JOIN} JOIN appointments USING (appointment_id)
        WHERE insurer_id IS NOT NULL AND issued_on IS NOT NULL AND patient_id IS NOT NULL
        GROUP BY insurer_id, ROLLUP (month)
    """)
    expected = {row[:2]: row[2] for row in exact_result.fetchall()}
    actual = listed(estimates.approx_patients_billed(split))
    assert to_multiset([row[:2] for row in actual]) == to_multiset(list(expected))
    assert all(
        abs(row[2] - expected[row[:2]]) <= max(2, 0.05 * expected[row[:2]])
        for row in actual
    )


def test_approx_quantiles_within_rank_error_bound(split, folder):
    exact_result = connect_duckdb(folder).sql(f"""
        SELECT insurer_id, list(amount ORDER BY amount) FROM {INVOICE_ITEMS_JOIN}
        WHERE insurer_id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
    """)
    amounts_by_insurer = dict(exact_result.fetchall())
    actual = listed(estimates.approx_amount_quantiles(split))
    assert {row[0]: row[1] for row in actual} == {
        key: len(amounts) for key, amounts in amounts_by_insurer.items()
    }
    for insurer_id, n, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for fraction, value in zip(
            estimates.QUANTILES.values(), quantiles, strict=True
        ):
            sorted_amounts = amounts_by_insurer[insurer_id]
            ranks = range(
                bisect_left(sorted_amounts, value) + 1,
                bisect_right(sorted_amounts, value) + 1,
            )
            assert min(abs(rank - fraction * n) for rank in ranks) <= 1 + 0.002 * n


def test_approx_frequent_patients_finds_all_heavy_hitters(split):
    exact_counts = Counter(
        row[0] for row in listed(split.appointments.select("patient_id").dropna())
    )
    actual = dict(listed(estimates.approx_frequent_patients(split)))
    assert actual.keys() >= {
        patient
        for patient, n in exact_counts.items()
        if n >= 0.002 * exact_counts.total()
    }
    assert actual and all(
        n == exact_counts[p] >= 0.001 * exact_counts.total() for p, n in actual.items()
    )


def test_approx_frequent_patients_includes_patient_at_exact_threshold(spark, db):
    appointments_df = spark.range(0, 50_000, 1, 5).selectExpr(
        "IF(id % 500 = 0, -1, id) AS patient_id"
    )
    result_df = estimates.approx_frequent_patients(
        db.replace(appointments=appointments_df)
    )
    assert listed(result_df) == [(-1, 100)]


def test_audit_sample_is_uniform_and_deterministic(spark, split, folder):
    exact_result = connect_duckdb(folder).sql(f"""
        SELECT insurer_id, list(item_id ORDER BY item_id) FROM {INVOICE_ITEMS_JOIN}
        WHERE insurer_id IS NOT NULL GROUP BY ALL
    """)
    items_by_insurer = dict(exact_result.fetchall())
    sampled_rows = listed(estimates.audit_sample_items(split))
    assert to_multiset(sampled_rows) == to_multiset(
        estimates.audit_sample_items(read_tables(spark, folder))
    )
    assert Counter(
        (insurer, population) for _, insurer, _, population in sampled_rows
    ) == {
        (insurer, len(ids)): min(len(ids), 25)
        for insurer, ids in items_by_insurer.items()
    }
    relative_ranks = [
        (items_by_insurer[insurer].index(item) + 0.5) / n
        for item, insurer, _, n in sampled_rows
    ]
    assert 0.45 < mean(relative_ranks) < 0.55
