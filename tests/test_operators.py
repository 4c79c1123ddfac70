"""Tests that compare the generic operators with brute-force results on skewed inputs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, count, pairwise

import pytest
from pyspark.sql.functions import asc_nulls_last, col, lit, spark_partition_id

from carebill.functions.bitmasks import count_distinct_in_span
from carebill.operators import joins, mutations
from carebill.operators.components import connected_components
from carebill.operators.cooccurrence import frequent_pairs
from carebill.operators.first_fit import first_fit
from carebill.operators.ordering import (
    assign_ids,
    flag_key_conflicts,
    running_maxima,
    running_sums,
)
from tests.support import to_multiset, make_df, listed

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.mark.parametrize("masked_above", [0, 2**40])
def test_membership_flag_matches_with_and_without_bitmasks(
    spark, chance, monkeypatch, masked_above
):
    monkeypatch.setattr(joins, "MASKED_IDS_BYTES", masked_above)
    lookup_ids = [None, -(2**63), 2**63 - 1, *chance.sample(range(-200, 200), 150)]
    input_ids = [*lookup_ids, 2**63 - 2, *range(-300, 300), *[7] * 300]
    input_df, lookup_df = (
        make_df(spark, "id long", zip(values)) for values in (input_ids, lookup_ids)
    )
    expected = [
        (value, value is not None and value in lookup_ids) for value in input_ids
    ]
    assert to_multiset(
        joins.add_membership_flag(input_df, lookup_df, "known")
    ) == to_multiset(expected)


def test_count_distinct_in_span_handles_any_start_offset(spark, chance):
    rows = [
        (start, start + n)
        for start in range(-70, 70)
        for n in (0, 0, 1, 64, 65, 128, 129)
    ]
    rows += [(start, start + chance.randrange(130)) for start, _ in rows] + [
        (0, None),
        (99, None),
    ]
    counts_df = (
        make_df(spark, "g int, n long", rows)
        .groupBy("g")
        .agg(count_distinct_in_span("n", 130))
    )
    expected = Counter(group for group, value in set(rows) if value is not None)
    assert dict(listed(counts_df)) == {**expected, 99: 0}


@pytest.mark.parametrize("partitions", [1, 5])
def test_assigned_ids_are_consecutive_regardless_of_partitioning(
    spark, chance, partitions
):
    rows = [
        (n, chance.choice([None, 1, 1, 2]), chance.choice([True, None]))
        for n in range(300)
    ]
    rows += [(n, 0, False) for n in range(300, 400)]
    input_df = make_df(spark, "n long, rank int, wanted boolean", rows).repartition(
        partitions
    )
    result_df = assign_ids(
        input_df, "id", 2**40, [asc_nulls_last("rank"), "n"], only=col("wanted")
    )
    ids = count(2**40 + 1)
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, row[1] or 0, row[0]))
    assert dict(listed(result_df, "n", "id")) == {
        n: next(ids) if needs_id else None for n, _, needs_id in sorted_rows
    }


def test_running_sums_accumulate_across_range_partitions(spark, chance):
    groups = ["hot"] * 6 + [None] * 3 + ["a", "z"]
    rows = [
        (chance.choice(groups), n, chance.choice([None, -3, 5])) for n in range(400)
    ]
    input_df = make_df(spark, "g string, n long, v long", rows).repartition(3)
    result_df = running_sums(
        input_df, ["g"], ["n"], {"place": lit(1), "total": col("v")}
    )
    row_counts = Counter()
    totals = Counter()
    expected = []
    for group, n, value in rows:
        row_counts[group] += 1
        totals[group] += value or 0
        expected.append((group, n, value, row_counts[group], totals[group]))
    assert to_multiset(result_df) == to_multiset(expected)
    assert (
        max(to_multiset(result_df.select(spark_partition_id())).values())
        < row_counts["hot"] / 2
    )


def test_running_maxima_propagate_across_all_null_partitions(spark, chance):
    rows = [
        ("hot", n, None if n < 80 or 120 < n < 300 else chance.random())
        for n in range(400)
    ]
    rows += [(None, n, chance.random()) for n in range(100)]
    input_df = make_df(spark, "g string, n long, v double", rows).repartition(3)
    seen, expected = defaultdict(list), []
    for group, n, value in rows:
        seen[group] += [] if value is None else [value]
        expected.append((group, n, value, max(seen[group], default=None)))
    assert to_multiset(
        running_maxima(input_df, ["g"], ["n"], {"highest": col("v")})
    ) == to_multiset(expected)


def test_key_conflicts_flag_existing_keys_and_rows_after_first_valid_row(spark):
    rows = [("a", 1, False), ("a", 2, True), ("a", 3, None), ("held", 4, True)]
    rows += [(None, 5, True), (None, 6, True), ("b", 7, False), ("b", 8, False)]
    existing_keys_df = make_df(spark, "k string", [("held",), ("held",), (None,)])
    input_df = make_df(spark, "k string, n int, ok boolean", rows)
    result_df = flag_key_conflicts(input_df, ["k"], "n", col("ok"), existing_keys_df)
    assert dict(listed(result_df, "n", "too_late")) == {
        n: n in (3, 4) for n in range(1, 9)
    }


@pytest.mark.parametrize("block_rows", [1, 17, 10_000])
def test_first_fit_is_independent_of_block_size(spark, chance, block_rows):
    queues = [-5] * 100 + list(range(100))
    requests = [
        (chance.choice(queues), n, int(chance.expovariate(0.01))) for n in range(400)
    ]
    requests += [
        (chance.randrange(100), n, chance.randrange(3)) for n in range(400, 600)
    ]
    occupied = {
        (chance.choice(queues), int(chance.expovariate(0.02))) for _ in range(300)
    }
    result_df = first_fit(
        make_df(
            spark,
            "queue long, claim long, place long",
            chance.sample(requests, len(requests)),
        ),
        make_df(spark, "queue long, place long", sorted(occupied)),
        block_rows,
    )
    expected = []
    for queue, request_id, requested_slot in requests:
        slot = next(
            slot for slot in count(requested_slot) if (queue, slot) not in occupied
        )
        occupied.add((queue, slot))
        expected.append((request_id, slot))
    assert to_multiset(result_df) == to_multiset(expected)


def test_connected_components_handle_long_chains_and_star_graphs(spark, chance):
    nodes = chance.sample(range(-500, 500), 200)
    chain = nodes[:60]
    star = nodes[60:198]
    pair = nodes[198:]
    raw_edges = [*pairwise(chain), *((max(star), node) for node in star), pair, pair]
    edges = [(max(edge), min(edge)) for edge in raw_edges if edge[0] != edge[1]]
    result_df = connected_components(make_df(spark, "high long, low long", edges))
    expected = [
        (n, min(component))
        for component in (chain, star, pair)
        for n in component
        if n != min(component)
    ]
    assert to_multiset(result_df) == to_multiset(expected)


@pytest.mark.parametrize("small_basket", [0, 4, 1000])
def test_frequent_pairs_are_independent_of_basket_size_threshold(
    spark, chance, small_basket
):
    rows = [(chance.randrange(150), int(chance.expovariate(0.15))) for _ in range(500)]
    rows += [
        (basket, item)
        for basket in (-1, -2, -3)
        for item in chance.sample(range(90), 70)
    ]
    baskets = defaultdict(set)
    for basket, item in rows:
        baskets[basket].add(item)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    result_df = frequent_pairs(
        make_df(spark, "basket long, item long", rows), 3, small_basket
    )
    item_counts = Counter(item for items in baskets.values() for item in items)
    expected = [
        (a, b, n, item_counts[a], item_counts[b], len(baskets))
        for (a, b), n in pair_counts.items()
        if n >= 3
    ]
    assert to_multiset(result_df) == to_multiset(expected)


def test_frequent_pairs_count_large_basket_without_enumerating_its_pairs(spark):
    large_basket_df = spark.range(200_000).selectExpr("0L AS basket", "id AS item")
    small_basket_rows = [(1, 5), (1, 6), (2, 5), (2, 6), (3, 5), (3, 7)]
    result_df = frequent_pairs(
        large_basket_df.union(
            make_df(spark, "basket long, item long", small_basket_rows)
        ),
        3,
    )
    assert listed(result_df) == [(5, 6, 3, 4, 3, 4)]


class TestMutations:
    @pytest.fixture
    def table(self, spark):
        return make_df(spark, "k int, v int", [(1, 10), (2, None)])

    @pytest.fixture
    def offered(self, spark):
        rows = [
            (2, 21, 1),
            (2, 22, 2),
            (3, None, 3),
            (3, 32, 4),
            (4, 41, 5),
            (4, None, 6),
        ]
        return make_df(spark, "k int, v int, turn int", rows)

    def test_insert_if_absent_keeps_existing_row_or_first_source_row(
        self, table, offered
    ):
        once_df = mutations.insert_if_absent(table, offered, ["k"], "turn").apply(table)
        twice_df = mutations.insert_if_absent(once_df, offered, ["k"], "turn").apply(
            once_df
        )
        assert (
            to_multiset(once_df)
            == to_multiset(twice_df)
            == to_multiset([(1, 10), (2, None), (3, None), (4, 41)])
        )

    def test_upsert_keeps_latest_row_per_key(self, table, offered):
        change = mutations.upsert(offered, ["k"], "turn")
        once_df = change.apply(table)
        assert (
            to_multiset(once_df)
            == to_multiset(change.apply(once_df))
            == to_multiset([(1, 10), (2, 22), (3, 32), (4, None)])
        )

    def test_update_sets_nulls_and_ignores_unmatched_keys(self, spark, table):
        updates_df = make_df(spark, "k int, v int", [(1, None), (9, 90)])
        assert to_multiset(
            mutations.update_rows(updates_df, ["k"]).apply(table)
        ) == to_multiset([(1, None), (2, None)])

    def test_update_can_ignore_stale_values(self, spark, table):
        change = mutations.update_rows(
            make_df(spark, "k int, v int", [(1, 9), (2, 1)]), ["k"], "v"
        )
        assert to_multiset(change.apply(table)) == to_multiset([(1, 10), (2, 1)])

    def test_appended_and_updated_rows_are_cast_to_target_schema(self, spark, table):
        wider_types_df = make_df(spark, "v long, k long", [(7, 1)])
        for change in (
            mutations.append(wider_types_df),
            mutations.update_rows(wider_types_df, ["k"]),
        ):
            assert change.apply(table).dtypes == table.dtypes
            assert (1, 7) in listed(change.apply(table))

    def test_increment_sums_matches_null_keys(self, spark):
        sums_df = make_df(spark, "k int, v int", [(None, 1), (1, 1)])
        change = mutations.increment_sums(
            make_df(spark, "k int, v int", [(None, 2), (2, 5)]), ["k"]
        )
        assert to_multiset(change.apply(sums_df)) == to_multiset(
            [(None, 3), (1, 1), (2, 5)]
        )


@pytest.mark.parametrize("threshold", ["-1", "1"])
def test_bitmask_split_and_prefilter_are_exact_at_block_boundaries(
    spark, configure, monkeypatch, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    monkeypatch.setattr(joins, "MASKED_IDS_BYTES", 0)
    matched_keys = [-(2**63), -65, -1, 0, 63, 64, 2**40, 2**63 - 1]
    unmatched_keys = [None, 1 - 2**63, -64, 1, 62, 65, 128, 2**63 - 2]
    input_df = make_df(spark, "k long", list(zip(matched_keys * 2 + unmatched_keys)))
    keys_df = make_df(spark, "k long", list(zip([*matched_keys, None])))
    matched_df, unmatched_df = joins.split(input_df, keys_df)
    assert (
        to_multiset(matched_df)
        == to_multiset(joins.prefilter_by_keys(input_df, keys_df, ["k"]))
        == to_multiset(list(zip(matched_keys * 2)))
    )
    assert to_multiset(unmatched_df) == to_multiset(list(zip(unmatched_keys)))
