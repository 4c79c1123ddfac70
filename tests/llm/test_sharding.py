from collections import Counter

import pytest
from pyspark.sql.functions import lit

from carebill.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import to_multiset, make_df, listed


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    table = build_lookup_table(range(10), 5003)
    assert set(Counter(table).values()) == {500, 501}
    assert build_lookup_table([9, *range(10)], 5003) == table


def test_removing_a_shard_remaps_few_slots_of_other_shards():
    before = build_lookup_table(range(10), 5003)
    after = build_lookup_table([*range(4), *range(5, 10)], 5003)
    assert sum(old not in (4, new) for old, new in zip(before, after, strict=True)) < 75


@pytest.mark.parametrize(
    ("shards", "slots"), [([], 7), (range(8), 7), ([0], 9), ([0], 2**31 - 1)]
)
def test_rejects_invalid_lookup_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_shard_round_trip_preserves_edge_case_rows(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (None, "b"), *[(3, "one")] * 50]
    docs_df = make_df(spark, "doc_id long, text string", rows)
    conflicting_df = docs_df.withColumns(dict.fromkeys(["slot", "shard"], lit("extra")))
    sharded_df = assign_shards(conflicting_df, range(4), slots=101)
    assert (
        "hashpartitioning"
        not in sharded_df._jdf.queryExecution().executedPlan().toString()
    )

    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert to_multiset(written_df, "doc_id", "text") == to_multiset(rows)
    assignments = set(listed(written_df, "doc_id", "slot", "shard"))
    table = build_lookup_table(range(4), 101)
    assert len(assignments) == len(EDGE_CASE_TEXTS) + 1
    assert all(table[slot] == shard for _, slot, shard in assignments)
    partition_dirs = {path.name for path in (tmp_path / "shards").glob("shard=*")}
    assert partition_dirs == {f"shard={shard}" for _, _, shard in assignments}
    assert write_shards(sharded_df.limit(0), str(tmp_path / "none")).isEmpty()
