import random
from collections import defaultdict
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from carebill.llm.packing import pack_best_fit, pack_sequences
from tests.support import to_multiset, make_df

LENGTHS_SCHEMA = "doc_id long, n_tokens long, source string, cluster long"
BITS = st.sampled_from([0, 1, 2, 4, 8])


@given(st.lists(st.tuples(st.integers(1, 10), BITS, BITS), max_size=40))
@settings(deadline=None)
def test_best_fit_assigns_each_chunk_to_fullest_eligible_bin(chunks):
    bins, expected = [], []
    for size, source, cluster in chunks:
        candidates = [
            (-used, bin_id)
            for bin_id, bin_chunks in enumerate(bins)
            if (used := sum(chunk[0] for chunk in bin_chunks)) + size <= 10
            and not any(source & chunk[1] or cluster & chunk[2] for chunk in bin_chunks)
        ]
        neg_used, bin_id = min(candidates, default=(0, len(bins)))
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((size, source, cluster))
        expected.append((bin_id, -neg_used))
    assert list(pack_best_fit(chunks, 10)) == expected


def test_packs_every_token_once_with_skewed_source_and_cluster(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.randint(1, 260),
            f"s{n % 30 if n % 3 else 0}",
            n if rng.random() > 1 / 3 else -1,
        )
        for n in range(900)
    ]
    docs_df = make_df(spark, LENGTHS_SCHEMA, rows)
    packed = pack_sequences(docs_df, capacity=100, group_pieces=500).toArrow()
    assert to_multiset(pack_sequences(docs_df.repartition(5), 100, 500)) == to_multiset(
        packed
    )

    bins = defaultdict(list)
    token_positions = defaultdict(list)
    for chunk in packed.sort_by("bin_offset").to_pylist():
        bins[chunk["bin_id"]].append(chunk)
        start = chunk["token_start"]
        token_positions[chunk["doc_id"]] += range(start, start + chunk["n_tokens"])
    assert all(
        sorted(token_positions[n]) == list(range(size)) for n, size, _, _ in rows
    )
    for bin_chunks in bins.values():
        *offsets, used = accumulate(
            (chunk["n_tokens"] for chunk in bin_chunks), initial=0
        )
        assert offsets == [chunk["bin_offset"] for chunk in bin_chunks] and used <= 100
        assert (
            len({c["source"] for c in bin_chunks})
            == len({c["cluster"] for c in bin_chunks})
            == len(bin_chunks)
        )
    assert sum(size for _, size, _, _ in rows) / (100 * len(bins)) > 0.95


def test_short_chunks_from_hot_source_share_bins_with_other_sources(spark):
    """Packing by size alone would fill ten bins with the other rows and isolate each hot chunk."""
    hot_rows = [(n, 2, "hot", n) for n in range(20)]
    other_rows = [(n, 5, f"s{n}", n) for n in range(20, 40)]
    packed_df = pack_sequences(
        make_df(spark, LENGTHS_SCHEMA, hot_rows + other_rows), capacity=10
    )
    assert set(to_multiset(packed_df, "bin_id").values()) == {2}


def test_null_source_is_exempt_from_source_constraint(spark):
    docs_df = make_df(spark, LENGTHS_SCHEMA, [(n, 5, "only", n) for n in range(4)])
    assert len(to_multiset(pack_sequences(docs_df, 10), "bin_id")) == 4
    assert (
        len(
            to_multiset(
                pack_sequences(docs_df.withColumn("source", lit(None)), 10), "bin_id"
            )
        )
        == 2
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, 3, None, None)] * 2 + [
        (None, 3, None, None),
        (2, 3, "a", 7),
        (3, 3, "b", 7),
    ]
    docs_df = make_df(
        spark,
        LENGTHS_SCHEMA,
        rows + [(4, None, "a", 1), (5, 0, "a", 1), (6, -2, "a", 1)],
    )
    conflicting_df = docs_df.withColumns(
        dict.fromkeys(["bin_id", "length", "group"], lit("extra"))
    )
    assert to_multiset(
        pack_sequences(conflicting_df, 10), "doc_id", "n_tokens", "bin_id", "bin_offset"
    ) == to_multiset(
        [(2, 3, 0, 0), (1, 3, 0, 3), (3, 3, 1, 0), (None, 3, 0, 6)]
        + [(n, 0, None, None) for n in (4, 5, 6)]
    )
    assert pack_sequences(docs_df.limit(0)).isEmpty()
