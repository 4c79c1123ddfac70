import random
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from carebill.llm import regions
from carebill.llm.jaccard import jaccard_join
from carebill.runtime import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    spaced_words,
)
from tests.support import to_multiset, make_df, listed


def brute_force_clusters(texts, shingle_size, threshold_pct):
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(spaced_words, texts)
    ]

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)

    neighbors = [
        [j for j, b in enumerate(shingle_sets) if i != j and is_similar(a, b)]
        for i, a in enumerate(shingle_sets)
    ]
    labels, prev_labels = list(range(len(shingle_sets))), None
    while labels != prev_labels:
        prev_labels, labels = labels, [
            min(labels[j] for j in [i, *js]) for i, js in enumerate(neighbors)
        ]
    return [
        (i, len(shingle_sets[i]), labels[i], len(neighbors[i]))
        for i in range(len(shingle_sets))
    ]


def make_mixed_corpus():
    """Build a corpus of exact and near duplicates, chained edits, shuffled segments and boilerplate."""
    rng = random.Random(1)
    base = generate_text("base", 150)
    boilerplate = generate_text("boilerplate", 60)
    chain = [generate_text("chain", 120)]
    while len(chain) < 40:
        chain.append(apply_random_edits(chain[-1], len(chain), 1))
    segments = [generate_text(f"tile {n}", 30) for n in range(5)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
        apply_random_edits(EDGE_CASE_TEXTS[-1], 0, 300),
        *[base] * 5,
        *(apply_random_edits(base, n, n % 5) for n in range(70)),
        *chain,
        *(" ".join(rng.sample(segments, 4)) for _ in range(25)),
        *(f"{boilerplate} {generate_text(n, n)}" for n in range(40)),
        *(generate_text(n, 50) for n in range(20)),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "region_shingles"), [(4, 85, 2**19), (5, 80, 8 * 2048)]
)
def test_links_and_components_match_brute_force(spark, width, percent, region_shingles):
    texts = make_mixed_corpus()
    result_df = jaccard_join(documents(spark, texts), width, percent, region_shingles)
    assert sorted(listed(result_df)) == brute_force_clusters(texts, width, percent)


def test_join_is_exact_for_dense_sets_in_nested_regions(spark):
    """Overlapping word ranges form a dense 2D space, which forces recursive pivot partitioning."""
    rng = random.Random(2)
    word_ranges = [
        (start := rng.randrange(60), start + rng.randint(60, 75)) for _ in range(400)
    ]
    texts = [" ".join(f"w{n}" for n in range(*bounds)) for bounds in word_ranges]
    result_df = jaccard_join(documents(spark, texts), 1, 90, region_shingles=6 * 2048)
    assert sorted(listed(result_df)) == brute_force_clusters(texts, 1, 90)


def test_threshold_is_inclusive_and_edge_case_ids_are_handled(spark):
    words = [f"w{n}" for n in range(20)]
    full_text = " ".join(words)
    at_threshold = " ".join(words[:17])
    below_threshold = " ".join([*words[3:], "other"])
    rows = [
        (-5, full_text),
        (2, at_threshold),
        (2, at_threshold),
        (3, below_threshold),
        (None, full_text),
    ]
    docs_df = make_df(spark, "doc_id long, text string", rows)
    conflicting_df = docs_df.withColumns(
        dict.fromkeys(["version", "digest", "n_links"], lit("extra"))
    )
    assert to_multiset(jaccard_join(conflicting_df, 1, 85)) == to_multiset(
        [(-5, 20, -5, 1), (2, 17, -5, 1), (3, 18, 3, 0), (None, 20, None, 0)]
    )


def test_join_does_not_explode_shingles(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().simpleString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    texts = [
        generate_text("base", 150),
        apply_random_edits(generate_text("base", 150), 1, 1),
        generate_text("other", 150),
    ]
    assert sorted(
        listed(jaccard_join(documents(spark, texts)))
    ) == brute_force_clusters(texts, 5, 80)
    assert plans
    assert not any(re.search(r"explode\(shingles", plan) for plan in plans)


def test_links_large_near_duplicate_group_without_pairwise_comparison(
    spark, monkeypatch
):
    compared_counts = []
    original_compare = regions._compare

    def count_and_compare(members, percent):
        compared_counts.append(members.count())
        return original_compare(members, percent)

    monkeypatch.setattr(regions, "_compare", count_and_compare)
    members_df = spark.range(1000).selectExpr(
        "'all' AS region",
        "id AS doc_id",
        "2L AS copies",
        "array_append(sequence(-50L, -1L), id) AS shingles",
        "CAST(array() AS ARRAY<LONG>) AS earlier",
    )
    result_df = materialize(regions.join_within_regions(members_df, 80, 2**19))
    assert to_multiset(result_df.groupBy("doc_id").sum("links"), "sum(links)") == {
        (1998,): 1000
    }
    assert sum(compared_counts) == 0
