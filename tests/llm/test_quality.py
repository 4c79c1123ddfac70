from collections import Counter
from itertools import pairwise
from math import log

import duckdb
import pytest
from pyspark.sql.functions import lit

from carebill.llm.quality import fit_log_ratios, evaluate_quality
from carebill.llm.queries_sql import QUALITY_MEASURES
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.support import to_multiset, make_df, listed

NEUTRAL = [0]


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def test_metrics_match_hand_computed_values(spark):
    nine_gram = make_numbered_words(0, 9)
    cases = {
        None: (0, 0, 0, 0, 0, True),
        "a#b 🙂|\n\n \n \na#b 🙂|\na#b 🙂|\r": (6, 15, 6, 1, 0, True),
        make_numbered_words(10, 29): (19, 57, 0, 0, 0, True),
        make_numbered_words(10, 30): (20, 60, 0, 0, 0, False),
        "x " * 8: (8, 8, 0, 0, 0, True),
        "x " * 9: (9, 9, 0, 0, 9, True),
        f"{nine_gram} {make_numbered_words(10, 52)} {nine_gram}": (
            60,
            162,
            0,
            0,
            18,
            False,
        ),
        f"{nine_gram} {make_numbered_words(10, 51)} {nine_gram}": (
            59,
            159,
            0,
            0,
            18,
            True,
        ),
    }
    result_df = evaluate_quality(documents(spark, cases), NEUTRAL).drop(
        "doc_id", "log_ratio"
    )
    assert to_multiset(result_df) == to_multiset(
        [(text, *row, not row[-1]) for text, row in cases.items()]
    )


def test_edge_case_and_duplicate_rows_match_reference_sql(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    connection = duckdb.connect()
    connection.register("documents", docs_df.toArrow())
    expected = connection.sql(QUALITY_MEASURES).to_arrow_table()
    conflicting_df = docs_df.union(docs_df).withColumns(
        dict.fromkeys(["n_words", "kept"], lit("extra"))
    )
    result_df = evaluate_quality(conflicting_df, NEUTRAL)
    assert to_multiset(result_df, *expected.column_names) == to_multiset(
        listed(expected) * 2
    )
    assert evaluate_quality(
        docs_df.limit(0), fit_log_ratios(docs_df.limit(0), docs_df)
    ).isEmpty()


def test_log_ratios_match_unhashed_multinomial_models(spark):
    texts = ["a b a b c", "a b c", "c c d", None]
    ngrams = [
        [*words, *pairwise(words)] for words in ((text or "").split() for text in texts)
    ]
    raw_counts = Counter(n for row in ngrams for n in row)
    trusted_counts = Counter(ngrams[0])

    def log_ratio(ngram):
        return log(
            (trusted_counts[ngram] + 2)
            / (raw_counts[ngram] / raw_counts.total() * trusted_counts.total() + 2)
        )

    docs_df = documents(spark, texts)
    trusted_ids_df = make_df(spark, "doc_id long", [(0,), (0,), (None,), (9,)])
    actual = collect_by_id(
        evaluate_quality(docs_df, fit_log_ratios(docs_df, trusted_ids_df))
    )
    expected = [sum(map(log_ratio, row)) / max(len(row), 1) for row in ngrams]
    assert [actual[n]["log_ratio"] for n in range(4)] == pytest.approx(
        expected, abs=1e-3
    )
    assert set(fit_log_ratios(docs_df, trusted_ids_df.limit(0))) == {0}


def test_keeps_unseen_clean_text_and_drops_low_quality_text(spark):
    clean_texts = [generate_text(n, 200) for n in range(300)]
    low_quality_texts = [
        generate_text(-n, 200).replace(" ", " | " if n % 2 else "$$$ ")
        for n in range(1, 60)
    ]
    docs_df = documents(spark, clean_texts + low_quality_texts)
    result_df = evaluate_quality(
        docs_df, fit_log_ratios(docs_df, docs_df.where("doc_id < 150"))
    )
    assert sorted(listed(result_df.where("kept"), "doc_id")) == list(zip(range(300)))
