"""The benchmark items are synthetic test data."""

from collections import Counter
from math import log

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from carebill.llm.decontamination import (
    to_completion_items,
    detect_contamination,
    build_benchmark_indexes,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import to_multiset, make_df, listed

ITEMS_SCHEMA = "item_id long, question string, answer string"
QUESTIONS = [generate_text(f"question {n}", 30) for n in range(40)] + [
    generate_text("essay", 400)
]
ANSWERS = [generate_text(f"answer {n}", 10) for n in range(41)]
ITEM_TEXTS = [
    f"{question} {answer}" for question, answer in zip(QUESTIONS, ANSWERS, strict=True)
]
ITEM_ROWS = list(zip(range(41), QUESTIONS, ANSWERS, strict=True))


@pytest.fixture(scope="module")
def index(spark):
    [full_index] = build_benchmark_indexes(make_df(spark, ITEMS_SCHEMA, ITEM_ROWS))
    return full_index


def found_ids(matches):
    return [match["item_id"] for match in matches]


def test_detects_item_at_any_offset_across_passages(index):
    texts = [
        f"{generate_text(n, n)} {ITEM_TEXTS[n % 41]} {generate_text(-n, n % 7 * 20)}"
        for n in range(300)
    ]
    matches = index.matches(pa.array(texts)).to_pylist()
    assert list(map(found_ids, matches)) == [[n % 41] for n in range(300)]
    scores = {
        (m["retrieval_score"], m["question_overlap"], m["answer_overlap"])
        for [m] in matches
    }
    assert scores == {(1.0, 1.0, 1.0)}


@pytest.mark.parametrize("index_bytes", [2**23, 150])
def test_retrieval_score_is_normalized_bm25_over_all_items(spark, index_bytes):
    term_counts = [
        Counter(text.split()) for text in (ITEM_TEXTS[0], QUESTIONS[1], ANSWERS[2])
    ]
    mean_length = sum(counts.total() for counts in term_counts) / 3

    def bm25(query):
        total = 0
        for term in set(query.split()):
            term_freq = term_counts[0][term]
            doc_freq = sum(term in counts for counts in term_counts)
            saturation = term_freq + 1.2 * (
                0.25 + 0.75 * term_counts[0].total() / mean_length
            )
            total += (
                log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
                * term_freq
                * 2.2
                / saturation
            )
        return total

    rows = [(0, ITEM_TEXTS[0], ""), (1, QUESTIONS[1], ""), (2, ANSWERS[2], "")]
    first_index = next(
        build_benchmark_indexes(
            make_df(spark, ITEMS_SCHEMA, rows), index_bytes=index_bytes
        )
    )
    assert first_index.ids == ([0] if index_bytes == 150 else [0, 1, 2])
    [[match]] = first_index.matches(pa.array(QUESTIONS[:1])).to_pylist()
    assert match["retrieval_score"] == pytest.approx(
        bm25(QUESTIONS[0]) / bm25(ITEM_TEXTS[0])
    )
    assert (match["question_overlap"], match["answer_overlap"]) == (0.75, None)


@pytest.mark.parametrize("index_bytes", [2**23, 5000])
def test_detects_perturbed_items_but_not_reordered_words(spark, index_bytes):
    cases = {
        ITEM_TEXTS[0].upper().replace(" ", ",\n“"): [0, 50],
        apply_random_edits(ITEM_TEXTS[1], 1, 4): [1],
        QUESTIONS[2]: [2],
        f"{ITEM_TEXTS[4]} {generate_text(1, 500)} {ITEM_TEXTS[3]} {ITEM_TEXTS[4]}": [
            3,
            4,
        ],
        f"{EDGE_CASE_TEXTS[-1]} {ITEM_TEXTS[5]}": [5],
        " ".join(sorted(ITEM_TEXTS[6].split())): [],
        "yes or no": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    edge_case_rows = [
        ITEM_ROWS[1],
        (50, *ITEM_ROWS[0][1:]),
        (51, None, None),
        (None, "yes or no", None),
    ]
    docs_df = documents(spark, cases).withColumn("matches", lit("extra"))
    items_df = make_df(spark, ITEMS_SCHEMA, ITEM_ROWS + edge_case_rows)
    actual = collect_by_id(
        detect_contamination(docs_df, items_df, index_bytes=index_bytes)
    )
    for n, expected in enumerate(cases.values()):
        assert found_ids(actual[n]["matches"]) == expected
        assert actual[n]["contaminated"] == bool(expected)


def test_answer_only_match_gets_full_retrieval_score(index):
    texts = [
        f"{generate_text(n, 5 * n)} {answer} {generate_text(-n, 90)}"
        for n, answer in enumerate(ANSWERS)
    ]
    matches = index.matches(pa.array(texts)).to_pylist()
    assert list(map(found_ids, matches)) == [[n] for n in range(41)]
    assert {(m["retrieval_score"], m["answer_overlap"]) for [m] in matches} == {
        (1.0, 1.0)
    }


@pytest.mark.parametrize("first", [0, 13, 25])
def test_flags_10_gram_overlap_regardless_of_score_but_not_9_gram(index, first):
    def match_excerpts(n_words):
        excerpts = (
            " ".join(item.split()[first : first + n_words]) for item in ITEM_TEXTS
        )
        texts = [
            f"{'before ' * 9 * n} {excerpt} after" for n, excerpt in enumerate(excerpts)
        ]
        return index.matches(pa.array(texts)).to_pylist()

    assert list(map(found_ids, match_excerpts(10))) == [[n] for n in range(41)]
    assert (
        0
        < min(m["retrieval_score"] for [m] in match_excerpts(10))
        < index.rules.min_score
    )
    assert not any(match_excerpts(9))


def test_excerpt_without_rare_terms_matches_below_retrieval_threshold(spark):
    rows = [(n, f"a b c {n}p {n}q d e f\n{n}r {n}s g h i", None) for n in range(5)]
    [index] = build_benchmark_indexes(make_df(spark, ITEMS_SCHEMA, rows))
    [matches] = index.matches(pa.array(["a b c x x d e f x x g h i"])).to_pylist()
    assert found_ids(matches) == list(range(5))
    assert all(match["retrieval_score"] < index.rules.min_score for match in matches)


def test_handles_empty_documents_or_benchmark(spark):
    docs_df = documents(spark, ITEM_TEXTS[:1])
    items_df = make_df(spark, ITEMS_SCHEMA, [(0, ITEM_TEXTS[0], None)])
    result_df = detect_contamination(docs_df.union(docs_df), items_df.limit(0))
    assert to_multiset(result_df, "contaminated") == {(False,): 2}
    assert detect_contamination(docs_df.limit(0), items_df).isEmpty()


def test_completion_items_use_last_quarter_of_text_as_answer(spark):
    items_df = make_df(
        spark, "item_id long, text string", [(1, "a b\nc d e f g h"), (2, None)]
    )
    assert sorted(listed(to_completion_items(items_df))) == [
        (1, "a b c d e f", "g h"),
        (2, "", ""),
    ]
