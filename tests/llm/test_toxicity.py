"""The insults are nonsense words used as synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from carebill.llm.toxicity import NUM_EVIDENCE_EXAMPLES, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    letter_words,
    generate_text,
)
from tests.support import to_multiset, make_df

INSULTS = ["blorf", "grumpkin", "snarg", "zibble"]
LABELS_SCHEMA = "doc_id long, toxic int"
N_TRAINING = 400


def make_text(seed):
    """Generate a text of a few hundred words, adding one to three insults for every fifth seed."""
    rng = random.Random(seed)
    insults = rng.choices(INSULTS, k=rng.randint(1, 3) * (seed % 5 == 0))
    return " ".join(
        [
            generate_text(seed, 200),
            *(f"{word.upper()}!" for word in insults),
            generate_text(-seed, 100),
        ]
    )


TEXTS = [make_text(n) for n in range(600)]


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(n, int(n % 5 == 0)) for n in range(N_TRAINING)]
    return make_df(
        spark,
        LABELS_SCHEMA,
        [*rows, *rows[:9], (0, 0), (1, None), (2, 7), (None, 1), (-1, 1)],
    )


@pytest.fixture(scope="module")
def model(spark, labels):
    return fit_toxicity(documents(spark, TEXTS), labels, min_significance=25)


@pytest.fixture(scope="module")
def scored(spark, model):
    return collect_by_id(score_toxicity(documents(spark, TEXTS), model))


def test_held_out_predictions_are_correct_and_calibrated(scored):
    held_out = range(N_TRAINING, len(TEXTS))
    assert [scored[n]["predicted"] for n in held_out] == [n % 5 == 0 for n in held_out]
    assert np.mean([(scored[n]["score"] - (n % 5 == 0)) ** 2 for n in held_out]) < 0.001


def test_evidence_matches_nearest_neighbors_by_tf_idf_cosine(scored):
    counts = np.array(
        [[words.count(w) for w in INSULTS] for words in map(letter_words, TEXTS)]
    )
    idf = 1 + np.log((1 + N_TRAINING) / (1 + (counts[:N_TRAINING] > 0).sum(axis=0)))
    vectors = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    for n, cosines in enumerate(vectors @ vectors[:N_TRAINING].T):
        expected = pytest.approx(
            sorted(cosines[cosines > 0], reverse=True)[:NUM_EVIDENCE_EXAMPLES]
        )
        assert [example["similarity"] for example in scored[n]["evidence"]] == expected
        assert [
            cosines[example["example_id"]] for example in scored[n]["evidence"]
        ] == expected


def test_flags_insult_at_end_of_long_text_but_not_edge_case_rows(spark, model):
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, f"{EDGE_CASE_TEXTS[-1]} snarg"])
    conflicting_df = docs_df.union(docs_df).withColumns(
        dict.fromkeys(["score", "predicted"], lit("extra"))
    )
    expected = [
        (n, int(n == len(EDGE_CASE_TEXTS))) for n in range(len(EDGE_CASE_TEXTS) + 1)
    ]
    assert to_multiset(
        score_toxicity(conflicting_df, model), "doc_id", "predicted"
    ) == to_multiset(expected * 2)
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


def test_model_respects_size_limits(spark, labels):
    docs_df = documents(spark, TEXTS)
    model = fit_toxicity(
        docs_df, labels, max_examples=300, max_terms=2, max_postings=20
    )
    postings = model.vectors(pa.array([TEXTS[n] for n in model.ids])).terms
    assert len(model.terms) == 2 and len(model.ids) < 300 and 19 <= len(postings) <= 20


def test_spuriously_correlated_word_is_not_scored_as_toxic(spark):
    texts = [f"text{n} {'snarg' * (n < 20)} {'teapot' * (n < 4)}" for n in range(150)]
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, int(n < 20)) for n in range(150)])
    model = fit_toxicity(documents(spark, texts), labels_df)
    benign_score, insult_score = (
        model.judge(pa.array(["teapot", "snarg"])).field("score").to_pylist()
    )
    assert benign_score < 0.1 < 0.9 < insult_score


def test_max_examples_is_enforced_with_duplicate_ids(spark, labels):
    docs_df = documents(spark, TEXTS).withColumn("doc_id", col("doc_id") % 5)
    model = fit_toxicity(docs_df, labels.where("doc_id < 5"), max_examples=50)
    assert len(model.ids) == 50


def test_model_without_training_examples_scores_zero(spark, labels):
    model = fit_toxicity(documents(spark, TEXTS[:5]), labels.limit(0))
    assert model.judge(pa.array(TEXTS[:1])).to_pylist() == [
        {"score": 0.0, "evidence": []}
    ]
