from collections import Counter
from math import log2

import pytest
from pyspark.sql.functions import col, lit

from carebill.llm.cross_entropy import cross_entropy_difference
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    letter_words,
    generate_text,
)
from tests.support import to_multiset, make_df


def brute_force_losses(texts, target_ids, order, prior):
    """Return each text's target and background loss from leave-one-out n-gram counts."""
    words = list(map(letter_words, texts))
    word_counts = Counter(word for n in target_ids for word in words[n])
    vocabulary = {word for word, count in word_counts.items() if count > 1}
    padded = [
        ["^"] * order + [w if w in vocabulary else "?" for w in row] + ["$"]
        for row in words
    ]
    windows = [
        [tuple(row[i : i + order]) for i in range(1, len(row) - order + 1)]
        for row in padded
    ]
    ngrams = [
        Counter(window[k:] for window in row for k in range(order)) for row in windows
    ]
    contexts = [
        Counter(window[k:-1] for window in row for k in range(order)) for row in windows
    ]

    def compute_losses(training_ids):
        all_ngrams, all_contexts = Counter(), Counter()
        for n in training_ids:
            all_ngrams.update(ngrams[n])
            all_contexts.update(contexts[n])
        weight = prior * all_contexts[()] / sum(len(windows[n]) for n in target_ids)
        for n, row in enumerate(windows):
            in_training, bits = n in training_ids, 0
            for window in row:
                probability = 1 / (len(vocabulary) + 2)
                for k in reversed(range(order)):
                    count = all_ngrams[window[k:]] - in_training * ngrams[n][window[k:]]
                    total = (
                        all_contexts[window[k:-1]]
                        - in_training * contexts[n][window[k:-1]]
                    )
                    probability = (count + weight * probability) / (total + weight)
                bits -= log2(probability)
            yield bits / len(row)

    return list(compute_losses(target_ids)), list(compute_losses(range(len(texts))))


@pytest.mark.parametrize(
    ("order", "sizes"),
    [(1, {}), (2, {"block_bytes": 20_000, "fan_in": 2}), (4, {"block_bytes": 50_000})],
)
def test_losses_match_brute_force(spark, order, sizes):
    texts = [*(generate_text(n, 10 * n) for n in range(60)), *EDGE_CASE_TEXTS]
    docs_df = documents(spark, texts)
    in_target = col("doc_id") % 3 == 0
    scored_df = cross_entropy_difference(docs_df, in_target, order, prior=5, **sizes)
    actual = collect_by_id(scored_df)
    target, background = brute_force_losses(texts, range(0, len(texts), 3), order, 5)
    for n, text in enumerate(texts):
        expected = (n, len(letter_words(text)) + 1, target[n], background[n])
        assert tuple(actual[n].values()) == pytest.approx(
            (*expected, target[n] - background[n])
        )


def test_supports_vocabulary_exceeding_16_bit_ids(spark):
    base_texts = [
        " ".join(f"w{n}" for n in range(start, 70_000, 7)) for start in range(7)
    ]
    texts = [*base_texts, *base_texts, "once", "w0 w7 w69999 once never"]
    docs_df = documents(spark, texts)
    in_target = col("doc_id") < 15
    actual = collect_by_id(cross_entropy_difference(docs_df, in_target, prior=5))
    for n, expected in enumerate(
        zip(*brute_force_losses(texts, range(15), 2, 5), strict=True)
    ):
        assert (
            actual[n]["target_loss"],
            actual[n]["background_loss"],
        ) == pytest.approx(expected)


def test_unseen_in_domain_texts_score_lower_than_out_of_domain_texts(spark):
    def make_templated_text(seed, template):
        return " ".join(
            template.format(word) for word in generate_text(seed, 40).split()
        )

    texts = [
        make_templated_text(n, "to the {}" if n < 80 else "the to {}")
        for n in range(160)
    ]
    actual = collect_by_id(
        cross_entropy_difference(documents(spark, texts), col("doc_id") < 40)
    )
    scores = [actual[n]["score"] for n in range(160)]
    assert max(scores[40:80]) < 0 < min(scores[80:])


def test_handles_null_and_duplicate_ids_empty_target_and_empty_input(spark):
    rows = [(None, "a b", None), (1, "a b", False), (1, "a b", None)]
    docs_df = make_df(spark, "doc_id long, text string, in_target boolean", rows)
    scored_df = cross_entropy_difference(
        docs_df.withColumn("score", lit("extra")), col("in_target")
    )
    assert to_multiset(scored_df, "doc_id", "n_tokens", "target_loss") == {
        (None, 3, 1.0): 1,
        (1, 3, 1.0): 2,
    }
    assert cross_entropy_difference(docs_df.limit(0), lit(True)).isEmpty()
