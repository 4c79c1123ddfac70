"""k-nearest-neighbour toxicity classifier that returns the nearest labelled examples as evidence.

A single insult barely affects cosine similarity over all the words of a long text, so the TF-IDF
vocabulary is restricted to words that are significantly more common in toxic examples (Yang and
Pedersen, "A Comparative Study on Feature Selection in Text Categorization", ICML 1997). Neighbour
search in that space is exact, and non-toxic examples that use the same terms lower the score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    greatest,
    lit,
    log,
    size,
    xxhash64,
)

from carebill.llm.arrays import (
    RaggedArray,
    SparseVectors,
    to_list_array,
    to_struct_array,
)
from carebill.llm.block_max import BlockMaxIndex, SearchHits
from carebill.llm.frames import (
    attach,
    map_document_slices,
    apply_text_udf,
    sanitize_text,
)
from carebill.llm.words import WordSpans
from carebill.runtime import materialize, scratch_scope

# Minimum ratio of a term's rate in toxic examples to its rate in non-toxic ones. With enough
# examples, a significance test alone would admit common words with almost no predictive value.
MIN_LIFT = 8

# Each neighbour's vote is weighted by its cosine similarity raised to VOTE_POWER. A constant
# non-toxic vote acts as a prior, so that a few distant neighbours cannot determine the result.
VOTE_POWER = 2
NON_TOXIC_VOTE_WEIGHT = 0.5

NUM_EVIDENCE_EXAMPLES = 3
_BLOCK_SIZE = 32
_RESULT_SCHEMA = "score double, evidence array<struct<example_id: long, similarity: double, toxic: int>>"


class ToxicityModel:
    """An index of labelled examples, with Platt scaling to convert their votes to probabilities."""

    def __init__(
        self, terms: pd.Index, idf: np.ndarray, examples: pa.Table, neighbours: int
    ):
        self.terms = terms
        self.idf = idf
        self.neighbours = neighbours
        self.ids = examples["doc_id"].to_numpy()
        self.toxic = examples["label"].to_numpy()
        term_ids, counts = (
            RaggedArray.from_arrow(examples[name]) for name in ("terms", "counts")
        )
        vectors = self._unit(
            SparseVectors(term_ids.rows, term_ids.values, counts.values, len(term_ids))
        )
        self.index = BlockMaxIndex(vectors, len(terms), _BLOCK_SIZE)

        hits = self.index.nearest(vectors, neighbours + 1)
        non_self_hits = hits.take(hits.query != hits.entry).best(neighbours)
        self.slope, self.intercept = _fit_platt_scaling(
            self._votes(non_self_hits, vectors.size), self.toxic
        )

    def vectors(self, texts: pa.Array) -> SparseVectors:
        """Return L2-normalized TF-IDF vectors, empty for texts without a vocabulary term."""
        return self._unit(_count_terms(texts, self.terms))

    def judge(self, texts: pa.Array) -> pa.StructArray:
        hits = self.index.nearest(self.vectors(texts), self.neighbours)
        top_hits = hits.best(NUM_EVIDENCE_EXAMPLES)
        evidence = to_struct_array(
            example_id=self.ids[top_hits.entry],
            similarity=top_hits.score,
            toxic=self.toxic[top_hits.entry],
        )
        return to_struct_array(
            score=_sigmoid(self.slope * self._votes(hits, len(texts)) + self.intercept),
            evidence=to_list_array(
                evidence, np.bincount(top_hits.query, minlength=len(texts))
            ),
        )

    def _unit(self, counts: SparseVectors) -> SparseVectors:
        counts = counts.where(self.idf[counts.terms] > 0)
        weights = (1 + np.log(counts.weights)) * self.idf[counts.terms]
        return counts.weighted(weights / np.sqrt(counts.row_sums(weights**2)))

    def _votes(self, hits: SearchHits, num_queries: int) -> np.ndarray:
        weights = hits.score**VOTE_POWER
        toxic_votes = np.bincount(
            hits.query, weights * self.toxic[hits.entry], num_queries
        )
        return toxic_votes / (
            np.bincount(hits.query, weights, num_queries) + NON_TOXIC_VOTE_WEIGHT
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    min_significance: float = 15.0,
    max_examples: int = 20_000,
    max_terms: int = 4096,
    max_postings: int = 2_000_000,
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1, ignoring the rest.

    The model is collected and broadcast, so three parameters bound its size. It uses a sample of
    at most ``max_examples`` labelled texts, truncated if their postings exceed ``max_postings``,
    and the top ``max_terms`` terms whose G statistic reaches ``min_significance`` (15 is
    p = 0.0001). In a large vocabulary some terms reach that by chance, so a term is high-confidence
    only at twice the threshold. Any other term is dropped as redundant if a single high-confidence
    term occurs in all of its toxic examples.

    Identical texts are deduplicated into one example, which is toxic if any of their labels is.
    Scores are calibrated by Platt scaling on the examples' leave-one-out votes.
    """
    sample = (
        labels.select("doc_id", col("toxic").cast("int").alias("label"))
        .where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    with scratch_scope():
        examples = materialize(
            docs.select("doc_id", sanitize_text().alias("text"))
            .join(broadcast(sample), "doc_id")
            .groupBy("text")
            .agg(
                F.min("doc_id").cast("long").alias("doc_id"),
                F.max("label").alias("label"),
            )
        )
        terms, idf, is_confident = _select_discriminative_terms(
            examples, min_significance, max_terms
        )
        term_counts = _counted(examples, terms, max_examples, max_postings)
    weights = idf * (is_confident | ~_find_redundant_terms(term_counts, is_confident))
    return ToxicityModel(terms, weights, term_counts, neighbours)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1), ``evidence`` (the nearest examples) and ``predicted`` (0 or 1).

    Scoring depends only on the full ``text``, so all rows are preserved and identical texts get
    the same score. A null or empty text, or one without a vocabulary term, gets no evidence and
    the score of a unanimous non-toxic vote, which is 0 if no example was toxic. Similarity ties
    are broken by a hash of the example text. Existing columns with the three output names are
    overwritten, and an empty input gives an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    result = apply_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.judge(texts),
        _RESULT_SCHEMA,
    )
    scored = attach(docs, result, ["score", "evidence"])
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _count_terms(texts: pa.Array, terms: pd.Index) -> SparseVectors:
    words = WordSpans.of_letters(texts).hashes()
    term_ids = terms.get_indexer(words.values)
    return SparseVectors.of_counts(
        words.rows[term_ids >= 0], term_ids[term_ids >= 0], len(texts)
    )


def _count_document_frequencies(examples: pa.RecordBatch) -> pa.RecordBatch:
    """Return each term's document frequency in the batch, overall and among toxic examples."""
    words = WordSpans.of_letters(examples["text"]).hashes()
    term_ids, terms = pd.factorize(words.values)
    term_counts = SparseVectors.of_counts(words.rows, term_ids, len(examples))
    toxic_term_ids = term_counts.terms[
        examples["label"].to_numpy()[term_counts.rows] == 1
    ]
    doc_freqs = (
        np.bincount(ids, minlength=len(terms))
        for ids in (term_counts.terms, toxic_term_ids)
    )
    return pa.record_batch([terms, *doc_freqs], ["term", "holders", "toxic"])


def _select_discriminative_terms(
    examples: DataFrame, min_significance: float, max_terms: int
) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    """Return the terms associated with toxic examples, their IDF, and a high-confidence mask."""
    total, total_toxic = examples.agg(F.count("*"), count_if(col("label") == 1)).first()
    doc_freq = col("holders")
    toxic_freq = col("toxic")
    significance = 2 * (
        _log_likelihood(toxic_freq, doc_freq)
        + _log_likelihood(total_toxic - toxic_freq, total - doc_freq)
        - _log_likelihood(lit(total_toxic), lit(total))
    )
    meets_min_lift = (
        toxic_freq * (total - total_toxic)
        >= MIN_LIFT * (doc_freq - toxic_freq) * total_toxic
    )
    selected = (
        map_document_slices(
            examples, _count_document_frequencies, "term long, holders long, toxic long"
        )
        .groupBy("term")
        .agg(F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic"))
        .where(meets_min_lift & (significance >= min_significance))
        .withColumn("sure", significance >= 2 * min_significance)
        .orderBy(significance.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    idf = 1 + np.log((1 + total) / (1 + selected["holders"].to_numpy()))
    return pd.Index(selected["term"].to_numpy()), idf, selected["sure"].to_numpy()


def _find_redundant_terms(examples: pa.Table, is_confident: np.ndarray) -> np.ndarray:
    """Flag terms whose toxic examples all share a high-confidence term, using bitset intersection."""
    cooccurrence_masks = [
        sum(1 << term for term in np.flatnonzero(is_confident).tolist())
    ] * len(is_confident)
    for terms in (
        examples["terms"].filter(examples["label"].to_numpy() == 1).to_pylist()
    ):
        example_mask = sum(1 << term for term in terms)
        for term in terms:
            cooccurrence_masks[term] &= example_mask
    return np.array([mask != 0 for mask in cooccurrence_masks], bool)


def _log_likelihood(toxic: Column, total: Column) -> Column:
    """Return the maximized Bernoulli log-likelihood of ``toxic`` positives in ``total`` examples."""
    toxic_part, non_toxic_part, total_part = (
        count * log(greatest(count, lit(1))) for count in (toxic, total - toxic, total)
    )
    return toxic_part + non_toxic_part - total_part


def _counted(
    examples: DataFrame, terms: pd.Index, max_examples: int, max_postings: int
) -> pa.Table:
    """Collect term counts for as many examples as the size limits allow.

    Rows are sorted so that similar examples are adjacent, which keeps block-max bounds tight.
    """

    def count_batch_terms(texts: pa.Array) -> pa.StructArray:
        counts = _count_terms(texts, terms)
        sizes = np.bincount(counts.rows, minlength=counts.size)
        return to_struct_array(
            terms=to_list_array(pa.array(counts.terms), sizes),
            counts=to_list_array(pa.array(counts.weights), sizes),
        )

    counts = apply_text_udf(
        examples.sparkSession,
        count_batch_terms,
        "terms array<long>, counts array<double>",
    )
    hashed = examples.withColumn("draw", xxhash64("text"))
    term_counts = materialize(attach(hashed, counts, ["terms", "counts"]).drop("text"))
    sizes = (
        term_counts.select("draw", size("terms").alias("size"))
        .orderBy("draw")
        .limit(max_examples + 1)
    )
    text_hashes, sizes = (column.to_numpy() for column in sizes.toArrow().columns)
    sample_size = min(
        np.searchsorted(np.cumsum(sizes), max_postings, "right"), max_examples
    )
    if sample_size < len(text_hashes):
        term_counts = term_counts.where(col("draw") < int(text_hashes[sample_size]))
    return term_counts.orderBy("terms", "counts", "draw").limit(max_examples).toArrow()


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic curve's slope and intercept by Newton's method on Platt's smoothed labels."""
    num_toxic = labels.sum()
    num_non_toxic = (1 - labels).sum()
    if not num_toxic:
        return 0.0, -np.inf
    targets = np.where(
        labels == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_non_toxic + 2)
    )
    inputs = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(inputs @ coefficients)
        hessian = inputs.T @ (inputs * (probs * (1 - probs))[:, None]) + 1e-6 * np.eye(
            2
        )
        coefficients -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
