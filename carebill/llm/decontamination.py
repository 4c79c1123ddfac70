"""Detect benchmark contamination in training documents.

Questions and answers are indexed separately with BM25 weights. Each document passage is used as a
query, block-max WAND retrieves all items above a score threshold, and each hit is verified by its
question and answer overlap near that passage. Case, punctuation and whitespace are ignored.

A quote can pass verification with any score, as it may omit the item's rare words. A lossless
n-gram filter therefore selects each document's candidate items. Documents without candidates are
skipped, and candidates not confirmed by retrieval are also verified against the other passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    ceil,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_type

from carebill.llm.arrays import (
    RaggedArray,
    SparseVectors,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    ranges,
    spans,
)
from carebill.llm.block_max import BlockMaxIndex
from carebill.llm.frames import attach, apply_text_udf, sanitize_text
from carebill.llm.words import WordSpans, ngrams
from carebill.operators.ordering import running_sums
from carebill.runtime import materialize

# Passages are sliding windows of 2 * STRIDE words. Questions and answers are indexed in segments
# of at most STRIDE words, so each segment of a quoted item is fully contained in some passage.
STRIDE = 64

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75

# An item word counts as matched if it is in an n-gram of this size that also occurs in the document.
OVERLAP_NGRAM_SIZE = 3

# Target bytes of item text per broadcast index.
INDEX_BYTES = 8 * 1024 * 1024

# The filter processes texts in batches with about this many n-gram matches, to bound memory use.
_MAX_SHARED_NGRAMS = 2**20

_BLOCK_SIZE = 8
_SCORE_DECIMALS = 9
_LOW_32_BITS_MASK = 2**32 - 1
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "passage_start": pa.int64(),
            "retrieval_score": pa.float64(),
            "question_overlap": pa.float64(),
            "answer_overlap": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for deciding that a document contains a benchmark item.

    A question or answer is present if at least ``min_overlap`` of its words match. The parts that
    are present must match ``min_words`` words in total, since fewer could match by chance.
    A match of any ``run_words`` consecutive words of the item is sufficient on its own.

    A question or answer is retrieved once a passage reaches ``min_score`` of the BM25 score of its
    own text. This only determines which passages are verified first and never excludes an item.
    """

    min_score: float = 0.4
    min_overlap: float = 0.6
    min_words: int = 8
    run_words: int = 10


@dataclass(frozen=True)
class _BenchmarkStats:
    """Benchmark-wide statistics: segments per term (``holders``), total segments and total words."""

    holders: pd.Series
    n_segments: int
    n_words: int

    def bm25_shares(self, terms: pd.Index, term_counts: SparseVectors) -> SparseVectors:
        """Return BM25 weights, normalized so that a query with all terms of a segment scores 1."""
        doc_freqs = self.holders.loc[terms].to_numpy()[term_counts.terms]
        idf = np.log1p((self.n_segments - doc_freqs + 0.5) / (doc_freqs + 0.5))
        relative_length = (
            term_counts.row_sums(term_counts.weights)
            * self.n_segments
            / max(self.n_words, 1)
        )
        saturation = term_counts.weights + K1 * (1 - B + B * relative_length)
        weights = idf * term_counts.weights * (K1 + 1) / saturation
        return term_counts.weighted(weights / term_counts.row_sums(weights))


class _ItemSegments:
    """Questions and answers split evenly into segments of up to ``STRIDE`` words, with term counts."""

    def __init__(self, texts: pa.Array) -> None:
        self.parts = parts = WordSpans.of_letters(
            pc.split_pattern(texts, "\n").flatten()
        ).hashes()
        self.items = RaggedArray(parts.values, parts.bounds[::2])
        term_ids, terms = pd.factorize(parts.values)
        self.terms = pd.Index(terms)
        segments_per_part = -(-parts.sizes // STRIDE)
        part_ids = parts.rows
        offsets = sizes_to_offsets(segments_per_part)
        self.of_item = RaggedArray(np.arange(offsets[-1]), offsets[::2])
        segment_in_part = (
            ranges(0, parts.sizes)
            * segments_per_part[part_ids]
            // parts.sizes[part_ids]
        )
        self.counts = SparseVectors.of_counts(
            offsets[part_ids] + segment_in_part, term_ids, offsets[-1]
        )

    def described(self) -> pa.StructArray:
        """Return each item's segment count, word count and terms (once per containing segment)."""
        sizes = np.bincount(
            self.of_item.rows[self.counts.rows], minlength=len(self.items)
        )
        terms = to_list_array(pa.array(self.terms.to_numpy()[self.counts.terms]), sizes)
        return to_struct_array(
            n_segments=self.of_item.sizes, n_words=self.items.sizes, terms=terms
        )


class _OverlapFilter:
    """Positional index of item n-grams that gives an upper bound on the verified overlap."""

    def __init__(self, parts: RaggedArray, rules: ContaminationRules) -> None:
        self.rules = rules
        self.part_of_word = parts.rows
        self.sizes = parts.sizes
        # Very low word thresholds can be met without ``OVERLAP_NGRAM_SIZE`` consecutive words.
        use_unigrams = min(rules.min_words, rules.run_words) <= 2 * (
            OVERLAP_NGRAM_SIZE - 1
        )
        self.width = 1 if use_unigrams else OVERLAP_NGRAM_SIZE
        ngram_ids, unique_ngrams = pd.factorize(ngrams(parts.values, self.width))
        self.ngrams = pd.Index(unique_ngrams)
        self.places = RaggedArray.of_sizes(
            np.argsort(ngram_ids), np.bincount(ngram_ids)
        )

    def candidates(self, words: RaggedArray) -> Iterator[tuple[int, int]]:
        """Yield candidate (text, item) pairs, a superset of those that pass verification."""
        ngram_ids = self.ngrams.get_indexer(ngrams(words.values, self.width))
        in_vocab = np.flatnonzero(ngram_ids >= 0)
        shared = SparseVectors.of_counts(
            words.rows[in_vocab], ngram_ids[in_vocab], len(words)
        )
        n_postings = self.places.sizes
        costs = np.bincount(shared.rows, n_postings[shared.terms], len(words))
        for start, stop in spans(costs, _MAX_SHARED_NGRAMS):
            batch = shared.between(start, stop)
            counts = n_postings[batch.terms]
            positions = self.places.values[
                ranges(self.places.bounds[batch.terms], counts)
            ]
            hit_keys = np.sort(np.repeat(batch.rows + start, counts) << 32 | positions)
            pairs = np.union1d(self._with_runs(hit_keys), self._with_parts(hit_keys))
            yield from zip(
                (pairs >> 32).tolist(),
                (pairs & _LOW_32_BITS_MASK).tolist(),
                strict=True,
            )

    def _with_runs(self, hit_keys: np.ndarray) -> np.ndarray:
        """Return the pairs whose text has every n-gram of some ``run_words``-word run of the item."""
        lag = self.rules.run_words - self.width
        run_ends = hit_keys[lag:]
        run_ends = run_ends[run_ends - hit_keys[: len(run_ends)] == lag]
        return (
            run_ends & ~_LOW_32_BITS_MASK
            | self.part_of_word[run_ends & _LOW_32_BITS_MASK] // 2
        )

    def _with_parts(self, hit_keys: np.ndarray) -> np.ndarray:
        """Return the pairs that may reach ``min_words``. Parts shorter than an n-gram count as matched."""
        word_keys = np.unique(hit_keys[:, None] + np.arange(self.width))
        part_keys = (
            word_keys & ~_LOW_32_BITS_MASK
            | self.part_of_word[word_keys & _LOW_32_BITS_MASK]
        )
        part_keys, n_matched = np.unique(part_keys, return_counts=True)
        part_ids = part_keys & _LOW_32_BITS_MASK
        other_sizes = self.sizes[part_ids ^ 1]
        is_present = n_matched >= self.rules.min_overlap * self.sizes[part_ids]
        pairs, pair_ids = np.unique(
            part_keys & ~_LOW_32_BITS_MASK | part_ids // 2, return_inverse=True
        )
        max_matched = np.bincount(
            pair_ids, n_matched * is_present + other_sizes * (other_sizes < self.width)
        )
        return pairs[max_matched >= self.rules.min_words]


class BenchmarkIndex:
    """Search index over a shard of benchmark items."""

    def __init__(
        self, items: pa.Table, stats: _BenchmarkStats, rules: ContaminationRules
    ) -> None:
        self.rules = rules
        self.ids = items["item_id"].to_pylist()
        segments = _ItemSegments(items["text"].combine_chunks())
        self.items = segments.items
        self.parts = segments.parts
        self.terms = segments.terms
        self.segments = segments.of_item
        self.filter = _OverlapFilter(segments.parts, rules)
        self.shares = stats.bm25_shares(self.terms, segments.counts)
        self.index = BlockMaxIndex(self.shares, len(self.terms), _BLOCK_SIZE)

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return each text's verified items in id order, each at its best-scoring verified passage."""
        words = WordSpans.of_letters(texts).hashes()
        pending = set(self.filter.candidates(words))
        has_candidates = np.isin(np.arange(len(words)), [row for row, _ in pending])
        starts, passages = self._passages(words.heads(words.sizes * has_candidates))
        hits = self.index.above(passages, self.rules.min_score)
        hits = hits.take(np.lexsort((hits.query, -hits.score)))
        results = [{} for _ in range(len(texts))]

        def record_if_verified(row: int, item: int, start: int, score: float) -> None:
            if (row, item) in pending and (
                overlaps := self._verify(item, words[row], start)
            ):
                results[row][item] = (self.ids[item], start, score, *overlaps)
                pending.remove((row, item))

        for hit in zip(
            starts.rows[hits.query],
            self.segments.rows[hits.entry],
            starts.values[hits.query],
            hits.score,
            strict=True,
        ):
            record_if_verified(*hit)
        for row, item in list(pending):
            scores = self._scores(item, passages.between(*starts.bounds[row : row + 2]))
            nearby = self._near_shared_ngrams(item, words[row], starts[row])
            for passage in nearby[np.argsort(-scores[nearby], kind="stable")]:
                record_if_verified(row, item, starts[row][passage], scores[passage])
        return pa.array(
            [[by_item[item] for item in sorted(by_item)] for by_item in results],
            _MATCHES_TYPE,
        )

    def _passages(self, words: RaggedArray) -> tuple[RaggedArray, SparseVectors]:
        """Return the start offsets of each text's passages and the indexed terms in each passage."""
        n_passages = np.maximum(-(-words.sizes // STRIDE) - 1, 1)
        starts = RaggedArray.of_sizes(ranges(0, n_passages) * STRIDE, n_passages)
        term_ids = self.terms.get_indexer(words.values)
        in_vocab = np.flatnonzero(term_ids >= 0)
        rows = words.rows[in_vocab]
        stride_idx = (in_vocab - words.bounds[rows]) // STRIDE
        passage_ids = starts.bounds[rows] + np.clip(
            [stride_idx - 1, stride_idx], 0, n_passages[rows] - 1
        )
        passages = SparseVectors.of_counts(
            passage_ids.ravel(), np.tile(term_ids[in_vocab], 2), n_passages.sum()
        )
        return starts, passages.weighted(np.ones(len(passages.rows)))

    def _scores(self, item: int, passages: SparseVectors) -> np.ndarray:
        """Return each passage's maximum score over the item's segments."""
        max_scores = np.zeros(passages.size)
        for segment in self.segments[item]:
            segment_vector = self.shares.between(segment, segment + 1)
            matched = passages.where(np.isin(passages.terms, segment_vector.terms))
            weights = segment_vector.weights[
                np.searchsorted(segment_vector.terms, matched.terms)
            ]
            max_scores = np.maximum(
                max_scores, np.bincount(matched.rows, weights, passages.size)
            )
        return max_scores.round(_SCORE_DECIMALS)

    def _near_shared_ngrams(
        self, item: int, words: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return the passages whose verification window contains one of the item's n-grams."""
        ngram_size = self.filter.width
        margin = len(self.items[item])
        positions = np.flatnonzero(
            np.isin(ngrams(words, ngram_size), ngrams(self.items[item], ngram_size))
        )
        left, right = np.searchsorted(
            positions, [starts - margin, starts + 2 * STRIDE + margin]
        )
        return np.flatnonzero(left < right)

    def _verify(
        self, item: int, words: np.ndarray, start: int
    ) -> list[float | None] | None:
        """Return the question and answer overlaps around a passage, or None if verification fails."""
        item_words = self.items[item]
        parts = (self.parts[2 * item], self.parts[2 * item + 1])
        margin = len(item_words)
        run_length = self.rules.run_words
        window = words[max(start - margin, 0) : start + 2 * STRIDE + margin]
        counts = [(_count_overlapping_words(part, window), len(part)) for part in parts]
        total_matched = sum(
            matched
            for matched, size in counts
            if matched >= self.rules.min_overlap * size
        )
        meets_min_words = total_matched >= self.rules.min_words
        if not (
            meets_min_words
            or np.isin(ngrams(item_words, run_length), ngrams(window, run_length)).any()
        ):
            return None
        return [matched / size if size else None for matched, size in counts]


def to_completion_items(items: DataFrame) -> DataFrame:
    """Split each ``text`` into a question and an answer, the answer being its last quarter of words."""
    words = regexp_extract_all(sanitize_text(), lit(r"\S+"), 0)
    question_length = ceil(F.size(words) * 0.75).cast("int")
    return items.select(
        "item_id",
        array_join(F.slice(words, 1, question_length), " ").alias("question"),
        array_join(F.slice(words, question_length + 1, F.size(words)), " ").alias(
            "answer"
        ),
    )


def build_benchmark_indexes(
    items: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    index_bytes: int = INDEX_BYTES,
) -> Iterator[BenchmarkIndex]:
    """Yield one or more index shards, each with up to ``index_bytes`` of item text plus one item.

    Term statistics are computed over all items, so sharding does not affect scores.
    """
    text_cols = [sanitize_text(name).alias(name) for name in ("question", "answer")]
    items = items.select(col("item_id").cast("long"), *text_cols).distinct()
    sort_cols = items.columns
    text_bytes = octet_length("text")
    # An item's text has two lines: the question and the answer.
    lines = (translate(name, "\n", " ") for name in ("question", "answer"))
    items = items.withColumn("text", concat_ws("\n", *lines))
    sharded_df = running_sums(items, [], sort_cols, {"end": text_bytes})
    sharded_df = sharded_df.withColumn(
        "part", floor((col("end") - text_bytes) / index_bytes)
    )
    schema = "n_segments long, n_words long, terms array<long>"
    item_stats = apply_text_udf(
        items.sparkSession, lambda texts: _ItemSegments(texts).described(), schema
    )
    items = materialize(
        attach(sharded_df, item_stats, ["n_segments", "n_words", "terms"])
    )

    totals = items.agg(F.max("part"), F.sum("n_segments"), F.sum("n_words")).first()
    last_shard, n_segments, n_words = (total or 0 for total in totals)
    terms_df = materialize(
        items.select("part", explode("terms").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("holders"), collect_set("part").alias("parts"))
    )
    for shard in range(last_shard + 1):
        shard_terms = (
            terms_df.where(array_contains("parts", shard)).drop("parts").toArrow()
        )
        doc_freqs = pd.Series(
            shard_terms["holders"].to_numpy(), shard_terms["term"].to_numpy()
        )
        shard_items = (
            items.where(col("part") == shard).drop("terms").toArrow().sort_by("end")
        )
        yield BenchmarkIndex(
            shard_items, _BenchmarkStats(doc_freqs, n_segments, n_words), rules
        )


def detect_contamination(
    docs: DataFrame,
    items: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add ``matches``, the benchmark items found anywhere in the text, and a ``contaminated`` flag.

    ``items`` has ``item_id``, ``question`` and ``answer``. Each match contains the item id, the
    word offset of its passage, the retrieval score and both overlaps (null for an empty part).
    ``index_bytes`` limits the size of a broadcast index. A larger benchmark takes several passes
    over the documents and gives the same result.

    Every row of ``docs`` is kept and evaluated on its text alone; null text is treated as empty and
    uncontaminated. Duplicate items count once, identical items with different ids are all reported,
    and ties between passages go to the first. If ``items`` is empty, no document is flagged.
    Existing ``matches`` and ``contaminated`` columns are replaced.
    """
    docs = docs.withColumn("matches", array().cast(from_arrow_type(_MATCHES_TYPE)))
    for shard, index in enumerate(build_benchmark_indexes(items, rules, index_bytes)):
        matches = concat("matches", _build_matches_column(docs.sparkSession, index))
        docs = attach(
            materialize(docs) if shard else docs, struct(matches), ["matches"]
        )
    return docs.withColumn("contaminated", F.size("matches") > 0)


def _build_matches_column(spark: SparkSession, index: BenchmarkIndex) -> Column:
    broadcast_index = spark.sparkContext.broadcast(index)
    return_type = from_arrow_type(_MATCHES_TYPE).simpleString()
    return apply_text_udf(
        spark, lambda texts: broadcast_index.value.matches(texts), return_type
    )


def _count_overlapping_words(part: np.ndarray, window: np.ndarray) -> int:
    ngram_size = min(OVERLAP_NGRAM_SIZE, len(part))
    if not ngram_size:
        return 0
    is_matched = np.isin(ngrams(part, ngram_size), ngrams(window, ngram_size))
    return np.count_nonzero(np.convolve(is_matched, np.ones(ngram_size)))
