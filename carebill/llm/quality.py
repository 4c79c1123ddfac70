"""Quality filtering in pure Spark SQL: heuristic rules and a likelihood ratio against trusted text.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets is fitted on the
trusted documents and another on the whole raw corpus (Xie et al., "Data Selection for Language
Models via Importance Resampling", NeurIPS 2023). A fixed threshold replaces resampling.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    from_json,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from carebill.llm.frames import attach, flag_listed_ids, sanitize_text

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOL_PATTERN = "[#*$%&|<>]"

# Log ratios are stored as fixed-point integers (thousandths of a nat) so that sums are exact.
_LOG_RATIO_SCALE = 1000
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "log_ratio",
)


def fit_log_ratios(
    docs: DataFrame, trusted: DataFrame, buckets: int = 2**15, prior: float = 2.0
) -> list[int]:
    """Return each bucket's log ratio of its probability in trusted text to that in all ``docs``.

    Raw counts cover every row; trusted counts cover the rows whose ``doc_id`` is in ``trusted``.
    Only one pair of counts per bucket is collected to the driver. Raw counts are scaled to the
    trusted total and both are smoothed by adding ``prior``, so a log ratio is near 0 for sparse
    buckets, and 0 everywhere if there is no trusted text. ``buckets`` must be a power of two.
    """
    ngrams = _bind_once(
        _hash_words(_split_words()),
        lambda unigrams: concat(unigrams, _double_window_hashes(unigrams, 1)),
    )
    counts = (
        flag_listed_ids(docs, trusted)
        .select("listed", explode(ngrams).alias("ngram"))
        .groupBy(_bucket_index(col("ngram"), buckets).alias("bucket"))
        .agg(count_if("listed").alias("trusted"), F.count("*").alias("raw"))
        .collect()
    )
    n_trusted, n_raw = (sum(row[name] for row in counts) for name in ("trusted", "raw"))
    log_ratios = [0] * buckets
    for bucket, trusted_count, raw_count in counts:
        ratio = (trusted_count + prior) / (raw_count * n_trusted / n_raw + prior)
        log_ratios[bucket] = round(_LOG_RATIO_SCALE * log(ratio))
    return log_ratios


def evaluate_quality(
    docs: DataFrame, log_ratios: Sequence[int], threshold: float = -0.1
) -> DataFrame:
    """Add full-text quality metrics and filter flags. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (see ``SYMBOL_PATTERN``)
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by 8-grams that occur more than once, by 64-bit hash
    - ``log_ratio``: the mean log-likelihood ratio of the unigrams and bigrams, in nats
    - ``base_failed``: fewer than ``MIN_WORDS`` words, or over ``MAX_REPEAT_PERCENT`` repeated
    - ``kept``: not ``base_failed``, and ``log_ratio`` is at or above ``threshold``

    Every row is returned and scored on its text alone, so duplicate rows get the same result. A
    null or empty text gets 0 for every metric and fails. Existing columns with these names are
    overwritten, and empty input gives an empty result.
    """
    # Use a single JSON literal, because F.lit on a list would make one JVM call per bucket.
    ratio_lookup = from_json(lit(json.dumps(list(log_ratios))), "array<long>")
    lines = F.filter(split(sanitize_text(), "\n"), lambda line: line.rlike(r"\S"))

    def sum_log_ratios(ngrams: Column) -> Column:
        return _array_sum(
            ngrams, lambda ngram: ratio_lookup[_bucket_index(ngram, len(log_ratios))]
        )

    def compute_metrics(words: Column, unigrams: Column, bigrams: Column) -> Column:
        eight_grams = _bind_once(
            _double_window_hashes(bigrams, 2),
            lambda four_grams: _double_window_hashes(four_grams, 4),
        )
        counts = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(sanitize_text(), lit(SYMBOL_PATTERN)),
            _bind_once(lines, _count_duplicates),
            _bind_once(eight_grams, _count_repeated_ngram_words),
        )
        n_ngrams = greatest(size(unigrams) + size(bigrams), lit(1))
        mean_log_ratio = (
            (sum_log_ratios(unigrams) + sum_log_ratios(bigrams))
            / _LOG_RATIO_SCALE
            / n_ngrams
        )
        return struct(*(count.cast("long") for count in counts), mean_log_ratio)

    def metrics_from_words(words: Column) -> Column:
        def metrics_from_unigrams(unigrams: Column) -> Column:
            return _bind_once(
                _double_window_hashes(unigrams, 1),
                lambda bigrams: compute_metrics(words, unigrams, bigrams),
            )

        return _bind_once(_hash_words(words), metrics_from_unigrams)

    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return attach(
        docs, _bind_once(_split_words(), metrics_from_words), _METRIC_COLUMNS
    ).withColumns(
        {"base_failed": failed, "kept": ~failed & (col("log_ratio") >= threshold)}
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _array_sum(values: Column, func: Callable[[Column], Column]) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + func(x))


def _split_words() -> Column:
    """Split the text into words. A single-character split is much faster than regex extraction."""
    return array_remove(
        split(regexp_replace(sanitize_text(), r"[\t-\r]", " "), " "), ""
    )


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _bucket_index(ngram: Column, buckets: int) -> Column:
    if buckets < 1 or buckets.bit_count() != 1:
        raise ValueError(
            f"The number of buckets must be a power of two, which {buckets} is not"
        )
    return ngram.bitwiseAND(buckets - 1)


def _zip_with_offset(
    values: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each element with the one ``offset`` positions later, where one exists."""
    count = greatest(size(values) - offset, lit(0))
    return zip_with(
        F.slice(values, 1, count), F.slice(values, offset + 1, count), combine
    )


def _double_window_hashes(window_hashes: Column, width: int) -> Column:
    """Combine the hashes of all ``width``-word windows into hashes of windows twice as wide."""
    return _zip_with_offset(
        window_hashes, width, lambda left, right: xxhash64(left, right)
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_ngram_words(eights: Column) -> Column:
    """Count the words covered by repeated 8-grams, given the 8-gram hashes in ``eights``.

    Sorting makes equal hashes adjacent. Each occurrence then contributes its words up to the start
    of the next repeated 8-gram, so overlaps are counted once.
    """

    def starts_if_equal(left: Column, right: Column) -> Column:
        return when(
            left["window"] == right["window"], array(left["start"], right["start"])
        )

    indexed = transform(
        eights, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
    )
    duplicate_pairs = _bind_once(
        sort_array(indexed),
        lambda ordered: _zip_with_offset(ordered, 1, starts_if_equal),
    )
    starts = sort_array(flatten(array_compact(duplicate_pairs)))
    gaps = _bind_once(
        starts,
        lambda ordered: _zip_with_offset(
            ordered, 1, lambda start, next_start: next_start - start
        ),
    )
    n_covered = 8 + _array_sum(gaps, lambda gap: least(gap, lit(8)))
    return when(_count_duplicates(eights) == 0, 0).otherwise(n_covered)
