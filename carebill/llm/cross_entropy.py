"""Score documents by the cross-entropy difference between a target and a background model.

See Moore and Lewis, "Intelligent Selection of Language Model Training Data" (ACL 2010). Both are
word n-gram models that share the same vocabulary, order and Dirichlet smoothing.

Counts are exact, unpruned and never collected on a single node. Documents are packed into blocks,
and each block's distinct n-grams and local counts are hash-partitioned into buckets. Each bucket
returns the corpus totals, which the block uses to score its documents. An n-gram is therefore
shuffled once per block regardless of its frequency, in a packed array rather than as its own row.
The bucket of a frequent n-gram receives data from every block, so when there are many blocks, tree
aggregation over groups of blocks (bands) limits the fan-in.

The vocabulary also stays distributed. An initial exchange of unigram counts tells each block which
of its words occur at least twice in the target. Words and n-grams are keyed by 64-bit hashes.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from carebill.llm.arrays import (
    RaggedArray,
    to_list_array,
    sizes_to_offsets,
    ranges,
    find_run_starts,
    splitmix64,
)
from carebill.llm.frames import map_document_slices, run_with_cleanup
from carebill.llm.words import WordSpans
from carebill.runtime import materialize

# Special tokens share the word hash space. All are nonzero so different n-gram orders stay distinct.
_START, _END, _UNKNOWN = 1, 2, 3

# Header of a compressed array: the element count and the byte width of the largest element.
_COMPRESSION_HEADER = struct.Struct("<IB")

_MODEL_NAMES = ("target", "background")

_BLOCKS_SCHEMA = (
    "ids array<long>, in_target array<boolean>, n_target long, n_all long, "
    "words binary, tokens binary"
)
_COUNTS_SCHEMA = (
    "block long, bucket long, ngrams binary, target binary, background binary"
)
_TOTALS_SCHEMA = "block long, bucket long, target binary, background binary"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, target_loss double, background_loss double"
)


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    order: int = 2,
    prior: float = 1000.0,
    block_bytes: int = 4 * 1024 * 1024,
    fan_in: int = 2**16,
) -> DataFrame:
    """Compute the Moore-Lewis cross-entropy difference for each input row.

    The output columns are ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and
    ``score``. Losses are in bits per token, and ``score`` is ``target_loss - background_loss``, so
    lower means more similar to the target.

    The target model is trained on rows where ``in_target`` is true, and the background model on
    all rows. The vocabulary has no size limit and contains every word that occurs at least twice
    in the target; all other words map to a single unknown token. Each context is smoothed with
    ``prior`` pseudo-counts from the next lower order. The background prior is scaled by relative
    corpus size so the two models are comparable. Scoring is leave-one-out: a document's own counts
    are excluded.

    Tokens are the lowercased words of the full text plus an end token, so null or empty text has
    one token. Duplicate rows and rows with null IDs are each counted and scored. With no target
    rows, every word is unknown and the target model is uniform. Other columns are ignored, and
    empty input produces an empty result.

    Each task holds about ``block_bytes`` of text or counts and aggregates at most about ``fan_in``
    blocks. Neither setting affects the results.
    """
    if not (order >= 1 and prior > 0):
        raise ValueError("order and prior must be positive")
    if block_bytes < 1 or fan_in < 2:
        raise ValueError("block_bytes must be positive and fan_in at least 2")
    docs = docs.select(
        col("doc_id").cast("long"),
        "text",
        in_target.eqNullSafe(True).alias("in_target"),
    )
    spark = docs.sparkSession
    target_df = docs.where("in_target").select("text")
    n_symbols = (
        run_with_cleanup(spark, lambda: _compute_vocabulary_size(target_df))
        .first()
        .size
        + 2
    )

    def apply_with_totals(
        blocks_df: DataFrame, order: int, func: Callable, schema: str
    ) -> DataFrame:
        """Call ``func(models, block, totals)`` for each block with its n-grams' corpus totals."""
        stats = blocks_df.agg(F.count("*"), F.sum("n_target"), F.sum("n_all")).first()
        n_blocks, n_target, n_all = (value or 0 for value in stats)
        n_buckets = 4 * n_all * order // block_bytes + 1
        models = _NgramModels(order, n_symbols, prior, n_target, n_all, n_buckets)
        totals_df = _compute_corpus_totals(
            blocks_df.mapInArrow(models.count, _COUNTS_SCHEMA), models, n_blocks, fan_in
        )
        cogrouped = blocks_df.groupBy("block").cogroup(totals_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, totals: func(models, block, totals), schema
        )

    def encode_with_vocabulary() -> DataFrame:
        encoded_df = map_document_slices(
            docs, _encode_block, _BLOCKS_SCHEMA, block_bytes
        )
        blocks_df = materialize(
            encoded_df.select(monotonically_increasing_id().alias("block"), "*")
        )
        return apply_with_totals(
            blocks_df, 1, _NgramModels.mark_unknown, f"block long, {_BLOCKS_SCHEMA}"
        )

    scores_df = apply_with_totals(
        run_with_cleanup(spark, encode_with_vocabulary),
        order,
        _NgramModels.score,
        _SCORES_SCHEMA,
    )
    return scores_df.withColumn("score", col("target_loss") - col("background_loss"))


def _compute_corpus_totals(
    counts_df: DataFrame, models: _NgramModels, n_blocks: int, fan_in: int
) -> DataFrame:
    """Return the corpus totals for the n-grams in each row of ``counts_df``.

    With more than ``fan_in`` blocks, recursively merge them into bands that each act as one block.
    """
    if n_blocks <= fan_in:
        return counts_df.groupBy("bucket").applyInArrow(
            lambda partial_counts: models.add_up(partial_counts), _TOTALS_SCHEMA
        )
    n_bands = -(-n_blocks // fan_in)
    band = pmod(xxhash64("block"), lit(n_bands))
    grouped_by_band = counts_df.withColumn("band", band).groupBy("band", "bucket")
    band_counts_df = grouped_by_band.applyInArrow(
        lambda key, partial_counts: models.merge(partial_counts, *key), _COUNTS_SCHEMA
    )
    cogrouped = grouped_by_band.cogroup(
        _compute_corpus_totals(band_counts_df, models, n_bands, fan_in).groupBy(
            "block", "bucket"
        )
    )
    return cogrouped.applyInArrow(
        lambda partial_counts, totals: models.pass_on(partial_counts, totals),
        _TOTALS_SCHEMA,
    )


class _DocumentBlock:
    """A decoded block of documents that indexes the n-gram of each order ending at each token."""

    def __init__(
        self, row: pa.RecordBatch | pa.Table, order: int, n_buckets: int
    ) -> None:
        tokens = _deserialize_tokens(row)
        self.predicted = tokens != _START
        self.document = np.cumsum(~self.predicted) - 1
        self.in_target = row["in_target"][0].values.to_numpy(zero_copy_only=False)[
            self.document
        ]
        self.previous = np.arange(len(tokens)) - self.predicted
        hashes = [tokens]
        while len(hashes) < order:
            hashes.append(splitmix64(hashes[-1])[self.previous] + tokens)
        ngram_ids, self.ngrams = pd.factorize(np.concatenate(hashes))
        self.ending_at = ngram_ids.reshape(order, -1)
        self.bucket = (splitmix64(self.ngrams) % n_buckets).astype(np.int64)
        self.by_bucket = np.argsort(self.bucket, kind="stable")

    def counts(self, token_mask: np.ndarray | slice) -> np.ndarray:
        """Count the n-grams ending at the selected tokens. Counts are returned in bucket order."""
        counts = np.bincount(
            self.ending_at[:, token_mask].ravel(), minlength=len(self.ngrams)
        )
        return counts[self.by_bucket]

    def totals(self, bucket_totals: pa.Table, model: str) -> np.ndarray:
        """Return each n-gram's total in ``model``. ``bucket_totals`` must be sorted by bucket."""
        totals = np.empty(len(self.ngrams))
        totals[self.by_bucket] = _unpack_counts(bucket_totals[model])
        return totals

    def own_counts(self) -> list[np.ndarray]:
        """For each order and token, return the n-gram's count within the token's own document."""
        pair_ids_by_order = (
            pd.factorize(self.document << 32 | ngram_ids)[0]
            for ngram_ids in self.ending_at
        )
        return [np.bincount(pair_ids)[pair_ids] for pair_ids in pair_ids_by_order]


@dataclass(frozen=True)
class _NgramModels:
    """Model parameters shared by all tasks, with the counting, aggregation and scoring steps."""

    order: int
    n_symbols: int
    prior: float
    n_target: int
    n_all: int
    buckets: int

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            block = _DocumentBlock(row, self.order, self.buckets)
            sort_order = block.by_bucket
            bucket_starts = find_run_starts(block.bucket[sort_order])
            sizes = np.diff(bucket_starts, append=len(sort_order))
            yield pa.record_batch(
                {
                    "block": pa.repeat(row["block"][0], len(bucket_starts)),
                    "bucket": block.bucket[sort_order[bucket_starts]],
                    "ngrams": _pack_arrays(block.ngrams[sort_order], sizes),
                    "target": _pack_counts(block.counts(block.in_target), sizes),
                    "background": _pack_counts(block.counts(slice(None)), sizes),
                }
            )

    def add_up(self, partial_counts: pa.Table) -> pa.Table:
        """Sum a bucket's partial counts and return the totals for each contributing block."""
        ngrams = _unpack_arrays(partial_counts["ngrams"], np.uint64)
        ngram_ids, _ = pd.factorize(ngrams.values)
        return _build_sender_totals(
            partial_counts,
            RaggedArray(ngram_ids, ngrams.bounds),
            _sum_counts_by_ngram(partial_counts, ngram_ids),
        )

    def merge(
        self, partial_counts: pa.Table, band: pa.Scalar, bucket: pa.Scalar
    ) -> pa.Table:
        """Merge a band's partial counts for one bucket into a single row with sorted n-grams."""
        distinct_ngrams, ngram_ids = self._in_order(partial_counts)
        columns = {
            model: [_compress(sums)]
            for model, sums in _sum_counts_by_ngram(
                partial_counts, ngram_ids.values
            ).items()
        }
        columns = {"ngrams": [distinct_ngrams.tobytes()]} | columns
        return pa.table({"block": [band], "bucket": [bucket]} | columns)

    def pass_on(self, partial_counts: pa.Table, band_totals: pa.Table) -> pa.Table:
        """Distribute the corpus totals for one band and bucket to the band's blocks."""
        totals = {model: _unpack_counts(band_totals[model]) for model in _MODEL_NAMES}
        return _build_sender_totals(
            partial_counts, self._in_order(partial_counts)[1], totals
        )

    def _in_order(self, partial_counts: pa.Table) -> tuple[np.ndarray, RaggedArray]:
        ngrams = _unpack_arrays(partial_counts["ngrams"], np.uint64)
        distinct_ngrams, ngram_ids = np.unique(ngrams.values, return_inverse=True)
        return distinct_ngrams, RaggedArray(ngram_ids, ngrams.bounds)

    def mark_unknown(self, row: pa.Table, bucket_totals: pa.Table) -> pa.Table:
        """Replace words that occur fewer than twice in the target with the unknown token."""
        block = _DocumentBlock(row, self.order, self.buckets)
        in_vocabulary = block.totals(bucket_totals.sort_by("bucket"), "target") > 1
        in_vocabulary |= (block.ngrams == _START) | (block.ngrams == _END)
        tokens = np.where(in_vocabulary, block.ngrams, np.uint64(_UNKNOWN))[
            block.ending_at[0]
        ]
        return pa.table(
            {name: row[name] for name in row.column_names} | _serialize_tokens(tokens)
        )

    def score(self, row: pa.Table, bucket_totals: pa.Table) -> pa.Table:
        block, bucket_totals = _DocumentBlock(
            row, self.order, self.buckets
        ), bucket_totals.sort_by("bucket")
        doc_counts_by_order = block.own_counts()
        doc_lengths = np.bincount(block.document) - 1

        def compute_loss(
            model: str, n_tokens: int, in_training_set: np.ndarray | bool
        ) -> np.ndarray:
            totals = block.totals(bucket_totals, model)
            prior = self.prior * max(n_tokens, 1) / max(self.n_target, 1)
            probability = 1 / self.n_symbols
            context_counts = n_tokens - in_training_set * doc_lengths[block.document]
            for ngram_ids, doc_counts in zip(
                block.ending_at, doc_counts_by_order, strict=True
            ):
                leave_one_out_counts = np.maximum(
                    totals[ngram_ids] - in_training_set * doc_counts, 0
                )
                probability = (leave_one_out_counts + prior * probability) / (
                    context_counts + prior
                )
                context_counts = leave_one_out_counts[block.previous]
            return (
                np.bincount(block.document, -np.log2(probability) * block.predicted)
                / doc_lengths
            )

        return pa.table(
            {
                "doc_id": row["ids"][0].values,
                "n_tokens": doc_lengths,
                "target_loss": compute_loss("target", self.n_target, block.in_target),
                "background_loss": compute_loss("background", self.n_all, True),
            }
        )


def _sum_counts_by_ngram(
    partial_counts: pa.Table, numbers: np.ndarray
) -> dict[str, np.ndarray]:
    """Sum each model's partial counts, grouped by the n-gram IDs in ``numbers``."""
    return {
        model: np.bincount(numbers, _unpack_counts(partial_counts[model])).astype(
            np.int64
        )
        for model in _MODEL_NAMES
    }


def _build_sender_totals(
    partial_counts: pa.Table, numbers: RaggedArray, totals: dict[str, np.ndarray]
) -> pa.Table:
    """Return the totals for each row of ``partial_counts``, preserving the row's n-gram order."""
    columns = {
        model: _pack_counts(totals[model][numbers.values], numbers.sizes)
        for model in _MODEL_NAMES
    }
    return pa.table(
        {"block": partial_counts["block"], "bucket": partial_counts["bucket"]} | columns
    )


def _compute_vocabulary_size(target_df: DataFrame) -> DataFrame:
    def count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        word_hashes = WordSpans.of_letters(batch["text"]).hashes().values
        return pa.record_batch(
            list(np.unique(word_hashes, return_counts=True)), ["word", "n"]
        )

    partial_counts_df = map_document_slices(target_df, count_words, "word long, n long")
    word_counts_df = partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
    return word_counts_df.where("n > 1").agg(F.count("*").alias("size"))


def _encode_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Encode a batch of documents as a single row with their tokens concatenated."""
    word_hashes = WordSpans.of_letters(docs["text"]).hashes()
    offsets = sizes_to_offsets(word_hashes.sizes + 2)
    tokens = np.full(offsets[-1], _END, np.uint64)
    tokens[offsets[:-1]] = _START
    word_positions = ranges(offsets[:-1] + 1, word_hashes.sizes)
    tokens[word_positions] = word_hashes.values.view(np.uint64)
    doc_lengths = word_hashes.sizes + 1
    return pa.record_batch(
        {
            "ids": to_list_array(docs["doc_id"], [len(docs)]),
            "in_target": to_list_array(docs["in_target"], [len(docs)]),
            "n_target": [
                doc_lengths[docs["in_target"].to_numpy(zero_copy_only=False)].sum()
            ],
            "n_all": [doc_lengths.sum()],
            **_serialize_tokens(tokens),
        }
    )


def _serialize_tokens(tokens: np.ndarray) -> dict[str, list[bytes]]:
    """Dictionary-encode a block as distinct ``words`` and compressed ``tokens`` indices."""
    indices, words = pd.factorize(tokens)
    return {"words": [words.tobytes()], "tokens": [_compress(indices)]}


def _deserialize_tokens(row: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.frombuffer(row["words"][0].as_py(), np.uint64)[
        _decompress(row["tokens"][0].as_py())
    ]


def _compress(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers, split into byte planes since high bytes compress well."""
    byte_width = max(-(-int(numbers.max()).bit_length() // 8), 1)
    byte_planes = (
        numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T[:byte_width].tobytes()
    )
    return _COMPRESSION_HEADER.pack(len(numbers), byte_width) + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _decompress(blob: bytes) -> np.ndarray:
    count, byte_width = _COMPRESSION_HEADER.unpack_from(blob)
    byte_planes = pa.decompress(
        blob[_COMPRESSION_HEADER.size :], count * byte_width, "zstd"
    )
    byte_matrix = np.zeros((count, 8), np.uint8)
    for byte_index, plane in enumerate(
        np.frombuffer(byte_planes, np.uint8).reshape(byte_width, -1)
    ):
        byte_matrix[:, byte_index] = plane
    return byte_matrix.view("<i8").ravel()


def _pack_counts(counts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.array(map(_compress, RaggedArray.of_sizes(counts, sizes)), pa.binary())


def _unpack_counts(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([_decompress(blob) for blob in column.to_pylist()])


def _pack_arrays(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive slices of the given sizes, one binary value per slice."""
    offsets = (sizes_to_offsets(sizes) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _unpack_arrays(column: pa.ChunkedArray, dtype: type) -> RaggedArray:
    blobs = column.to_pylist()
    values = np.frombuffer(b"".join(blobs), dtype)
    return RaggedArray.of_sizes(
        values, [len(blob) // values.itemsize for blob in blobs]
    )
