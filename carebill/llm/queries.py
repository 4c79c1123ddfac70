"""The text operators with their production settings, as ``query(spark, folder) -> DataFrame``.

``folder`` contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url), each as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    inline,
    lit,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)

from carebill.llm.cross_entropy import cross_entropy_difference
from carebill.llm.decontamination import to_completion_items, detect_contamination
from carebill.llm.frames import flag_listed_ids, sanitize_text
from carebill.llm.jaccard import jaccard_join
from carebill.llm.packing import pack_sequences
from carebill.llm.quality import fit_log_ratios, evaluate_quality
from carebill.llm.sharding import assign_shards, write_shards
from carebill.llm.token_counts import count_tokens
from carebill.llm.toxicity import fit_toxicity, score_toxicity
from carebill.llm.urls import ALLOW, BLOCK, apply_url_rules
from carebill.operators.joins import skew_safe_join
from carebill.runtime import scratch_folder
from carebill.sources.files import table_path

TOKENIZER_FILENAME = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
NUM_SHARDS = 64

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table_name))


def load_trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDs of the documents labelled as high quality."""
    return read(spark, folder, "labels").where("quality = 1").select("doc_id")


def get_tokenizer_path(folder: str | None = None) -> str:
    """Return the tokenizer model path in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


def prepare_for_packing(docs: DataFrame) -> DataFrame:
    """Add ``n_tokens`` and a ``cluster`` ID shared by exact duplicates."""
    return count_tokens(
        docs.withColumn("cluster", xxhash64(sanitize_text())), get_tokenizer_path()
    )


def cluster_near_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source``, ``n_tokens`` and a ``cluster`` ID shared by near-duplicates.

    A cluster is a connected component at 80% Jaccard similarity of five-word shingles. The join key
    is the text hash, so rows with a null or duplicate ID are still clustered by their own text.
    """
    texts = docs.select(xxhash64(sanitize_text()).alias("doc_id"), "text")
    joined = jaccard_join(texts, shingle_words=5, percent=80)
    components = joined.select(col("doc_id").alias("cluster"), "component_id")
    counted = prepare_for_packing(docs).select(
        "doc_id", "source", "n_tokens", "cluster"
    )
    clustered = skew_safe_join(counted, components, ["cluster"])
    return clustered.drop("cluster").withColumnRenamed("component_id", "cluster")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in 2,048-token sequences, separating near-duplicates."""
    return pack_sequences(cluster_near_duplicates(read(spark, folder, "documents")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's component and link count at 85% Jaccard on four-word shingles."""
    return jaccard_join(read(spark, folder, "documents"), shingle_words=4, percent=85)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as shards to a scratch folder and list each shard's contents."""
    sharded = assign_shards(read(spark, folder, "documents"), range(NUM_SHARDS))
    written = write_shards(sharded, scratch_folder(spark, "shards"))
    return written.select("doc_id", "shard", "slot", _text_byte_length())


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's bigram loss under the trusted model minus the full-corpus model."""
    docs = flag_listed_ids(
        read(spark, folder, "documents"), load_trusted_ids(spark, folder)
    )
    return cross_entropy_difference(docs, col("listed"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``, using hosts as written in the URL."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.range(0, 1, numPartitions=1).select(inline(rule_array))
    pages = read(spark, folder, "pages").select("page_id", "url")
    verdicts = apply_url_rules(
        pages, rules.toDF("host", "path", "verdict"), bare_hosts=False
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark items it matches."""
    items = to_completion_items(read(spark, folder, "benchmark"))
    flagged = detect_contamination(read(spark, folder, "documents"), items)
    return flagged.select("doc_id", "contaminated", "matches")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a quarter of the IDs for testing."""
    docs = read(spark, folder, "documents")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_toxicity(docs, read(spark, folder, "labels").where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "evidence"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = evaluate_quality(
        docs, fit_log_ratios(docs, load_trusted_ids(spark, folder))
    )
    return scored.select(*scored.drop("text", "log_ratio").columns, "log_ratio")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    counted = count_tokens(read(spark, folder, "documents"), get_tokenizer_path())
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counted.select("doc_id", _text_byte_length(), "n_tokens", over_limit)


def _text_byte_length() -> Column:
    return zeroifnull(octet_length("text")).cast("long").alias("n_bytes")
