"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder with the ``documents``,
``labels`` and ``benchmark`` tables. Every stage but the last filters ``docs`` and preserves its
schema, including any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from carebill.llm.decontamination import to_completion_items, detect_contamination
from carebill.llm.frames import run_with_cleanup
from carebill.llm.jaccard import drop_near_duplicates
from carebill.llm.packing import pack_sequences
from carebill.llm.quality import fit_log_ratios, evaluate_quality
from carebill.llm.queries import prepare_for_packing, read, load_trusted_ids
from carebill.llm.toxicity import fit_toxicity, score_toxicity
from carebill.runtime import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model fit on the labelled documents in ``sf_dir``.

    Null texts and duplicate rows are kept.
    """
    model = fit_toxicity(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )
    return _filter_by_text(
        docs, lambda df: score_toxicity(df, model).where("predicted = 0")
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those unlike the trusted subset of ``docs``."""
    log_ratios = fit_log_ratios(docs, load_trusted_ids(spark, sf_dir))
    return _filter_by_text(
        docs, lambda df: evaluate_quality(df, log_ratios).where("kept")
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the lowest id in each cluster.

    Documents match at a Jaccard similarity threshold of 80% on five-word shingles.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null texts and duplicate rows are kept."""
    benchmark_items = to_completion_items(read(spark, sf_dir, "benchmark"))
    is_clean = ~col("contaminated")
    return _filter_by_text(
        docs, lambda df: detect_contamination(df, benchmark_items).where(is_clean)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences, deduplicating rows and skipping empty texts."""
    return pack_sequences(prepare_for_packing(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result under the checkpoint folder.

    Intermediate copies of the corpus are deleted when the run ends.
    """

    def run_stages() -> DataFrame:
        docs = read(spark, sf_dir, "documents")
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
        return docs

    return run_with_cleanup(spark, run_stages)


def _filter_by_text(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter by text, nesting each row in a struct so ``filter_fn`` can't overwrite its columns."""
    return filter_fn(docs.select("text", struct("*").alias("row"))).select("row.*")
