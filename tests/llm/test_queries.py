"""Tests for the text queries, run against the sample tables."""

import re
import zlib

import duckdb
import pytest
from pyspark.sql import DataFrameWriter
from sentencepiece import SentencePieceProcessor

from carebill.llm import queries, queries_sql
from tests.llm.corpus import (
    collect_by_id,
    apply_random_edits,
    letter_words,
    generate_text,
)
from tests.support import to_multiset, make_df, listed


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def sql(folder):
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return lambda query: connection.sql(query).to_arrow_table()


def test_similar_documents_match_reference_sql(spark, folder, sql):
    actual = queries.similar_documents(spark, folder).toArrow()
    expected = sql(queries_sql.SIMILAR_DOCUMENTS)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize(
    ("query", "stated"),
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
        (queries.quality_verdicts, queries_sql.QUALITY_MEASURES),
    ],
    ids=["urls", "quality"],
)
def test_sql_only_queries_match_reference_sql_and_use_no_python_udfs(
    spark, folder, sql, monkeypatch, query, stated
):
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        written_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    result_df = query(spark, folder)
    expected = sql(stated)
    assert to_multiset(result_df, *expected.column_names) == to_multiset(expected)
    for df in (*written_dfs, result_df):
        assert not re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().simpleString()
        )


def test_benchmark_leaks_match_items_with_10_gram_overlap(spark, folder, sql):
    def extract_ngrams(text):
        words = letter_words(text)
        return {tuple(words[i : i + 10]) for i in range(len(words) - 9)}

    ngrams_by_item = {
        n: extract_ngrams(text)
        for n, text in listed(sql("FROM benchmark ORDER BY item_id"))
    }
    actual = collect_by_id(queries.benchmark_leaks(spark, folder))
    for doc_id, text in listed(sql("SELECT doc_id, text FROM documents")):
        doc_ngrams = extract_ngrams(text)
        expected = [
            n for n, item_ngrams in ngrams_by_item.items() if item_ngrams & doc_ngrams
        ]
        assert [match["item_id"] for match in actual[doc_id]["matches"]] == expected
    assert any(row["contaminated"] for row in actual.values())


def test_toxicity_is_accurate_on_held_out_labels(spark, folder, sql):
    actual = collect_by_id(queries.toxicity_scores(spark, folder))
    held_out = {n for n in actual if zlib.crc32(str(n).encode()) % 4 == 2}
    assert held_out == {n for n, row in actual.items() if row["held_out"]}
    assert not held_out & {
        example["example_id"] for row in actual.values() for example in row["evidence"]
    }
    labels = listed(sql("SELECT doc_id, toxic FROM labels"))
    is_correct = [
        actual[n]["predicted"] == toxic for n, toxic in labels if n in held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.92


def test_token_counting_packing_and_sharding_cover_every_document(spark, folder, sql):
    tokenizer = SentencePieceProcessor(model_file=queries.get_tokenizer_path())
    sizes = [
        (n, len(text.encode()), len(tokenizer.encode(text)))
        for n, text in listed(sql("SELECT doc_id, text FROM documents"))
    ]
    assert to_multiset(queries.token_counts(spark, folder)) == to_multiset(
        [(*row, row[2] > 4096) for row in sizes]
    )
    packed_df = (
        queries.packed_sequences(spark, folder).groupBy("doc_id").sum("n_tokens")
    )
    assert to_multiset(packed_df) == to_multiset([row[::2] for row in sizes])
    sharded_df = queries.document_shards(spark, folder)
    assert to_multiset(sharded_df, "doc_id", "n_bytes") == to_multiset(
        [row[:2] for row in sizes]
    )


def test_near_duplicates_from_different_sources_never_share_a_sequence(spark, tmp_path):
    # The texts and their near duplicates are synthetic test data.
    text = generate_text("original", 120)
    variants = [
        text,
        text,
        text.replace("k", "K"),
        text.replace(" ", "  "),
        apply_random_edits(text, 1, 1),
    ]
    rows = [(n, variant, f"copy {n}") for n, variant in enumerate(variants)]
    rows += [
        (None, apply_random_edits(text, 2, 1), "copy without an id"),
        (0, generate_text("other", 120), "other"),
    ]
    docs_df = make_df(spark, "doc_id long, text string, source string", rows)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows_by_source = collect_by_id(
        queries.packed_sequences(spark, str(tmp_path)), "source"
    )
    unrelated_row = rows_by_source.pop("other")
    bin_ids = {row["bin_id"] for row in rows_by_source.values()}
    assert len(bin_ids) == len(rows_by_source) == 6
    assert len({row["cluster"] for row in rows_by_source.values()}) == 1
    assert unrelated_row["bin_id"] in bin_ids


def test_trusted_documents_score_lower_than_low_quality_documents(spark, folder, sql):
    actual = collect_by_id(queries.language_model_scores(spark, folder))
    labels = listed(sql("SELECT doc_id, quality FROM labels"))
    bad_scores, good_scores = (
        [actual[n]["score"] for n, label in labels if label == quality]
        for quality in (0, 1)
    )
    assert (
        sum(good < bad for good in good_scores for bad in bad_scores)
        / (len(good_scores) * len(bad_scores))
        > 0.6
    )
