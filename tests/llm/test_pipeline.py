"""The injected insults, low-quality texts, duplicates and benchmark item are synthetic test data."""

import os

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from carebill.runtime import checkpoint_root, materialize
from tests.llm.corpus import apply_random_edits, generate_text
from tests.support import to_multiset, make_df, listed

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCS = {n: generate_text(n, 150) for n in range(200)} | {
    200: generate_text("long", 30_000)
}
DROPPED_DOCS_BY_STAGE = {
    "toxicity": {n: f"{generate_text(n, 150)} snarg" for n in range(300, 340)},
    "quality": {n: generate_text(n, 150).replace(" ", " | ") for n in range(400, 460)}
    | {460: None, 461: "", 462: "too short", 463: generate_text(0, 10) * 9},
    "near_duplicates": {
        500: CLEAN_DOCS[1],
        501: apply_random_edits(CLEAN_DOCS[2], 0, 1),
    },
    "decontamination": {
        600: f"{generate_text(600, 99)} {BENCHMARK_ITEM} {generate_text(601, 99)}"
    },
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | {
        n: text
        for dropped in DROPPED_DOCS_BY_STAGE.values()
        for n, text in dropped.items()
    }
    labels = [
        (n, int(n < 400), int(n in DROPPED_DOCS_BY_STAGE["toxicity"]))
        for n in texts
        if n % 2
    ]
    tables = {
        "documents": (
            DOCUMENTS_SCHEMA,
            [(n, text, None, f"s{n % 9}") for n, text in texts.items()],
        ),
        "labels": ("doc_id long, quality int, toxic int", labels),
        "benchmark": ("item_id long, text string", [(0, BENCHMARK_ITEM)]),
    }
    for name, (ddl, rows) in tables.items():
        make_df(spark, ddl, rows).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_drops_expected_docs_and_preserves_edge_case_rows_and_columns(
    spark, folder
):
    input_df = spark.read.parquet(f"{folder}/documents.parquet")
    null_id_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(None, generate_text("unnamed", 150), None, None)]
    )
    extra_columns = [
        "score",
        "predicted",
        "kept",
        "n_tokens",
        "row",
        "version",
        "matches",
        "cluster",
    ]
    docs_df = input_df.union(null_id_df).union(input_df.where("doc_id = 3"))
    docs_df = docs_df.withColumns(dict.fromkeys(extra_columns, lit("extra")))
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        expected = [
            row for row in listed(docs_df) if row[0] not in DROPPED_DOCS_BY_STAGE[name]
        ]
        filtered_df = materialize(stage(spark, docs_df, folder))
        assert filtered_df.columns == docs_df.columns
        assert to_multiset(filtered_df) == to_multiset(
            [*set(expected)] if name == "near_duplicates" else expected
        ), name
        docs_df = filtered_df
    assert set(listed(pack_stage(spark, docs_df, folder), "doc_id")) == set(
        zip([*CLEAN_DOCS, None])
    )


def test_run_packs_clean_documents_and_removes_intermediate_checkpoints(spark, folder):
    existing_checkpoints = set(os.listdir(checkpoint_root(spark)))
    assert set(listed(corpus_pipeline.run(spark, folder), "doc_id")) == set(
        zip(CLEAN_DOCS)
    )
    assert len(set(os.listdir(checkpoint_root(spark))) - existing_checkpoints) == 1


def test_every_stage_handles_empty_input(spark, folder):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(
            spark, make_df(spark, DOCUMENTS_SCHEMA, []), folder
        ).isEmpty(), name
