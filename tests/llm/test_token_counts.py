import tracemalloc
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from carebill.llm.queries import get_tokenizer_path
from carebill.llm.token_counts import BpeMerger, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import to_multiset

TEXT_FRAGMENTS = [
    " ",
    "    ",
    "\n",
    "\r",
    "\t",
    "\u2581",
    "the",
    "ing",
    "aa",
    "==",
    "<s>",
    "<0x41>",
    "é",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path())


@pytest.fixture(scope="module")
def merger():
    return BpeMerger(Path(get_tokenizer_path()).read_bytes())


@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
    )
)
@settings(deadline=None, max_examples=300)
def test_counts_match_sentencepiece(library, merger, texts):
    expected = [len(library.encode(text)) for text in texts]
    assert merger.count_texts(pa.array(texts, pa.string())).to_pylist() == expected


def test_counts_match_sentencepiece_for_full_vocabulary_and_repeated_spaces(
    library, merger
):
    texts = [library.id_to_piece(n) * 2 for n in range(library.vocab_size())]
    texts += [f"a{' ' * n}b" for n in range(70)]
    assert merger.count_texts(pa.array(texts)).to_pylist() == list(
        map(len, library.encode(texts))
    )


def test_merger_memory_stays_bounded_with_many_distinct_words(library, merger):
    words = list(
        map("".join, product(["an", "er", "in", "on", "re", "st", "te"], repeat=6))
    )
    texts = pa.array(words)
    expected = pa.array(list(map(len, library.encode(words))))
    tracemalloc.start()
    try:
        first_counts = merger.count_texts(texts)
        second_counts = merger.count_texts(texts)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert first_counts == second_counts == expected
    assert retained_bytes < 4 * 1024 * 1024


def test_counts_tokens_for_edge_case_and_duplicate_rows(spark, library):
    docs_df = documents(spark, EDGE_CASE_TEXTS).withColumns(
        {"n_tokens": lit("extra"), "a.b": lit(1)}
    )
    counts_df = count_tokens(docs_df.union(docs_df), get_tokenizer_path())
    assert counts_df.columns == ["doc_id", "text", "a.b", "n_tokens"]
    expected = [
        (n, len(library.encode(text or ""))) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert to_multiset(counts_df, "doc_id", "n_tokens") == to_multiset(expected * 2)
    assert count_tokens(docs_df.limit(0), get_tokenizer_path()).isEmpty()
