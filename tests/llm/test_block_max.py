"""Tests that block-max pruning returns the same results as brute-force search."""

import numpy as np
import pytest

from carebill.llm import block_max
from carebill.llm.arrays import SparseVectors
from carebill.llm.block_max import BlockMaxIndex


def to_sparse_vectors(dense):
    rows, terms = np.nonzero(dense)
    return SparseVectors(rows, terms, dense[rows, terms], len(dense))


@pytest.fixture(params=[(0, 4), (1, 4), (70, 1), (70, 8), (300, 32)])
def search(request, monkeypatch):
    """An index, queries and brute-force scores. Weights are multiples of 0.25 to cause ties."""
    monkeypatch.setattr(block_max, "_CURSORS", 500)
    n_entries, block_size = request.param
    rng = np.random.default_rng(n_entries)
    entries, queries = (
        rng.integers(1, 5, (n, 30))
        / 4
        * (rng.random((n, 30)) < 0.6 / np.arange(1, 31) ** 0.7)
        for n in (n_entries, 50)
    )
    return (
        BlockMaxIndex(to_sparse_vectors(entries), 30, block_size),
        to_sparse_vectors(queries),
        queries @ entries.T,
    )


@pytest.mark.parametrize("threshold", [0.01, 0.5, 1.25])
def test_finds_all_entries_at_or_above_threshold(search, threshold):
    index, queries, scores = search
    expected = [(q, e, scores[q, e]) for q, e in np.argwhere(scores >= threshold)]
    assert sorted(zip(*index.above(queries, threshold), strict=True)) == expected


@pytest.mark.parametrize("count", [1, 7])
def test_nearest_returns_exact_top_k_and_breaks_ties_by_lowest_index(search, count):
    index, queries, scores = search
    expected = [
        (q, e, row[e])
        for q, row in enumerate(scores)
        for e in np.argsort(-row, kind="stable")[:count]
        if row[e] > 0
    ]
    assert list(zip(*index.nearest(queries, count), strict=True)) == expected
