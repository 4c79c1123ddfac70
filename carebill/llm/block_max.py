"""Exact sparse retrieval using block-max WAND, vectorized over a batch of queries.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (SIGIR 2011). Blocks
are defined as ranges of entry IDs, following Dimopoulos et al., "A Candidate Filtering Mechanism
for Fast Top-k Query Processing on Modern CPUs" (SIGIR 2013).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from carebill.llm.arrays import SparseVectors, ranges, find_run_starts, spans

# Approximate number of cursors opened per query batch. Limits memory usage per task.
_CURSORS = 2**18

# Round scores and pad upper bounds so results don't depend on floating-point summation order.
_DECIMALS = 9
_PADDING = 1e-7

_NO_PIVOT = 2**32 - 1


class SearchHits(NamedTuple):
    """Parallel arrays of query IDs, matching entry IDs and their dot-product scores."""

    query: np.ndarray
    entry: np.ndarray
    score: np.ndarray

    @classmethod
    def joined(cls, batches: Iterable[SearchHits]) -> SearchHits:
        empty = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        return cls(*map(np.concatenate, zip(empty, *batches, strict=True)))

    def take(self, indexer: np.ndarray) -> SearchHits:
        return SearchHits(*(field[indexer] for field in self))

    def places(self) -> np.ndarray:
        """Return each hit's zero-based position within its query. Hits must be sorted by query."""
        return np.arange(len(self.query)) - np.searchsorted(self.query, self.query)

    def best(self, k: int) -> SearchHits:
        """Return the top ``k`` hits per query by descending score, breaking ties by lowest ID."""
        sorted_hits = self.take(np.lexsort((self.entry, -self.score, self.query)))
        return sorted_hits.take(sorted_hits.places() < k)


class _PostingCursors(NamedTuple):
    """One cursor per (query, term, block). A lane identifies a (query, block) pair."""

    lane: np.ndarray
    run: np.ndarray
    weight: np.ndarray

    def take(self, indexer: np.ndarray) -> _PostingCursors:
        return _PostingCursors(*(field[indexer] for field in self))


class BlockMaxIndex:
    """Inverted index with one run of postings per term and block of ``block_size`` entries.

    All weights must be positive.
    """

    def __init__(self, entries: SparseVectors, n_terms: int, block_size: int) -> None:
        sort_order = np.lexsort((entries.rows, entries.terms))
        terms = entries.terms[sort_order]
        self._entry = entries.rows[sort_order]
        self._weight = entries.weights[sort_order]
        self._key = terms << 32 | self._entry
        self._blocks = entries.size // block_size + 1
        run_starts = find_run_starts(terms << 32 | self._entry // block_size)
        self._run_bounds = np.append(run_starts, len(sort_order))
        self._run_block = self._entry[run_starts] // block_size
        self._run_max = np.maximum.reduceat(self._weight, run_starts)
        self._term_runs = np.searchsorted(terms[run_starts], np.arange(n_terms + 1))

    def above(self, queries: SparseVectors, threshold: float) -> SearchHits:
        """Return all hits scoring at least ``threshold``, which must be positive."""
        results = []
        for query_offset, cursors, upper_bounds in self._open(queries):
            is_candidate = upper_bounds.ravel() >= threshold
            thresholds = np.full(len(upper_bounds), threshold)
            hits = self._wand(
                cursors.take(np.flatnonzero(is_candidate[cursors.lane])), thresholds
            )
            results.append(hits._replace(query=hits.query + query_offset))
        return SearchHits.joined(results)

    def nearest(self, queries: SparseVectors, k: int) -> SearchHits:
        """Return each query's top ``k`` entries among those that share a term with it.

        Blocks are searched in descending order of upper bound, and each pass raises the pruning
        threshold to the k-th best score so far.
        """
        results = []
        for query_offset, cursors, upper_bounds in self._open(queries):
            block_rank = np.argsort(np.argsort(-upper_bounds, axis=1), axis=1)
            top_hits = SearchHits.joined([])
            thresholds = np.zeros(len(upper_bounds))
            rank_start = 0
            while rank_start < self._blocks:
                rank_stop = 4 * rank_start + 2
                is_candidate = (
                    (rank_start <= block_rank)
                    & (block_rank < rank_stop)
                    & (upper_bounds >= thresholds[:, None])
                )
                hits = self._wand(
                    cursors.take(np.flatnonzero(is_candidate.ravel()[cursors.lane])),
                    thresholds,
                )
                top_hits = SearchHits.joined([top_hits, hits]).best(k)
                kth_hits = top_hits.take(top_hits.places() == k - 1)
                thresholds[kth_hits.query], rank_start = kth_hits.score, rank_stop
            results.append(top_hits._replace(query=top_hits.query + query_offset))
        return SearchHits.joined(results)

    def _open(
        self, queries: SparseVectors
    ) -> Iterator[tuple[int, _PostingCursors, np.ndarray]]:
        """Yield each query batch's offset, cursors and score upper bounds per (query, block)."""
        runs_per_term = np.diff(self._term_runs)
        costs = (
            np.bincount(queries.rows, runs_per_term[queries.terms], queries.size)
            + self._blocks
        )
        for start, stop in spans(costs, _CURSORS):
            batch = queries.between(start, stop)
            run_counts = runs_per_term[batch.terms]
            run = ranges(self._term_runs[batch.terms], run_counts)
            lane = (
                np.repeat(batch.rows * self._blocks, run_counts) + self._run_block[run]
            )
            weight = np.repeat(batch.weights, run_counts)
            upper_bounds = np.bincount(
                lane, weight * self._run_max[run], batch.size * self._blocks
            )
            yield start, _PostingCursors(lane, run, weight), upper_bounds.reshape(
                batch.size, -1
            ) + _PADDING

    def _wand(self, cursors: _PostingCursors, thresholds: np.ndarray) -> SearchHits:
        """Run WAND on all lanes in lockstep, advancing each to its next pivot per iteration.

        A lane's pivot is the first entry where the weighted block maxima of the cursors at or
        before it sum to at least the query's threshold. Earlier entries are skipped unscored.
        """
        results = []
        position = self._run_bounds[cursors.run]
        while len(position):
            sort_order = np.argsort(
                cursors.lane << 32 | self._entry[position], kind="stable"
            )
            cursors = cursors.take(sort_order)
            position = position[sort_order]
            lane_starts = find_run_starts(cursors.lane)
            lane = np.repeat(
                np.arange(len(lane_starts)), np.diff(lane_starts, append=len(position))
            )
            query = cursors.lane[lane_starts] // self._blocks

            entry = self._entry[position]
            upper_bound = cursors.weight * self._run_max[cursors.run]
            prefix_sum = np.cumsum(upper_bound)
            meets_threshold = (
                prefix_sum - (prefix_sum - upper_bound)[lane_starts][lane] + _PADDING
                >= thresholds[query][lane]
            )
            pivot = np.minimum.reduceat(
                np.where(meets_threshold, entry, _NO_PIVOT), lane_starts
            )

            pivot_key = self._key[position] - entry + pivot[lane]
            has_pivot = pivot[lane] < _NO_PIVOT
            before_pivot = np.flatnonzero(has_pivot & (entry < pivot[lane]))
            position[before_pivot] = np.searchsorted(self._key, pivot_key[before_pivot])
            at_pivot = self._key.take(position, mode="clip") == pivot_key
            products = cursors.weight[at_pivot] * self._weight[position[at_pivot]]
            score = np.bincount(lane[at_pivot], products, len(lane_starts)).round(
                _DECIMALS
            )
            results.append(
                SearchHits(query, pivot, score).take(
                    (score > 0) & (score >= thresholds[query])
                )
            )

            position += at_pivot
            active = np.flatnonzero(
                has_pivot & (position < self._run_bounds[cursors.run + 1])
            )
            cursors = cursors.take(active)
            position = position[active]
        return SearchHits.joined(results)
