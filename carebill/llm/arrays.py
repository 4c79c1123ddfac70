"""Flat NumPy array layouts for vectorized processing of document batches without per-word loops."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class RaggedArray:
    """Array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def from_arrow(cls, list_array: pa.ChunkedArray) -> RaggedArray:
        list_array = list_array.combine_chunks()
        return cls.of_sizes(
            list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()
        )

    @classmethod
    def from_bytes(cls, rows: pa.Array, dtype: DTypeLike) -> RaggedArray:
        rows = rows.cast(pa.large_binary())
        _, offset_buffer, data_buffer = rows.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            rows.offset : rows.offset + len(rows) + 1
        ]
        values = np.frombuffer(data_buffer[offsets[0] : offsets[-1]], dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_arrow(self) -> pa.ListArray:
        return to_list_array(pa.array(self.values), self.sizes)

    def to_bytes(self) -> pa.BinaryArray:
        """Serialize each row to a binary value, which Spark stores and shuffles as opaque bytes."""
        offsets = self.bounds * self.values.itemsize
        data = self.values.view(np.uint8)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def heads(self, sizes: np.ndarray) -> RaggedArray:
        """Return the first ``sizes[i]`` values of each row ``i``."""
        return RaggedArray.of_sizes(self.values[ranges(self.bounds[:-1], sizes)], sizes)

    def padded(self, rows: np.ndarray, width: int) -> np.ndarray:
        """Return the selected rows as a zero-padded matrix. No row may be longer than ``width``."""
        sizes = self.sizes[rows]
        flat_matrix = np.zeros(len(rows) * width, self.values.dtype)
        values = self.values[ranges(self.bounds[rows], sizes)]
        flat_matrix[ranges(np.arange(len(rows)) * width, sizes)] = values
        return flat_matrix.reshape(-1, width)


@dataclass(frozen=True)
class SparseVectors:
    """A batch of ``size`` sparse vectors in coordinate (COO) format, sorted by row and term."""

    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    size: int

    @classmethod
    def of_counts(cls, rows: np.ndarray, terms: np.ndarray, size: int) -> SparseVectors:
        """Build term-frequency vectors by counting each (row, term) pair."""
        packed_keys, counts = np.unique(
            rows.astype(np.int64) << 32 | terms, return_counts=True
        )
        return cls(
            packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts.astype(float), size
        )

    def weighted(self, weights: np.ndarray) -> SparseVectors:
        return SparseVectors(self.rows, self.terms, weights, self.size)

    def where(self, mask: np.ndarray) -> SparseVectors:
        return SparseVectors(
            self.rows[mask], self.terms[mask], self.weights[mask], self.size
        )

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by row and return the row's total for each entry."""
        return np.bincount(self.rows, values, self.size)[self.rows]

    def between(self, start: int, stop: int) -> SparseVectors:
        """Return the vectors in the row range ``[start, stop)``, reindexed from 0."""
        selection = slice(*np.searchsorted(self.rows, [start, stop]))
        return SparseVectors(
            self.rows[selection] - start,
            self.terms[selection],
            self.weights[selection],
            stop - start,
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def spans(costs: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into contiguous ranges that each cost at most ``limit`` plus their last row."""
    return pairwise(
        [*find_run_starts(sizes_to_offsets(costs)[:-1] // limit).tolist(), len(costs)]
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
