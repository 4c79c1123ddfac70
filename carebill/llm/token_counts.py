"""Count the tokens of a SentencePiece byte-pair encoding (BPE) model without materialising them.

A text starts as one symbol per character. The adjacent pair that forms the lowest-ranked piece is
merged until no merge applies, so the token count is the initial symbol count minus the number of
merges. The sentencepiece library is used only for the vocabulary and text normalisation.
"""

from __future__ import annotations

import sys
from functools import lru_cache, reduce
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from sentencepiece import SentencePieceProcessor

from carebill.llm.arrays import RaggedArray, sizes_to_offsets, ranges, splitmix64
from carebill.llm.frames import attach, apply_text_udf

# Each Python worker caches token counts (25 MiB) for chunks under _MAX_CACHED_LENGTH bytes.
_MAX_CACHE_ENTRIES = 2**20
_MAX_CACHED_LENGTH = 24

# Chunks shorter than one of these widths are padded and merged in vectorised batches of
# _MERGE_BATCH_SIZE symbols.
_PADDING_WIDTHS = (4, 8, 16, 32, 64)
_MERGE_BATCH_SIZE = 2**16

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


class BpeMerger:
    """Token counter for a BPE model with byte fallback and no user-defined symbols."""

    def __init__(self, model: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model)
        piece_ids = range(processor.vocab_size())
        if not any(map(processor.is_byte, piece_ids)):
            raise ValueError(
                "The tokenizer must be a byte-pair model with byte fallback"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self._ranks = {
            processor.id_to_piece(piece_id).replace(
                _SPACE_MARKER, " "
            ): -processor.get_score(piece_id)
            for piece_id in piece_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        # Never split before a UTF-8 continuation byte.
        self._adjacent = np.arange(2**16) >> 14 == 0b10
        for piece in self._ranks:
            self._adjacent[_view_byte_pairs(piece.encode())] = True
        self._number_symbols()
        self._known = np.zeros((_MAX_CACHE_ENTRIES, _MAX_CACHED_LENGTH // 8), np.uint64)
        self._known_counts = np.zeros(_MAX_CACHE_ENTRIES, np.uint8)

    def _number_symbols(self) -> None:
        """Assign IDs to the pieces and their characters. Unknown symbols get 0 and never merge."""
        characters = sorted(set("".join(self._ranks)))
        symbol_to_id = {
            symbol: i
            for i, symbol in enumerate(dict.fromkeys([*self._ranks, *characters]), 1)
        }
        self._symbol_of = np.zeros(sys.maxunicode + 1, np.int64)
        self._symbol_of[list(map(ord, characters))] = list(
            map(symbol_to_id.get, characters)
        )
        merge_table = {
            symbol_to_id[piece[:split]] << 32
            | symbol_to_id[piece[split:]]: symbol_to_id[piece]
            for piece in self._ranks
            for split in range(1, len(piece))
            if piece[:split] in symbol_to_id and piece[split:] in symbol_to_id
        }
        self._pairs, self._made = pd.Index(list(merge_table), np.int64), np.array(
            [*merge_table.values(), 0]
        )
        self._priority = (
            np.unique([np.inf, *self._ranks.values()], return_inverse=True)[1] << 32
        )

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text.

        Texts are split into chunks between bytes that are never adjacent in any piece, and each
        distinct chunk is merged only once.
        """
        normalised = [
            self._library.normalize(text).replace(_SPACE_MARKER.encode(), b" ")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        data = b"".join(normalised)
        text_offsets = sizes_to_offsets(list(map(len, normalised)))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._adjacent[_view_byte_pairs(data)]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(chunk_offsets), pa.py_buffer(data)
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1, *buffers
        ).dictionary_encode()
        token_offsets = sizes_to_offsets(
            self._count_again(chunks.dictionary)[chunks.indices.to_numpy()]
        )
        return pa.array(
            np.diff(token_offsets[np.searchsorted(chunk_offsets, text_offsets)])
        )

    def count_chunk(self, chunk: str) -> int:
        """Count a chunk's tokens by merging over a linked list of symbols indexed by start position.

        Heap entries are ``(rank, start, middle, end)``, so equal ranks merge left to right. An
        entry is stale, and is skipped, once its links have changed.
        """
        get_rank, size = self._ranks.get, len(chunk)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(chunk[start : start + 2])) is not None
        ]
        heapify(heap)
        n_merges = 0
        while heap:
            _, start, middle, end = heappop(heap)
            if next_pos[start] != middle or next_pos[middle] != end:
                continue
            next_pos[start], next_pos[middle], prev_pos[end] = end, -1, start
            n_merges += 1
            if start and (rank := get_rank(chunk[prev_pos[start] : end])) is not None:
                heappush(heap, (rank, prev_pos[start], start, end))
            if (
                end < size
                and (rank := get_rank(chunk[start : next_pos[end]])) is not None
            ):
                heappush(heap, (rank, start, end, next_pos[end]))
        return self._initial_symbols(chunk) - n_merges

    def _initial_symbols(self, chunk: str) -> int:
        """Count the symbols before merging. Out-of-vocabulary characters count once per byte."""
        return len(chunk) + sum(
            [len(c.encode()) - 1 for c in chunk if c not in self._ranks]
        )

    def _count_again(self, chunks: pa.Array) -> np.ndarray:
        """Count each chunk's tokens through the cache. A short miss overwrites its hash slot."""
        chunk_bytes = RaggedArray.from_bytes(chunks, np.uint8)
        cacheable = np.flatnonzero(chunk_bytes.sizes < _MAX_CACHED_LENGTH)
        padded = chunk_bytes.padded(cacheable, _MAX_CACHED_LENGTH)
        padded[:, -1] = chunk_bytes.sizes[cacheable]
        keys = padded.view(np.uint64)
        slots = (
            reduce(lambda acc, x: splitmix64(acc + x), keys.T, 0) % _MAX_CACHE_ENTRIES
        )
        counts = np.zeros(len(chunks), np.int64)
        is_miss = np.ones(len(chunks), bool)
        counts[cacheable] = self._known_counts[slots]
        is_miss[cacheable] = (self._known[slots] != keys).any(axis=1)
        counts[is_miss] = self._count_chunks(chunks.filter(is_miss))
        write_slots, first_indices = np.unique(
            slots[is_miss[cacheable]], return_index=True
        )
        to_cache = np.flatnonzero(is_miss[cacheable])[first_indices]
        self._known[write_slots], self._known_counts[write_slots] = (
            keys[to_cache],
            counts[cacheable[to_cache]],
        )
        return counts

    def _count_chunks(self, chunks: pa.Array) -> np.ndarray:
        sizes = pc.utf8_length(chunks).to_numpy()
        chunks = chunks.to_numpy(zero_copy_only=False)
        code_points = np.frombuffer("".join(chunks).encode("utf-32-le"), "<u4")
        symbols = RaggedArray.of_sizes(self._symbol_of[code_points], sizes)
        is_byte_fallback = (symbols.values == 0) | (symbols.values > len(self._ranks))
        extra_bytes = sum(
            is_byte_fallback & (code_points >= threshold)
            for threshold in (0x80, 0x800, 0x10000)
        )
        counts = sizes + np.diff(sizes_to_offsets(extra_bytes)[symbols.bounds])
        for min_size, width in pairwise((2, *_PADDING_WIDTHS)):
            indices = np.flatnonzero((min_size <= sizes) & (sizes < width))
            for batch_start in range(0, len(indices), _MERGE_BATCH_SIZE // width):
                batch = indices[batch_start : batch_start + _MERGE_BATCH_SIZE // width]
                counts[batch] -= self._count_merges(symbols.padded(batch, width))
        for i in np.flatnonzero(sizes >= _PADDING_WIDTHS[-1]):
            counts[i] = self.count_chunk(chunks[i])
        return counts

    def _count_merges(self, rows: np.ndarray) -> np.ndarray:
        """Count the merges in each row of symbols, vectorising ``count_chunk``. Rows must end in 0.

        Each row has a tournament tree: one leaf for the pair starting at each position, and each
        parent holds the minimum of its two children. A changed pair only updates its path to the
        root.
        """
        symbols = rows.ravel()
        positions = np.arange(rows.size)
        next_pos = np.roll(positions, -1)
        prev_pos = np.roll(positions, 1)
        merged_ids = self._made_of(symbols, symbols[next_pos])
        tree = [self._priority[merged_ids] | positions]
        while len(tree[-1]) > len(rows):
            tree.append(np.minimum(tree[-1][::2], tree[-1][1::2]))
        n_merges = np.zeros(len(rows), np.int64)
        while (can_merge := tree[-1] < self._priority[0]).any():
            start = tree[-1][can_merge] & 0xFFFFFFFF
            middle = next_pos[start]
            end = next_pos[middle]
            symbols[start], merged_ids[middle], next_pos[start], prev_pos[end] = (
                merged_ids[start],
                0,
                end,
                start,
            )
            n_merges += can_merge
            affected = np.concatenate([prev_pos[start], start])
            merged_ids[affected] = self._made_of(
                symbols[affected], symbols[next_pos[affected]]
            )
            nodes = np.concatenate([affected, middle])
            tree[0][nodes] = min_priority = self._priority[merged_ids[nodes]] | nodes
            for children, parents in pairwise(tree):
                min_priority = np.minimum(min_priority, children[nodes ^ 1])
                nodes = nodes >> 1
                parents[nodes] = min_priority
        return n_merges

    def _made_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the ID of the piece that each symbol pair merges into, or 0 if there is none."""
        return self._made[self._pairs.get_indexer(left << 32 | right)]


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the full text's token count under the ``.model`` file at ``model_path``.

    The file is read on the driver and broadcast; its size depends only on the vocabulary. BOS and
    EOS tokens are not counted, and strings such as ``<s>`` are treated as ordinary text. A null or
    empty text has 0 tokens. All rows are kept, including duplicates, and empty input gives an empty
    result. An existing ``n_tokens`` column is overwritten.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def count(texts: pa.Array) -> pa.Array:
        return _get_cached_merger(model_broadcast.value).count_texts(texts)

    return attach(
        docs, struct(apply_text_udf(docs.sparkSession, count, "long")), ["n_tokens"]
    )


@lru_cache(1)
def _get_cached_merger(model: bytes) -> BpeMerger:
    """Return one merger per Python worker, so that its cache is reused across tasks."""
    return BpeMerger(model)


def _view_byte_pairs(data: bytes) -> np.ndarray:
    return np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=(1,))
