"""Tokenization of text batches into 64-bit word and n-gram hashes.

Operators treat equal hashes as equal words. Two distinct words collide with a probability of about
1 in 2**64.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carebill.llm.arrays import RaggedArray, sizes_to_offsets, ranges, splitmix64

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_ASCII_NON_ALNUM_BYTES = bytes(code for code in range(128) if not chr(code).isalnum())
_UNICODE_NON_ALNUM_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"


class WordSpans:
    """Byte spans of the words in a batch of ASCII-lowercased texts. A null text has no words."""

    def __init__(self, texts: pa.Array, separators: bytes) -> None:
        translation_table = bytes.maketrans(
            string.ascii_uppercase.encode() + separators,
            string.ascii_lowercase.encode() + b" " * len(separators),
        )
        raw = texts.fill_null("").cast(pa.large_binary())
        data = b" ".join([b"", *raw.to_pylist(), b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._eight_from = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        self._starts = boundaries[::2].copy()
        self._lengths = boundaries[1::2] - self._starts
        text_starts = sizes_to_offsets(pc.binary_length(raw).to_numpy() + 1)
        self._bounds = np.searchsorted(self._starts, text_starts)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> WordSpans:
        """Tokenize on ASCII whitespace, keeping punctuation as part of the words."""
        return cls(texts, string.whitespace.encode())

    @classmethod
    def of_letters(cls, texts: pa.Array) -> WordSpans:
        """Tokenize into lowercased runs of Unicode letters and digits."""
        cleaned = pc.replace_substring_regex(texts, _UNICODE_NON_ALNUM_PATTERN, " ")
        return cls(pc.utf8_lower(cleaned), _ASCII_NON_ALNUM_BYTES)

    def hashes(self) -> RaggedArray:
        """Return one row per text, containing a hash of each full word."""
        hashes = splitmix64(
            self._load(self._starts, self._lengths) + self._salt(self._lengths)
        )
        long_words = np.flatnonzero(self._lengths > 8)
        num_extra_chunks = (self._lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, num_extra_chunks)
        offsets = 8 * ranges(1, num_extra_chunks)
        chunks = self._load(
            self._starts[word_indices] + offsets, self._lengths[word_indices] - offsets
        )
        np.add.at(
            hashes, word_indices, splitmix64(splitmix64(chunks) + self._salt(offsets))
        )
        return RaggedArray(hashes.view(np.int64), self._bounds)

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eight_from[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    @staticmethod
    def _salt(values: np.ndarray) -> np.ndarray:
        return values.astype(np.uint64) * _HASH_MULTIPLIER


def ngrams(words: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive word hashes."""
    count = max(len(words) - width + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(width):
        hashes = splitmix64(hashes + words[offset : offset + count].view(np.uint64))
    return hashes.view(np.int64)


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct shingle hashes in ascending order.

    A text with at least one word but fewer than ``width`` yields a single shingle.
    """
    words = WordSpans.between_spaces(texts).hashes()
    counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
    starts = sizes_to_offsets(words.sizes + width)
    padded = np.zeros(starts[-1], np.int64)
    padded[ranges(starts[:-1], words.sizes)] = words.values
    shingles = RaggedArray.of_sizes(
        ngrams(padded, width)[ranges(starts[:-1], counts)], counts
    )
    for row in shingles:
        row.sort()
    is_first = np.ones(len(shingles.values), bool)
    is_first[1:] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.bounds[:-1][counts > 0]] = True
    return RaggedArray(
        shingles.values[is_first], sizes_to_offsets(is_first)[shingles.bounds]
    )
