"""Tokenize a text column and hash its words without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landfall.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    expand_ranges,
    mix64,
    raw_bytes,
    unaligned_view,
)

SPACE = 0x20
_WHITESPACE = b" \t\n\v\f\r"
_NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))


# Byte translation tables that map separators to spaces and optionally lowercase ASCII letters.
VERBATIM = _build_translation_table(_WHITESPACE)
LOWER_CASE = VERBATIM.lower()
ALPHANUMERIC = _build_translation_table(_NOT_ALPHANUMERIC).lower()


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of multiple texts, concatenated into flat arrays."""

    hashes: np.ndarray
    bounds: np.ndarray
    """Word offsets: text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]`` (exclusive)."""
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def of(self, row: int) -> np.ndarray:
        return self.hashes[self.bounds[row] : self.bounds[row + 1]]

    def byte_span(self, row: int, start: int, end: int) -> tuple[int, int]:
        """Convert the word range ``[start, end)`` to UTF-8 byte offsets within its text."""
        first = self.bounds[row]
        text_start = self.text_starts[row]
        return int(self.starts[first + start] - text_start), int(
            self.ends[first + end - 1] - text_start
        )


def split_words(
    texts: pa.Array | pa.ChunkedArray, translation_table: bytes, hashed: bool = True
) -> TokenizedTexts:
    """Split texts into words, with a 64-bit hash each if ``hashed``. Null texts have no words."""
    delimited = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    raw, text_bounds = raw_bytes(delimited)
    data = raw.tobytes().translate(translation_table) + b" " * 8
    word_bounds = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
    )
    starts = word_bounds[::2].copy()
    ends = word_bounds[1::2]
    hashes = (
        _hash_ranges(data, starts, ends - starts) if hashed else np.empty(0, np.uint64)
    )
    return TokenizedTexts(
        hashes, np.searchsorted(starts, text_bounds), starts, ends, text_bounds[:-1]
    )


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the hash of every n-gram of ``size`` words, indexed by start position."""
    ngrams, length = hashes, 1
    for bit in f"{size:b}"[1:]:
        multiplier = np.uint64(pow(int(GOLDEN_RATIO_64), length, 2**64))
        ngrams = ngrams[:-length] * multiplier + ngrams[length:]
        length = 2 * length
        if bit == "1":
            ngrams = ngrams[:-1] * GOLDEN_RATIO_64 + hashes[length:]
            length = length + 1
    return mix64(ngrams)


def _hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each range by summing the hashes of its 8-byte chunks. Most words fit in one chunk."""
    chunks = unaligned_view(data, "<u8")
    head = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(head + lengths.view(np.uint64) * GOLDEN_RATIO_64)
    long_words = np.flatnonzero(lengths > 8)
    if len(long_words):
        tail_counts = (lengths[long_words] - 1) >> 3
        word = np.repeat(long_words, tail_counts)
        offset = 8 * expand_ranges(1, tail_counts)
        tail = (
            chunks[starts[word] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word] - offset, 8)]
        )
        tail_hashes = mix64(mix64(tail) + offset.view(np.uint64))
        hashes[long_words] = mix64(
            hashes[long_words]
            + np.add.reduceat(tail_hashes, lengths_to_offsets(tail_counts)[:-1])
        )
    return hashes
