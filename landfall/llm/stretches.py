"""Compute an upper bound on the length of a match around a seed, without pairwise comparison.

An alignment extends from one exact match to the next in two ways: it chains two k-mers across a
gap, or it skips a few words and resumes. The words on both sides of a skip form a *skip-gram*. Both
texts contain every k-mer and skip-gram of their alignment, so it must end where a text shares none
with any other. Counting them takes linear time and prunes common lines in unrelated texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from landfall.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_ranges,
    merge_spans,
    mix64,
    is_run_start,
    find_runs,
    sort_hashes,
)
from landfall.llm.chaining import MAX_RESUME_SKIP
from landfall.llm.words import hash_ngrams

# A k-mer or skip-gram may also occur under another doc ID (SHARED) or a smaller one (EARLIER).
SHARED, EARLIER = 1, 2
# Each word starts one k-mer, plus one skip-gram per skip distance.
KEYS_PER_WORD = MAX_RESUME_SKIP + 2

# Words hashed per batch, sized so that temporary arrays stay in the CPU cache.
_WORD_BATCH_SIZE = 8192


def spans_to_stretches(
    spans: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open spans into stretches and return their starts and lengths."""
    # Adjacent spans stay separate: they come from different texts or seeds too far apart to chain.
    starts, inclusive_ends = merge_spans(spans[0], spans[1] - 1)
    return starts, inclusive_ends + 1 - starts


def find_first_doc_ids(
    hashes: np.ndarray,
    doc_ids: np.ndarray,
    seed_words: int,
    key_filter: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys that pass ``key_filter`` and the first doc ID of each."""
    chunks = []
    for start, keys in _keys_by_word(hashes, seed_words):
        indices = np.flatnonzero(key_filter(keys))
        chunks.append(
            (keys.take(indices), doc_ids[start:].take(indices // KEYS_PER_WORD))
        )
    keys, ids = map(np.concatenate, zip(*chunks, strict=True))
    del chunks
    order, keys = sort_hashes(keys)
    is_first = is_run_start(keys)
    keys, order = keys[is_first], order[is_first]
    return keys, ids.take(order)


def _key_lengths(seed_words: int) -> list[int]:
    flank = min(MAX_RESUME_SKIP, seed_words)
    return [seed_words, *range(2 * flank, 2 * flank + MAX_RESUME_SKIP + 1)]


def _keys_by_word(
    hashes: np.ndarray, seed_words: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each batch's start offset and the k-mer and skip-gram keys for each of its words."""
    flank = min(MAX_RESUME_SKIP, seed_words)
    lengths = _key_lengths(seed_words)
    padded = np.pad(hashes, (0, max(lengths)))
    for start in range(0, max(len(hashes), 1), _WORD_BATCH_SIZE):
        count = min(_WORD_BATCH_SIZE, len(hashes) - start)
        words = padded[start : start + count + max(lengths)]
        keys = np.empty((count, KEYS_PER_WORD), np.uint64)
        ngrams = hash_ngrams(words, flank)
        keys[:, 0], left_hashes = (
            hash_ngrams(words, seed_words)[:count],
            ngrams[:count] * GOLDEN_RATIO_64,
        )
        for column, length in enumerate(lengths[1:], 1):
            keys[:, column] = mix64(left_hashes + ngrams[length - flank :][:count])
        yield start, keys.ravel()


class Stretches:
    """Index of k-mers and skip-grams in half-open word ``spans``. ``doc_ids`` must be ascending."""

    def __init__(
        self,
        hashes: np.ndarray,
        doc_ids: np.ndarray,
        spans: tuple[np.ndarray, np.ndarray],
        seed_words: int,
    ) -> None:
        starts, lengths = spans_to_stretches(spans)
        self._at = expand_ranges(starts, lengths)
        self._stretch = np.repeat(np.arange(len(starts)), lengths)
        self._lengths, self._doc_ids = _key_lengths(seed_words), doc_ids[self._at]

        order, keys = sort_hashes(
            np.concatenate(
                [keys for _, keys in _keys_by_word(hashes[self._at], seed_words)]
            )
        )
        self._order = order.astype(np.min_scalar_type(len(keys)))
        self._opens = is_run_start(keys)

    def longest(
        self, seeds: np.ndarray, corpus_status: np.ndarray, max_gap: int
    ) -> list[np.ndarray]:
        """Return upper bounds on each seed's match length, as a source and as a passage.

        ``corpus_status`` gives the status of each distinct key, in sorted order, in the rest of
        the corpus: ``SHARED``, ``EARLIER``, or 0 if it does not occur there.
        """
        status = np.zeros(len(self._opens), np.uint8)
        status[self._opens] = corpus_status
        # Most keys occur only once in the whole corpus, so they cannot be part of a match.
        repeated = np.flatnonzero(
            (status >= SHARED) | ~(self._opens & np.roll(self._opens, -1))
        )
        word_indices, key_types = np.divmod(self._order.take(repeated), KEYS_PER_WORD)
        starts, counts = find_runs(np.cumsum(self._opens.take(repeated)))
        doc_ids = self._doc_ids.take(word_indices)
        status = status.take(repeated.take(starts))
        is_later = doc_ids > np.repeat(doc_ids.take(starts), counts)
        is_shared = np.repeat(
            (status >= SHARED) | is_later.take(starts + counts - 1), counts
        )
        has_earlier = np.repeat(status == EARLIER, counts) | is_later
        del repeated, starts, counts, doc_ids
        flat_indices = key_types * np.int64(len(self._at)) + word_indices
        return [
            self._connected(seeds, flat_indices[mask], max_gap)
            for mask in (is_shared, has_earlier)
        ]

    def _connected(
        self, seeds: np.ndarray, flat_indices: np.ndarray, max_gap: int
    ) -> np.ndarray:
        """Return the maximum number of words that the given keys can chain to each seed.

        ``flat_indices`` locates those keys in a flattened (key type, word) matrix.
        """
        key_mask = np.zeros((KEYS_PER_WORD, len(self._at)), bool)
        kmer_length = self._lengths[0]
        key_mask.ravel()[flat_indices] = True
        seed_indices = np.searchsorted(self._at, seeds)
        key_lengths = np.array(self._lengths, np.min_scalar_type(max(self._lengths)))
        extents = (key_mask * key_lengths[:, None]).max(axis=0).astype(np.int64)
        extents[seed_indices[extents[seed_indices] == 0]] = kmer_length
        # Space the stretches more than max_gap apart so that no chain crosses between them.
        positions = np.arange(len(extents)) + self._stretch * (
            max_gap + max(self._lengths)
        )
        kmers = np.flatnonzero(key_mask[0])
        distances = np.diff(positions[kmers])
        extents[kmers[:-1]] = np.maximum(
            extents[kmers[:-1]], distances * (distances <= kmer_length + max_gap)
        )
        starts, ends = merge_spans(
            positions[extents > 0], (positions + extents)[extents > 0]
        )
        lengths = (ends - starts)[
            np.searchsorted(starts, positions[seed_indices], "right") - 1
        ]
        # The match at either end may extend past its skip-gram, yet be too short for another.
        return lengths + 2 * (MAX_RESUME_SKIP - 1)
