"""Collinear chaining of exact matches and chain alignment for a pair of texts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise, product
from operator import itemgetter
from typing import NamedTuple

import numpy as np

# A :class:`Match` or a plain tuple of its fields, which is much cheaper to construct.
Run = tuple[int, int, int]

# When extending a chain, skip up to this many words, provided this many words then match.
MAX_RESUME_SKIP = 3
_SKIPS = sorted(
    product(range(MAX_RESUME_SKIP + 1), repeat=2),
    key=lambda skip: (max(skip), -min(skip)),
)[1:]


class Match(NamedTuple):
    """An exact match of ``length`` words, starting at ``x`` in the text and ``y`` in the source."""

    x: int
    y: int
    length: int


class Alignment(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


class _MaxFenwickTree:
    """A 1-indexed Fenwick tree for prefix maximum queries over (value, item) pairs."""

    _NOTHING = (float("-inf"), -1)

    def __init__(self, size: int) -> None:
        self._tree = [self._NOTHING] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        tree, size = self._tree, len(self._tree)
        while index < size and entry > tree[index]:
            tree[index] = entry
            index += index & -index

    def best(self, index: int) -> tuple[float, int]:
        tree = self._tree
        entry = tree[index]
        while index := index & index - 1:
            if tree[index] > entry:
                entry = tree[index]
        return entry


def chain_scores(
    matches: Sequence[Run], gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the best chain score ending at each match and its predecessor index (-1 if none).

    ``matches`` must be sorted by ``x``. A chain's score is its matched word count minus ``gap_cost``
    for each word skipped in either text. The gap penalty separates into one term per match, so the
    best predecessor is a prefix maximum over the matches that have already ended (Abouelhoda and
    Ohlebusch, 2005). Runs in O(n log n) for n matches.
    """
    scores = [length for _, _, length in matches]
    predecessors = [-1] * len(matches)
    if len(matches) < 2:
        return scores, predecessors
    max_x = matches[-1][0]
    max_y = max([y for _, y, _ in matches])
    endpoints = [
        (x + length, y + length, index)
        for index, (x, y, length) in enumerate(matches)
        if x + length <= max_x and y + length <= max_y
    ]
    if not endpoints:
        return scores, predecessors
    endpoints.sort(key=itemgetter(0), reverse=True)
    source_ends = sorted({source_end for _, source_end, _ in endpoints})
    tree = _MaxFenwickTree(len(source_ends))
    first = bisect_left(matches, endpoints[-1][:1])
    for current, (x, y, length) in enumerate(matches[first:], first):
        while endpoints and endpoints[-1][0] <= x:
            end, source_end, index = endpoints.pop()
            priority = scores[index] + gap_cost * (end + source_end)
            tree.offer(bisect_right(source_ends, source_end), (priority, index))
        if y >= source_ends[0]:
            priority, index = tree.best(bisect_right(source_ends, y))
            if (gain := priority - gap_cost * (x + y)) > 0:
                scores[current], predecessors[current] = length + gain, index
    return scores, predecessors


def find_chains(
    matches: Sequence[Run], gap_cost: float, max_gap: int
) -> Iterator[list[Run]]:
    """Yield disjoint chains, best first, split at gaps of over ``max_gap`` words in either text."""
    scores, predecessors = chain_scores(matches, gap_cost)
    # The extra trailing entry is a sentinel for predecessor index -1.
    visited = [False] * len(matches) + [True]
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        if visited[index]:
            continue
        chain, visited[index] = [matches[index]], True
        while not visited[index := predecessors[index]]:
            (x, y, length), (next_x, next_y, _) = matches[index], chain[-1]
            if next_x - x - length > max_gap or next_y - y - length > max_gap:
                break
            chain.append(matches[index])
            visited[index] = True
        chain.reverse()
        yield chain


def alignments(
    chain: Sequence[Run],
    words: Sequence[int],
    source: Sequence[int],
    min_words: int,
    min_identity: float,
) -> Iterator[Alignment]:
    """Yield the chain's alignment if it meets both thresholds, or else those of subchains that do.

    Splitting keeps a spurious match after a wide gap, such as a shared footer, from masking the
    passage before it.
    """
    return Aligner(words, source, min_words, min_identity).alignments(chain)


class Aligner:
    """Aligns chains between one text and one source, caching work shared across chains."""

    def __init__(
        self,
        words: Sequence[int],
        source: Sequence[int],
        min_words: int,
        min_identity: float,
    ) -> None:
        self._words = words
        self._source = source
        self._gaps = {}
        self._min_words = min_words
        self._min_identity = min_identity
        self._ahead = _MatchExtender(words, source)
        self._back = _MatchExtender(words[::-1], source[::-1])

    def alignments(self, chain: Sequence[Run]) -> Iterator[Alignment]:
        """See :func:`alignments`."""
        stack = [(chain, True)] if chain else []
        while stack:
            subchain, allow_skips = stack.pop()
            alignment = self._align(subchain, allow_skips)
            if alignment is None:
                continue
            if alignment.identity >= self._min_identity:
                yield alignment
            elif len(subchain) > 1:
                split = _find_widest_gap(subchain)
                stack += [
                    (subchain[split:], allow_skips),
                    (subchain[:split], allow_skips),
                ]
            elif allow_skips:
                stack.append((subchain, False))

    def _align(self, chain: Sequence[Run], allow_skips: bool) -> Alignment | None:
        """Extend both ends of a chain and count its edits, or return None if it is too short."""
        (x, y, _), (last_x, last_y, length) = chain[0], chain[-1]
        size = len(self._words)
        source_size = len(self._source)
        rev_end, source_rev_end, left_edits = self._back.follow(
            size - x, source_size - y, allow_skips
        )
        end, source_end, right_edits = self._ahead.follow(
            last_x + length, last_y + length, allow_skips
        )
        if end - (size - rev_end) < self._min_words:
            return None
        edits = left_edits + sum(map(self._gap_edits, pairwise(chain))) + right_edits
        return Alignment(
            size - rev_end, end, source_size - source_rev_end, source_end, edits
        )

    def _gap_edits(self, gap: tuple[Run, Run]) -> int:
        if gap not in self._gaps:
            (x, y, length), (next_x, next_y, _) = gap
            skipped = (
                self._words[x + length : next_x],
                self._source[y + length : next_y],
            )
            self._gaps[gap] = edit_distance(*skipped)
        return self._gaps[gap]


class _MatchExtender:
    """Extends matches between two sequences. Memoised, as extensions converge in periodic texts."""

    def __init__(self, words: Sequence[int], source: Sequence[int]) -> None:
        self._words = words
        self._source = source
        self._known = {}

    def follow(self, x: int, y: int, allow_skips: bool) -> tuple[int, int, int]:
        """Extend a match from ``x`` and ``y`` and return both end positions and the edit count."""
        words = self._words
        source = self._source
        skips = []
        edits = 0
        size, source_size = len(words), len(source)
        while True:
            while x < size and y < source_size and words[x] == source[y]:
                x, y = x + 1, y + 1
            if not allow_skips:
                return x, y, 0
            if (x, y) in self._known:
                x, y, edits = self._known[x, y]
                break
            window = words[x : x + 2 * MAX_RESUME_SKIP]
            source_window = source[y : y + 2 * MAX_RESUME_SKIP]
            dx, dy = _find_min_skip(window, source_window)
            if not dx and not dy:
                self._known[x, y] = x, y, 0
                break
            skips.append(((x, y), edit_distance(window[:dx], source_window[:dy])))
            x, y = x + dx, y + dy
        for position, cost in reversed(skips):
            edits += cost
            self._known[position] = x, y, edits
        return x, y, edits


def _find_min_skip(words: Sequence[int], source: Sequence[int]) -> tuple[int, int]:
    """Return the fewest words to skip in each sequence to match again, or (0, 0) if no skip works."""
    max_dx = len(words) - MAX_RESUME_SKIP
    max_dy = len(source) - MAX_RESUME_SKIP
    if (
        max_dx >= 0
        and max_dy >= 0
        and not set(words[MAX_RESUME_SKIP - 1 : MAX_RESUME_SKIP + 1]).isdisjoint(source)
    ):
        for dx, dy in _SKIPS:
            if dx <= max_dx and dy <= max_dy and words[dx] == source[dy]:
                if (
                    words[dx : dx + MAX_RESUME_SKIP]
                    == source[dy : dy + MAX_RESUME_SKIP]
                ):
                    return dx, dy
    return 0, 0


def _find_widest_gap(chain: Sequence[Run]) -> int:
    """Return the index of the match after the widest gap. Ties go to the gap nearest the middle."""

    def gap_key(index: int) -> tuple[int, int]:
        (x, y, length), (next_x, next_y, _) = chain[index - 1], chain[index]
        return max(next_x - x, next_y - y) - length, -abs(2 * index - len(chain))

    return max(range(1, len(chain)), key=gap_key)


def find_maximal_matches(
    words: np.ndarray, source: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Find the maximal exact matches of at least ``size`` words in two short texts, in sorted order.

    Returns ``x``, ``y``, the length, and whether an alignment can extend left and right of each.
    """
    padding = 2 * MAX_RESUME_SKIP
    equal = np.zeros((len(words) + 2 * padding, len(source) + 2 * padding), bool)
    equal[padding:-padding, padding:-padding] = words[:, None] == source
    # In the flattened row-major matrix, a step along a diagonal is a constant stride.
    width, step = equal.shape[1], equal.shape[1] + 1
    seeds = can_resume = equal.ravel()
    for _ in range(size - 1):
        seeds = seeds[:-step] & seeds[step:]
    for _ in range(MAX_RESUME_SKIP - 1):
        can_resume = can_resume[:-step] & can_resume[step:]
    for shift in (1, width) * MAX_RESUME_SKIP:
        can_resume = can_resume[:-shift] | can_resume[shift:]
    (edges,) = (seeds[:-step] != seeds[step:]).nonzero()
    edges = edges[(edges % step).argsort(kind="stable")].reshape(-1, 2) + step
    starts, ends = edges[edges[:, 0].argsort()].T
    ends = ends + (size - 1) * step
    lookback = starts - padding * step
    return (
        *np.divmod(lookback, width),
        (ends - starts) // step,
        can_resume[lookback],
        can_resume[ends],
    )


def edit_distance(left: Sequence[int], right: Sequence[int]) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999)."""
    if not len(left) or not len(right):
        return len(left) + len(right)
    match_masks = {}
    for index, word in enumerate(left):
        match_masks[word] = match_masks.get(word, 0) | 1 << index
    v_pos = column_mask = (1 << len(left)) - 1
    v_neg = 0
    for word in right:
        equal = match_masks.get(word, 0)
        diag_zero = ((equal & v_pos) + v_pos) ^ v_pos | equal | v_neg
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (diag_zero & v_pos) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & column_mask
        v_neg = diag_zero & h_pos & column_mask
    return len(right) + v_pos.bit_count() - v_neg.bit_count()


def least_edits(words: np.ndarray, sources: np.ndarray, seed_words: int) -> np.ndarray:
    """Return the minimum edits needed to extend a seed, indexed by extension length and row pair.

    An alignment must end on a seed or a resumed match. Lengths where none can end get a large
    sentinel value.
    """
    words, sources = np.ascontiguousarray(words.T), np.ascontiguousarray(sources.T)
    dtype = np.min_scalar_type(-len(sources) - 2)
    columns = np.arange(len(sources) + 1, dtype=dtype)[:, None]
    sentinel = dtype.type(np.iinfo(dtype).max)
    # Each DP cell stores its cost minus its column, so skipping source words is a running minimum.
    row, buffer = np.zeros((2, len(columns), words.shape[1]), dtype)
    run_length = np.zeros(row.shape, np.int8)
    min_run = min(MAX_RESUME_SKIP, seed_words)
    run_length[0] = min_run
    min_edits = np.zeros((len(words) + 1, words.shape[1]), np.int32)
    too_short = run_length < min_run
    for length, word in enumerate(words, 1):
        equal = (sources == word).view(np.int8)
        np.minimum(row[:-1] - equal, row[1:] + 1, out=row[1:])
        row[0] = length
        for step in (1 << bit for bit in range(len(sources).bit_length())):
            buffer[:step] = row[:step]
            np.minimum(row[step:], row[:-step], out=buffer[step:])
            row, buffer = buffer, row
        np.multiply(
            run_length[:-1] + too_short[:-1].view(np.int8), equal, out=run_length[1:]
        )
        run_length[0] = 0
        too_short = run_length < min_run
        min_edits[length] = ((row + columns) | too_short.view(np.int8) * sentinel).min(
            axis=0
        )
    min_edits[min_edits == sentinel] = 2**30
    return min_edits


def unshared_words(
    words: np.ndarray, sources: np.ndarray, seed_words: int
) -> np.ndarray:
    """Compute a lower bound on :func:`least_edits` in linear time by ignoring word order."""
    offsets = 256 * np.arange(len(words))
    words, sources = (
        side.T.astype(np.uint8, order="C") + offsets for side in (words, sources)
    )
    count_diff = np.zeros(256 * len(offsets), np.min_scalar_type(-len(words) - 1))
    min_edits = np.zeros((len(words) + 1, len(offsets)), np.int32)
    after_add, after_sub = np.empty((2, *words.shape), count_diff.dtype)
    for word, source, add_row, sub_row in zip(
        words, sources, after_add, after_sub, strict=True
    ):
        count_diff[word] = np.add(count_diff.take(word), 1, out=add_row)
        count_diff[source] = np.subtract(count_diff.take(source), 1, out=sub_row)
    min_edits[1:] = (after_add > 0).view(np.int8) - (after_sub >= 0).view(np.int8)
    for previous_row, row in pairwise(min_edits):
        row += previous_row
    absent = np.ones(len(count_diff), bool)
    absent[sources.ravel()] = False
    absent = absent.take(words)
    cannot_end = np.zeros_like(absent)
    for lag in range(min(MAX_RESUME_SKIP, seed_words, len(words))):
        cannot_end[lag:] |= absent[: len(words) - lag]
    np.maximum(min_edits[1:], cannot_end * np.int32(2**30), out=min_edits[1:])
    return min_edits
