"""Small NumPy and Arrow helpers for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is worked on in slices of about this size, so that temporary arrays stay in the CPU cache.
SLICE_BYTES = 256 * 1024

# The multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All indices of the ranges with these starts and lengths, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the row before in any column."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return opens


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of every run of equal rows."""
    starts = np.flatnonzero(is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[is_run_start(values)]


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """The stable order of random 64-bit values."""
    return sort_hashes(hashes)[0]


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """:func:`hash_order` and the values in it. Sorting them with their index inside is faster."""
    mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~mask
    order |= np.arange(len(hashes), dtype=np.min_scalar_type(mask))
    order.sort()
    order &= mask
    order = order.view(np.int64)
    hashes = hashes.take(order)
    # Only values that differ in nothing but the bits lent to the index can be out of order.
    unsorted = sorted_distinct(hashes[1:][hashes[1:] < hashes[:-1]] & ~mask)
    starts = np.searchsorted(hashes, unsorted)
    at = expand_ranges(
        starts, np.searchsorted(hashes, unsorted | mask, "right") - starts
    )
    mended = at[np.argsort(hashes[at], kind="stable")]
    order[at], hashes[at] = order[mended], hashes[mended]
    return order, hashes


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def index_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The index of each value in ``known``, or -1."""
    return pc.index_in(pa.array(values), pa.array(known)).fill_null(-1).to_numpy()


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs covered by half-open spans, in order. Spans that touch are one run."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def remove_spans(data: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """The bytes outside ordered, disjoint, half-open spans."""
    edges = [0, *(edge for span in spans for edge in span), len(data)]
    return b"".join(
        data[start:end] for start, end in zip(edges[::2], edges[1::2], strict=True)
    )


def raw_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated bytes of a string or binary column (null: empty), and each row's bounds."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unaligned_view(data: bytes | np.ndarray, dtype: str) -> np.ndarray:
    """A view of the integer that starts at every byte, as far as a whole one fits."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def slice_batches[Rows: (pa.RecordBatch, pa.Table)](
    batches: Iterable[Rows], size: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Cut batches between rows into non-empty slices of ``size`` bytes of text plus one row."""
    for batch in batches:
        lengths = np.asarray(pc.binary_length(batch["text"]).fill_null(0)) + 1
        starts, _ = find_runs(lengths_to_offsets(lengths)[:-1] // size)
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)
