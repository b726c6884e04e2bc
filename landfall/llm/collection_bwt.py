"""External-memory Burrows-Wheeler transform (BWT) and LCP array for many short strings.

Uses the column-wise algorithm of Bauer, Cox and Rosone (2013), with the longest common prefix (LCP)
extension of Cox, Garofalo, Rosone and Sciortino (2016). Each iteration prepends one symbol to every
string. It sequentially reads the previous iteration's file and writes the next, keeping one page
in memory at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from landfall.llm.arrays import lengths_to_offsets

PAGE_ENTRIES = 128 * 1024
# Each file entry stores the symbol in its low byte and the LCP in its high byte.
MAX_COMMON_PREFIX = 254
_SYMBOLS = np.arange(256, dtype=np.uint8)


@dataclass(frozen=True)
class SuffixIndex:
    """Index of all suffixes of the strings in sorted order, with empty suffixes first."""

    bwt: np.ndarray
    """The byte preceding each suffix, or 256 if the suffix is a whole string."""
    lcp: np.ndarray
    """The LCP in bytes of each suffix with the previous one, capped at ``MAX_COMMON_PREFIX``."""
    string_rows: np.ndarray

    def suffix_rows(self, n_offsets: int) -> np.ndarray:
        """Return each suffix's row, indexed by string and offset. Undefined past a string's end."""
        next_suffix_row = np.roll(
            np.argsort(self.bwt, kind="stable"), len(self.string_rows)
        )
        rows = [self.string_rows]
        for _ in range(1, n_offsets):
            rows.append(next_suffix_row[rows[-1]])
        return np.stack(rows, axis=1)


def build_suffix_index(
    strings: np.ndarray, lengths: np.ndarray, scratch_dir: str
) -> SuffixIndex:
    """Index the first ``lengths`` bytes of each matrix row, using temp files in ``scratch_dir``."""
    longest_first = np.argsort(-lengths.astype(np.int64), kind="stable")
    columns = np.ascontiguousarray(strings[longest_first].T)
    lengths = lengths[longest_first]
    scanner, size = _PageScanner(0), 0
    with _task_temp_dir(scratch_dir) as (fs, temp_dir):
        path = f"{temp_dir}/empty"
        fs.open_output_stream(path).close()
        for column in range(int(lengths.max(initial=0)), -1, -1):
            # A string becomes active, starting with its empty suffix, when the column reaches its end.
            symbols = columns[column - 1, : np.count_nonzero(lengths >= column)]
            insertions = scanner.insertions(symbols)
            scanner, size = _PageScanner(len(symbols)), size + len(symbols)
            prev_path, path = path, f"{temp_dir}/column-{column}"
            with fs.open_input_stream(prev_path) as reader, fs.open_output_stream(
                path
            ) as writer:
                for page, offsets, string_ids in insertions.merge(reader, size):
                    writer.write(page)
                    scanner.read(page, offsets, string_ids)
            fs.delete_file(prev_path)
        with fs.open_input_stream(path) as final_reader:
            entries = np.frombuffer(final_reader.read(), "<u2")

    bwt = entries & 0xFF
    string_rows = np.empty(len(lengths), np.int64)
    string_rows[longest_first] = insertions.rows
    bwt[string_rows] = 256
    return SuffixIndex(bwt, (entries >> 8).astype(np.uint8), string_rows)


@dataclass(frozen=True)
class _Insertions:
    """The next suffix to insert for each string: its row, symbol and LCPs with both neighbours."""

    rows: np.ndarray
    symbols: np.ndarray
    above: np.ndarray
    below: np.ndarray

    def merge(
        self, reader: pa.NativeFile, size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each page of the next file, with the offsets and string ids of its new entries."""
        order = np.argsort(self.rows)
        rows = self.rows[order]
        for start in range(0, size, PAGE_ENTRIES):
            end = min(size, start + PAGE_ENTRIES)
            in_page = slice(*np.searchsorted(rows, [start, end]))
            offsets = rows[in_page] - start
            string_ids = order[in_page]
            page = np.empty(end - start, "<u2")
            is_old = np.ones(end - start, bool)
            is_old[offsets] = False
            page[is_old] = np.frombuffer(
                reader.read(2 * (len(page) - len(offsets))), "<u2"
            )
            symbols, lcp = page.view(np.uint8).reshape(-1, 2).T
            predecessors = slice(*np.searchsorted(rows, [start - 1, end - 1]))
            lcp[rows[predecessors] + 1 - start] = self.below[order[predecessors]]
            symbols[offsets], lcp[offsets] = (
                self.symbols[string_ids],
                self.above[string_ids],
            )
            yield page, offsets, string_ids


class _PageScanner:
    """Scans a file's pages in order and computes where to insert the next suffixes.

    Suffixes that start with the same symbol are ordered by their remainders. A new suffix's row
    therefore follows from the rank of its symbol (LF mapping), and its LCP on each side is one more
    than the minimum LCP up to the nearest equal symbol on that side.
    """

    def __init__(self, n_strings: int) -> None:
        self._seen = np.zeros(256, np.int64)
        self._rank = np.zeros(n_strings, np.int64)
        self._symbol, self._above, self._below = np.zeros((3, n_strings), np.uint8)
        # Only the last entry for each symbol is carried over from earlier pages, in file order.
        self._carried = (
            np.empty(0, np.uint8),
            np.empty(0, np.uint8),
            np.empty(0, np.int32),
        )

    def read(
        self, page: np.ndarray, offsets: np.ndarray, string_ids: np.ndarray
    ) -> None:
        carried_symbols, carried_lcp, carried_ids = self._carried
        n_carried = len(carried_symbols)
        symbols = np.concatenate([carried_symbols, page.astype(np.uint8)])
        lcp = np.concatenate([carried_lcp, (page >> 8).astype(np.uint8), _SYMBOLS[:1]])
        id_by_entry = np.full(len(symbols), -1, np.int32)
        id_by_entry[:n_carried], id_by_entry[n_carried + offsets] = (
            carried_ids,
            string_ids,
        )

        order = np.argsort(symbols, kind="stable")
        bucket_starts = np.append(
            np.searchsorted(symbols, _SYMBOLS, sorter=order), len(symbols)
        )
        ranks = np.flatnonzero((id_by_entry >= 0).take(order))[::-1]
        positions = order[ranks]
        string_id = id_by_entry[positions]
        symbol = symbols[positions].astype(np.int64)
        neighbours = [order[ranks - 1], positions, order.take(ranks + 1, mode="wrap")]
        min_lcp = np.minimum.reduceat(
            lcp, np.stack(neighbours, axis=1).ravel() + 1
        ).reshape(-1, 3)
        next_lcp = np.minimum(min_lcp + 1, MAX_COMMON_PREFIX)
        self._below[string_id] = next_lcp[:, 1] * (
            ranks + 1 < bucket_starts[symbol + 1]
        )

        page_bucket_starts = bucket_starts[:-1] + (self._seen > 0)
        in_page = positions >= n_carried
        string_id = string_id[in_page]
        symbol = symbol[in_page]
        ranks = ranks[in_page]
        self._above[string_id] = next_lcp[in_page, 0] * (ranks > bucket_starts[symbol])
        self._symbol[string_id] = symbol
        self._rank[string_id] = (self._seen - page_bucket_starts)[symbol] + ranks
        self._seen += bucket_starts[1:] - page_bucket_starts

        last_positions = np.sort(order[bucket_starts[1:][self._seen > 0] - 1])
        range_min_lcp = np.minimum.reduceat(
            lcp[:-1], np.append(0, last_positions[:-1] + 1)
        )
        self._carried = (
            symbols[last_positions],
            range_min_lcp,
            id_by_entry[last_positions],
        )

    def insertions(self, symbols: np.ndarray) -> _Insertions:
        """Return the next iteration's insertions: scanned strings first, then newly active ones."""
        n_scanned = len(self._rank)
        n_strings = len(symbols)
        rows = n_strings + lengths_to_offsets(self._seen)[self._symbol] + self._rank
        above, below = np.pad(
            [self._above, self._below], ((0, 0), (0, n_strings - n_scanned))
        )
        return _Insertions(
            np.append(rows, np.arange(n_scanned, n_strings)), symbols, above, below
        )


@contextmanager
def _task_temp_dir(parent: str) -> Iterator[tuple[FileSystem, str]]:
    """Create a temporary directory for one task attempt and delete it on exit."""
    fs, path = FileSystem.from_uri(parent.replace("s3a://", "s3://", 1))
    temp_dir = f"{path}/suffixes-{uuid.uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        yield fs, temp_dir
    finally:
        fs.delete_dir(temp_dir)
