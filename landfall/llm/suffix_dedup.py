"""Exact substring deduplication with sharded suffix arrays.

Every window of ``min_length`` bytes has an *anchor* (a minimizer): the minimum hash of its shorter
substrings. Equal windows have equal anchors. Consecutive windows with one anchor form a *fragment*.

1. Count anchors. A fragment whose anchor occurs in no other document cannot contain duplicates.
2. Shard the remaining fragments by anchor and sort their suffixes. Equal windows are then adjacent
   with a long common prefix, and all but those with the smallest doc ID are flagged as duplicates.
3. Send the flags back to the documents and remove the duplicate spans.

Fragments have bounded length, so the column-wise construction takes a few dozen steps regardless of
document length. To avoid skew, fragments with a hot anchor are sharded window by window instead.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from landfall.llm import blocks
from landfall.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    expand_ranges,
    merge_spans,
    mix64,
    is_run_start,
    raw_bytes,
    find_runs,
    sliding_min,
    unaligned_view,
)
from landfall.llm.collection_bwt import MAX_COMMON_PREFIX, build_suffix_index
from landfall.storage import shared_folder

HOT_ANCHOR_FRAGMENTS = 100_000
# Approximate number of fragments per suffix index. Bounds a shard's memory usage.
_FRAGMENTS_PER_INDEX = 50_000
_WINDOW_BATCH_SIZE = 32 * 1024
_UNIQUE, _SHARED, _HOT = range(3)
_RESULT_SCHEMA = """
    doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary
"""


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 50, scratch_dir: str | None = None
) -> DataFrame:
    """Remove substrings of ``min_length`` or more bytes that also occur under a smaller doc ID.

    Texts are compared as raw UTF-8 bytes, and matches never cross document boundaries. Tasks write
    their sequential files to ``scratch_dir``, a shared directory that PyArrow can open. It defaults
    to the session's checkpoint directory.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, half-open) and ``kept``
    for every row. ``kept`` is binary because a removal may split a character. Null texts are
    treated as empty. Rows with the same ID are not deduplicated against each other, and rows with
    a null ID are excluded from matching.
    """
    if not 1 <= min_length <= MAX_COMMON_PREFIX:
        raise ValueError(f"min_length must be between 1 and {MAX_COMMON_PREFIX}")
    corpus = blocks.Blocks(docs)
    stages = _DedupStages(
        min_length, corpus.count, scratch_dir or shared_folder(docs.sparkSession)
    )
    anchor_classes = (
        corpus.apply(stages.send_anchors, blocks.cell_schema("key", "log_count"))
        .groupBy("shard")
        .applyInArrow(_classify_anchors, blocks.cell_schema("spread"))
    )
    duplicate_masks = (
        corpus.apply_with(
            anchor_classes,
            stages.send_fragments,
            blocks.cell_schema("text", "id", "group"),
        )
        .groupBy("shard")
        .applyInArrow(
            lambda cells: stages.find_repeats(cells), blocks.cell_schema("repeats")
        )
    )
    responses = anchor_classes.unionByName(duplicate_masks, allowMissingColumns=True)
    return corpus.apply_with(responses, stages.cut, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _Fragments:
    """Runs of consecutive windows in a block's concatenated texts."""

    key: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    doc_id: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> _Fragments:
        return _Fragments(
            self.key[rows], self.start[rows], self.n_windows[rows], self.doc_id[rows]
        )

    def split(
        self, max_windows: np.ndarray | int
    ) -> tuple[_Fragments, np.ndarray, np.ndarray]:
        """Return chunks of up to ``max_windows`` windows, with their parent indices and offsets."""
        counts = -(-self.n_windows // max_windows)
        parent_idx = np.repeat(np.arange(len(counts)), counts)
        max_windows = np.broadcast_to(max_windows, counts.shape)[parent_idx]
        offset = expand_ranges(0, counts) * max_windows
        parents = self[parent_idx]
        n_windows = np.minimum(parents.n_windows - offset, max_windows)
        return (
            _Fragments(parents.key, parents.start + offset, n_windows, parents.doc_id),
            parent_idx,
            offset,
        )


class _DeduplicatedFragments:
    """Distinct fragment texts, each owned by the smallest doc ID that contains it."""

    def __init__(self, texts: np.ndarray, doc_ids: np.ndarray) -> None:
        buffers = [None, pa.py_buffer(texts.ravel())]
        encoded = pa.Array.from_buffers(pa.binary(texts.shape[1]), len(texts), buffers)
        self._number = encoded.dictionary_encode().indices.to_numpy()
        self.first = np.flatnonzero(is_run_start(np.maximum.accumulate(self._number)))
        self.owners = doc_ids[self.first]
        np.minimum.at(self.owners, self._number, doc_ids)
        self._is_later = doc_ids > self.owners[self._number]
        self._every_window = (1 << texts[:, -1].astype(np.int64)) - 1

    def unfold(self, repeats: np.ndarray) -> np.ndarray:
        """Expand the duplicate-window bitmasks of the distinct texts to every original fragment."""
        return np.where(self._is_later, self._every_window, repeats[self._number])


class _CandidateWindows:
    """Candidates that a block sends to the shards, with a mapping from results back to its windows.

    Built once to send requests and again to remove duplicates, possibly on different executors, so
    the candidate order must be deterministic and never depend on how a sort breaks ties.
    """

    def __init__(
        self, stages: _DedupStages, docs: pa.Table, spread: np.ndarray
    ) -> None:
        data, fragments = stages.fragments(docs)
        key_order = np.argsort(fragments.key)
        (starts, counts), ids = (
            find_runs(fragments.key[key_order]),
            fragments.doc_id[key_order],
        )
        shared_in_block = np.logical_or.reduceat(
            ids != np.repeat(ids[starts], counts), starts
        )
        anchor_classes = np.empty(len(key_order), np.uint8)
        anchor_classes[key_order] = np.repeat(
            np.maximum(spread, shared_in_block), counts
        )
        shared = fragments[anchor_classes != _UNIQUE]
        spread = anchor_classes[anchor_classes != _UNIQUE]

        self._starts = shared.start
        self._fragments = _DeduplicatedFragments(
            stages.texts(data, shared), shared.doc_id
        )
        is_hot = spread[self._fragments.first] == _HOT
        max_windows = np.where(is_hot, 1, stages.max_windows)
        chunks, parent_idx, offset = shared[self._fragments.first].split(max_windows)
        texts = stages.texts(data, chunks)
        is_hot_chunk = is_hot[parent_idx]
        chunks.key[is_hot_chunk] = _row_hashes(texts[is_hot_chunk])

        order = np.argsort(chunks.key, kind="stable")
        self._parent = parent_idx[order]
        self._offset = offset[order]
        texts = texts[order]
        self._pieces = _DeduplicatedFragments(
            texts, self._fragments.owners[self._parent]
        )
        self.keys, self.texts = (
            chunks.key[order][self._pieces.first],
            texts[self._pieces.first],
        )
        self.owners = self._pieces.owners

    def repeated_runs(self, repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last position of each run of duplicate windows within a fragment."""
        fragment_masks = np.zeros(len(self._fragments.first), np.int64)
        np.add.at(
            fragment_masks, self._parent, self._pieces.unfold(repeats) << self._offset
        )
        bits = self._fragments.unfold(fragment_masks)
        starts = self._starts[bits != 0]
        bits = bits[bits != 0].astype("<u4")

        def decode_positions(masks: np.ndarray) -> np.ndarray:
            set_bits = np.flatnonzero(
                np.unpackbits(masks.view(np.uint8), bitorder="little").view(bool)
            )
            return starts[set_bits >> 5] + (set_bits & 31)

        return decode_positions(bits & ~(bits << 1)), decode_positions(
            bits & ~(bits >> 1)
        )


@dataclass(frozen=True)
class _DedupStages:
    """The per-block and per-shard stages of the deduplication pipeline."""

    min_length: int
    n_shards: int
    scratch: str

    @property
    def max_windows(self) -> int:
        """Window limit per fragment: fits a 32-bit mask, with anchors about half a window long."""
        return min(32, self.min_length // 2 + 2, self.min_length)

    @property
    def width(self) -> int:
        return self.min_length + self.max_windows

    def send_anchors(self, docs: pa.Table) -> pa.Table:
        """Emit anchor counts. 32-bit keys suffice, as a collision only adds an extra candidate."""
        keys = np.sort(self.fragments(docs)[1].key)
        starts, counts = find_runs(keys)
        keys = keys[starts]
        log_count = np.log2(counts).astype(np.uint8)
        truncated_keys = keys.astype(np.uint32)
        return blocks.to_cells(
            docs, keys, self.n_shards, key=truncated_keys, log_count=log_count
        )

    def send_fragments(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        candidates = _CandidateWindows(
            self, docs, blocks.answers(responses, "spread", np.uint8)
        )
        columns = {
            "text": candidates.texts,
            "id": candidates.owners,
            "group": candidates.keys.astype(np.uint8),
        }
        return blocks.to_cells(docs, candidates.keys, self.n_shards, **columns)

    def find_repeats(self, cells: pa.Table) -> pa.Table:
        texts = blocks.read_entries(cells, "text", np.uint8).reshape(-1, self.width)
        deduped = _DeduplicatedFragments(
            texts, blocks.read_entries(cells, "id", np.int64)
        )
        n_groups = -(-len(deduped.first) // _FRAGMENTS_PER_INDEX)
        groups = (
            blocks.read_entries(cells, "group", np.uint8)[deduped.first].astype(int)
            % n_groups
        )
        repeats = np.zeros(len(groups), np.int64)
        for group in np.unique(groups):
            rows = groups == group
            repeats[rows] = self._repeated_windows(
                texts[deduped.first[rows]], deduped.owners[rows]
            )
        return blocks.build_response_cells(
            cells, repeats=deduped.unfold(repeats).astype(np.uint32)
        )

    def _repeated_windows(self, texts: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return a bitmask per fragment of the windows that also occur under a smaller doc ID."""
        n_windows = texts[:, -1].astype(np.int64)
        offsets = np.arange(self.max_windows)
        index = build_suffix_index(texts, n_windows + self.min_length - 1, self.scratch)
        is_window = offsets < n_windows[:, None]
        lcp_interval = np.cumsum(index.lcp < self.min_length, dtype=np.int32)
        lcp_interval = lcp_interval[index.suffix_rows(self.max_windows)[is_window]]
        window_doc_ids = np.repeat(doc_ids, n_windows)
        min_doc_ids = np.full(len(index.lcp) + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, lcp_interval, window_doc_ids)
        is_duplicate = np.zeros_like(is_window)
        is_duplicate[is_window] = window_doc_ids > min_doc_ids[lcp_interval]
        return is_duplicate @ (1 << offsets)

    def cut(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        candidates = _CandidateWindows(
            self, docs, blocks.answers(responses, "spread", np.uint8)
        )
        first, last = candidates.repeated_runs(
            blocks.answers(responses, "repeats", np.uint32)
        )
        data, bounds = raw_bytes(docs["text"])
        # Leave a one-position gap between texts so that spans never merge across documents.
        rows = np.searchsorted(bounds, first, "right") - 1
        padded_bounds = bounds + np.arange(len(bounds))
        starts, ends = merge_spans(first + rows, last + rows + self.min_length)
        rows = np.searchsorted(padded_bounds, starts, "right") - 1
        span_offsets = np.searchsorted(starts, padded_bounds).astype(np.int32)

        cut_points = np.stack([starts - rows, ends - rows], axis=1).ravel()
        segment_bounds = np.concatenate([[0], cut_points, [len(data)]])
        output_bytes = data[
            np.repeat(
                np.arange(len(segment_bounds) - 1) % 2 == 0, np.diff(segment_bounds)
            )
        ]
        output_bounds = (
            bounds - lengths_to_offsets(ends - starts)[span_offsets]
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(output_bounds), pa.py_buffer(output_bytes)]
        relative_spans = [starts - padded_bounds[rows], ends - padded_bounds[rows]]
        spans = pa.StructArray.from_arrays(relative_spans, ["start", "end"])
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": np.diff(bounds),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": pa.Array.from_buffers(pa.binary(), docs.num_rows, buffers),
            }
        )

    def fragments(self, docs: pa.Table) -> tuple[np.ndarray, _Fragments]:
        """Return a block's padded bytes and fragments that cover each window exactly once."""
        docs = blocks.drop_null_ids(docs)
        data, bounds = raw_bytes(docs["text"])
        n_bytes = len(data)
        data = np.pad(data, (0, self.width + 8))
        is_boundary = np.zeros(n_bytes + 1, bool)
        is_boundary[bounds] = is_boundary[
            np.maximum(bounds - self.min_length + 1, 0)
        ] = True
        starts = [np.empty(0, np.int64)]
        keys = [np.empty(0, np.uint64)]
        for batch_start in range(0, n_bytes, _WINDOW_BATCH_SIZE):
            batch_end = min(batch_start + _WINDOW_BATCH_SIZE, n_bytes)
            anchors = self._anchors(data[batch_start:], batch_end - batch_start)
            run_starts = np.flatnonzero(
                is_run_start(anchors) | is_boundary[batch_start:batch_end]
            )
            starts.append(run_starts + batch_start)
            keys.append(mix64(anchors[run_starts]))

        start = np.concatenate(starts)
        fragments_per_doc = np.diff(np.searchsorted(start, bounds))
        doc_id = np.repeat(docs["doc_id"].to_numpy(), fragments_per_doc)
        runs = _Fragments(
            np.concatenate(keys), start, np.diff(start, append=n_bytes), doc_id
        )
        within_text = start + self.min_length <= np.repeat(
            bounds[1:], fragments_per_doc
        )
        return data, runs[within_text].split(self.max_windows)[0]

    def _anchors(self, data: np.ndarray, n_windows: int) -> np.ndarray:
        length = self.min_length - self.max_windows + 1
        count = n_windows + self.max_windows - 1
        chunks = unaligned_view(data[: count + length + 7], "<u8").copy()
        chunks <<= 8 * max(0, 8 - length)
        chunks ^= chunks >> 29
        hashes = np.zeros(count, np.uint64)
        for offset in [*range(0, length - 8, 8), max(0, length - 8)]:
            hashes += chunks[offset : offset + count]
            hashes *= GOLDEN_RATIO_64
        return sliding_min(hashes, self.max_windows)

    def texts(self, data: np.ndarray, fragments: _Fragments) -> np.ndarray:
        """Encode each fragment as a zero-padded row whose last byte is its window count."""
        lengths = np.arange(self.max_windows + 1) + self.min_length - 1
        masks = (np.arange(self.width) < lengths[:, None]) * np.uint8(0xFF)
        texts = sliding_window_view(data, self.width)[fragments.start]
        texts &= masks[fragments.n_windows]
        texts[:, -1] = fragments.n_windows
        return texts


def _classify_anchors(cells: pa.Table) -> pa.Table:
    """Classify each anchor as unique to one block, shared between blocks, or hot."""
    keys = blocks.read_entries(cells, "key", np.uint32)
    order = np.argsort(keys)
    starts, n_blocks = find_runs(keys[order])
    counts = np.left_shift(
        1, blocks.read_entries(cells, "log_count", np.uint8)[order], dtype=np.int64
    )
    anchor_classes = np.select(
        [np.add.reduceat(counts, starts) > HOT_ANCHOR_FRAGMENTS, n_blocks > 1],
        [_HOT, _SHARED],
        _UNIQUE,
    )
    spread = np.empty(len(keys), np.uint8)
    spread[order] = np.repeat(anchor_classes, n_blocks)
    return blocks.build_response_cells(cells, spread=spread)


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view(np.uint64).T:
        hashes = mix64(hashes + column)
    return hashes
