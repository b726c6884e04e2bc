"""Benchmark decontamination: stream the corpus through a suffix automaton of the test items.

The corpus is never shuffled. The items are broadcast, split into chunks as needed to limit size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.execution import written
from landfall.llm.arrays import index_in, merge_spans, slice_batches, remove_spans
from landfall.llm.automaton import SuffixAutomaton
from landfall.llm.frames import pack_extra_columns, unpack_extra_columns
from landfall.llm.words import ALPHANUMERIC, TokenizedTexts, hash_ngrams, split_words

BENCHMARK_CHUNK_BYTES = 2 * 1024 * 1024
_SLICE_BYTES = 1024 * 1024
_PAIR_TABLE_BITS = 22
_FINDING_COLUMNS = {
    "n_words": "bigint",
    "spans": "array<struct<start: bigint, end: bigint>>",
    "item_ids": "array<string>",
}


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_coverage: float = 0.5,
    portion_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Remove text spans that match ``window`` or more consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A to Z lower-cased. Items shorter than the window must match in full,
    and items with no words never match. The corpus is scanned once per ``portion_bytes`` of item
    text, which limits the size of the broadcast and the automaton (about 100 bytes per text byte).

    Returns all input rows and columns, with matches removed from ``text``. Adds or replaces
    ``n_words``, ``n_hit`` (number of words removed), ``spans`` (their half-open word ranges),
    ``item_ids`` (matched item ids as sorted distinct strings, excluding nulls) and ``discarded``
    (whether the fraction of words removed exceeds ``max_coverage``). Rows are processed
    independently, regardless of id. A null text has no words and stays null.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    scanned = pack_extra_columns(docs).withColumns(
        {
            name: F.lit(None).cast(data_type)
            for name, data_type in _FINDING_COLUMNS.items()
        }
    )
    for items, is_last in _broadcast_benchmark_chunks(benchmark, portion_bytes):
        scan = partial(_scan, items=items, window=window, cut=is_last)
        scanned = scanned.mapInArrow(scan, scanned.schema)
        if not is_last:
            scanned = written(scanned)
            items.destroy()

    n_hit = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    result_columns = {
        "n_words": F.col("n_words"),
        "n_hit": n_hit,
        "spans": F.col("spans"),
        "item_ids": F.col("item_ids"),
        "discarded": n_hit > max_coverage * F.col("n_words"),
    }
    return unpack_extra_columns(scanned, docs, result_columns)


def _broadcast_benchmark_chunks(
    benchmark: DataFrame, portion_bytes: int
) -> Iterator[tuple[Broadcast, bool]]:
    """Yield ``(broadcast, is_last)`` for each benchmark chunk of about ``portion_bytes``."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    items = items.filter(F.col("text") != "").distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_chunks = math.ceil((total_bytes or 1) / portion_bytes)
    for chunk_id in range(n_chunks):
        chunk = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_chunks)) == chunk_id
        )
        yield benchmark.sparkSession.sparkContext.broadcast(
            chunk.toArrow()
        ), chunk_id == n_chunks - 1


@dataclass
class _Finding:
    spans: list[tuple[int, int]] = field(default_factory=list)
    item_ids: set[str | None] = field(default_factory=set)


class _Matcher:
    """Match benchmark items with a suffix automaton, using a bigram prefilter to skip text."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = split_words(items["text"], ALPHANUMERIC)
        self._item_ids = items["item_id"].to_pylist()
        self._window = window
        self._automaton = SuffixAutomaton(
            [words.of(row).tolist() for row in range(items.num_rows)], window
        )
        self._has_pair = np.zeros(1 << _PAIR_TABLE_BITS, bool)
        self._has_pair[self._pair_slots(words)] = True
        short_items = np.flatnonzero((words.counts > 0) & (words.counts < window))
        short_items = short_items[np.argsort(words.counts[short_items])]
        self._short_openers = words.hashes[words.bounds[short_items]]
        self._words_needed = np.append(words.counts[short_items], window)

    def add_findings(
        self, words: TokenizedTexts, findings: dict[int, _Finding]
    ) -> None:
        starts, ends = self._stretches(words)
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        for row, start, end in zip(
            rows.tolist(), starts.tolist(), ends.tolist(), strict=True
        ):
            offset = start - int(words.bounds[row])
            states = set()
            for match_start, match_end, state in self._automaton.occurrences(
                words.hashes[start:end].tolist()
            ):
                findings[row].spans.append((match_start + offset, match_end + offset))
                states.add(state)
            for state in states:
                items = self._automaton.items_of[state]
                findings[row].item_ids.update(self._item_ids[item] for item in items)

    def _stretches(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of spans long enough to contain a match.

        A match cannot cross a bigram that appears in no item, so most spans are too short.
        """
        is_boundary = np.ones(len(words.hashes) + 1, bool)
        is_boundary[1:-1] = ~self._has_pair[self._pair_slots(words)]
        is_boundary[words.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        ends = boundaries[1:]
        min_length = self._window
        if len(self._short_openers) and len(starts):
            min_length_by_word = self._words_needed[
                index_in(words.hashes, self._short_openers)
            ]
            min_length = np.minimum.reduceat(min_length_by_word, starts)
        long_enough = ends - starts >= min_length
        return starts[long_enough], ends[long_enough]

    @staticmethod
    def _pair_slots(words: TokenizedTexts) -> np.ndarray:
        return (hash_ngrams(words.hashes, 2) >> 64 - _PAIR_TABLE_BITS).view(np.int64)


def _scan(
    batches: Iterator[pa.RecordBatch], items: Broadcast, window: int, cut: bool
) -> Iterator[pa.RecordBatch]:
    """Merge one chunk's matches with earlier findings, removing the matched text if ``cut``."""
    matcher = None
    for batch in slice_batches(batches, _SLICE_BYTES):
        matcher = matcher or _Matcher(items.value, window)
        words, findings = split_words(
            batch["text"], ALPHANUMERIC
        ), _read_previous_findings(batch)
        matcher.add_findings(words, findings)

        texts = batch["text"].cast(pa.binary()).to_pylist()
        spans, item_ids = [[]] * len(texts), [[]] * len(texts)
        for row, finding in findings.items():
            spans[row] = list(
                zip(*merge_spans(*np.array(finding.spans).T), strict=True)
            )
            item_ids[row] = sorted(finding.item_ids - {None})
            if cut:
                byte_spans = [words.byte_span(row, *span) for span in spans[row]]
                texts[row] = remove_spans(texts[row], byte_spans)
        columns = [
            batch["doc_id"],
            texts,
            batch["others"],
            words.counts,
            spans,
            item_ids,
        ]
        yield pa.record_batch(columns, schema=batch.schema)


def _read_previous_findings(batch: pa.RecordBatch) -> dict[int, _Finding]:
    findings = defaultdict(_Finding)
    for row in np.flatnonzero(
        pc.list_value_length(batch["spans"]).fill_null(0)
    ).tolist():
        spans = [(span["start"], span["end"]) for span in batch["spans"][row].as_py()]
        findings[row] = _Finding(spans, set(batch["item_ids"][row].as_py()))
    return findings
