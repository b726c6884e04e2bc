"""Build a vocabulary of words that occur at least twice, and encode texts as word IDs.

The vocabulary is a table keyed by 64-bit word hashes. A small vocabulary is broadcast to avoid
shuffling the texts. A larger one is sharded, and blocks of texts send lookup requests to the
shards. Both strategies produce the same IDs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.execution import written
from landfall.llm import blocks
from landfall.llm.arrays import slice_batches, sorted_distinct
from landfall.llm.frames import BroadcastObject
from landfall.llm.words import VERBATIM, split_words
from landfall.operators import joins

UNKNOWN, BOUNDARY, FIRST_WORD = 0, 1, 2
WORDS_PER_SHARD = 250_000

_ENTRY_BYTES = 20
_COUNT_BATCH_BYTES = 16 * 1024 * 1024
_CHUNK_ROWS = 2**16


class EncodedChunk(NamedTuple):
    """Up to 65,536 texts, with the vocabulary ID and frequency of each word."""

    docs: pa.RecordBatch | pa.Table
    n_words: np.ndarray
    ids: np.ndarray
    counts: np.ndarray


class _VocabularyEntries(NamedTuple):
    """Vocabulary rows, sorted by word hash."""

    words: np.ndarray
    ids: np.ndarray
    counts: np.ndarray


class Vocabulary:
    """A materialized ``table`` of ``word``, ``id`` and frequency ``n``."""

    def __init__(self, table: DataFrame) -> None:
        self.table = written(table)
        self.size, self.last_id = self.table.agg(F.count("*"), F.max("id")).first()
        if self.size and self.last_id >= np.iinfo(np.int32).max:
            raise ValueError("The ids of two words no longer fit into one long")
        self.shared = None
        if self.size * _ENTRY_BYTES <= joins.MAX_BROADCAST_BYTES:
            self.shared = BroadcastObject(
                table.sparkSession, _build_sorted_entries(self.table.toArrow())
            )

    def apply(
        self,
        docs: DataFrame,
        func: Callable[[EncodedChunk], pa.RecordBatch],
        schema: str,
        chunk_bytes: int,
    ) -> DataFrame:
        """Apply ``func`` to ``doc_id`` and ``text`` in encoded chunks of about ``chunk_bytes``."""
        if broadcast := self.shared:
            return docs.mapInArrow(
                lambda batches: map(
                    func, _encode_chunks(batches, broadcast.value, chunk_bytes)
                ),
                schema,
            )

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            ids = blocks.answers(responses, "id", np.uint32)
            vocab = _VocabularyEntries(
                _distinct_words(block), ids, blocks.answers(responses, "n", np.int64)
            )
            return pa.Table.from_batches(
                list(map(func, _encode_chunks([block], vocab, chunk_bytes)))
            )

        corpus = blocks.Blocks(docs)
        n_shards = max(corpus.count, math.ceil(self.size / WORDS_PER_SHARD))
        shard = F.shiftright(F.shiftrightunsigned("word", 32) * n_shards, 32)
        lookup_responses = (
            corpus.apply(
                partial(_build_lookup_requests, n_shards=n_shards),
                blocks.cell_schema("word"),
            )
            .groupBy("shard")
            .cogroup(self.table.withColumn("shard", shard).groupBy("shard"))
            .applyInArrow(_build_lookup_responses, blocks.cell_schema("id", "n"))
        )
        return corpus.apply_with(lookup_responses, process_block, schema)


def build_vocabulary(texts: DataFrame) -> tuple[Vocabulary, int]:
    """Return the vocabulary of words that occur at least twice, and the total token count.

    IDs are assigned round-robin across shards, by descending frequency within each, so frequent
    words get small IDs that compress well.
    """
    counts = written(
        texts.mapInArrow(_count_words, "word bigint, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    is_repeated = F.col("n") > 1
    n_tokens, vocab_size = counts.agg(F.sum("n"), F.count_if(is_repeated)).first()
    n_shards = max(1, math.ceil(vocab_size / WORDS_PER_SHARD))
    shard = F.pmod("word", F.lit(n_shards))
    rank = (
        F.row_number()
        .over(Window.partitionBy(shard).orderBy(F.desc("n"), "word"))
        .cast("long")
    )
    entries = counts.filter(is_repeated).withColumn(
        "id", FIRST_WORD + (rank - 1) * n_shards + shard
    )
    return Vocabulary(entries), n_tokens or 0


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in slice_batches(batches, _COUNT_BATCH_BYTES):
        words, counts = np.unique(_split(chunk)[0], return_counts=True)
        yield pa.record_batch({"word": words.view(np.int64), "n": counts})


def _split(docs: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return all word hashes and the word count of each text."""
    tokenized = [
        split_words(batch["text"], VERBATIM) for batch in slice_batches([docs])
    ]
    hashes = np.concatenate([words.hashes for words in tokenized])
    return hashes, np.concatenate([words.counts for words in tokenized])


def _distinct_words(docs: pa.Table) -> np.ndarray:
    return sorted_distinct(_split(docs)[0])


def _build_sorted_entries(rows: pa.Table) -> _VocabularyEntries:
    words, ids, counts = (rows[name].to_numpy() for name in ("word", "id", "n"))
    order = np.argsort(words.view(np.uint64))
    return _VocabularyEntries(
        words.view(np.uint64)[order], ids.astype(np.uint32)[order], counts[order]
    )


def _look_up_words(
    words: np.ndarray, vocab: _VocabularyEntries
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's ID and frequency, or ``UNKNOWN`` and 0 for out-of-vocabulary words."""
    if not len(vocab.words):
        return np.full(len(words), UNKNOWN, np.uint32), np.zeros(len(words), np.int64)
    encoded = pa.array(words).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    inverse = encoded.indices.to_numpy()
    indices = np.searchsorted(vocab.words[:-1], distinct)
    in_vocab = vocab.words[indices] == distinct
    return (
        np.where(in_vocab, vocab.ids[indices], UNKNOWN)[inverse],
        (vocab.counts[indices] * in_vocab)[inverse],
    )


def _encode_chunks(
    batches: Iterable[pa.RecordBatch | pa.Table],
    vocab: _VocabularyEntries,
    chunk_bytes: int,
) -> Iterator[EncodedChunk]:
    slices = (
        b.slice(i, _CHUNK_ROWS)
        for b in batches
        for i in range(0, b.num_rows, _CHUNK_ROWS)
    )
    for docs in slice_batches(slices, chunk_bytes):
        words, n_words = _split(docs)
        yield EncodedChunk(docs, n_words, *_look_up_words(words, vocab))


def _build_lookup_requests(docs: pa.Table, n_shards: int) -> pa.Table:
    words = _distinct_words(docs)
    return blocks.to_cells(docs, words, n_shards, word=words)


def _build_lookup_responses(cells: pa.Table, rows: pa.Table) -> pa.Table:
    ids, counts = _look_up_words(
        blocks.read_entries(cells, "word", np.uint64), _build_sorted_entries(rows)
    )
    return blocks.build_response_cells(cells, id=ids, n=counts)
