"""Fuzzy substring deduplication using the seed-chain-align approach of sequence aligners.

1. Use every word k-mer as a seed and join it with its first occurrence in the corpus. This yields
   one match per occurrence, regardless of how many documents contain the passage.
2. Chain the matches between each document and each earlier source.
3. Join each chain with the surrounding source words and align them.
4. Compare each unresolved seed (seen earlier but not yet covered by a passage) with all of its
   earlier occurrences (see :mod:`landfall.llm.contexts`). Occurrences whose context has too little
   repeated text to form a passage are pruned (see :mod:`landfall.llm.stretches`).

Step 4 is needed because, in a passage made up of common lines, each short seed may first occur in a
different document. It is expensive, so passage-length long seeds are used as well. Their first
occurrence is always a valid source, so they resolve most exact duplicates before step 4.

Texts are tokenized once, and all steps read the compressed words. Step 4 shuffles several times the
corpus size, so it runs in passes that each shuffle about as many bytes as the corpus contains.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from landfall.execution import (
    short_lived_shuffles,
    written,
    written_for_now,
    materialize_in_passes,
)
from landfall.llm import blocks
from landfall.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    argsort_hashes,
    index_in,
    merge_spans,
    mix64,
    is_run_start,
    raw_bytes,
    find_runs,
    slice_batches,
    sliding_min,
    sort_hashes,
    remove_spans,
)
from landfall.llm.chaining import Match, alignments, find_chains
from landfall.llm.contexts import NO_WORD, ContextSearch, pack_seed_locations
from landfall.llm.packing import compress, decompress
from landfall.llm.stretches import (
    EARLIER,
    KEYS_PER_WORD,
    SHARED,
    Stretches,
    find_first_doc_ids,
    spans_to_stretches,
)
from landfall.llm.words import ALPHANUMERIC, hash_ngrams, split_words

# Shuffles up to this size are not worth splitting into passes, even for a small corpus.
LEAST_PASS_BYTES = 256 * 1024 * 1024

# Approximate size of a key and its first doc id in a compressed cell.
_ENTRY_BYTES = 6
# Salting spreads the chains for a single source excerpt over up to this many alignment tasks.
_NUM_SALTS = 1024
# At this many occurrences of a seed or more, measuring stretches is cheaper than comparing them.
_COMMON_SEED_THRESHOLD = 128
# Words hashed per batch, chosen so that temporary arrays stay in the CPU cache.
_WORD_BATCH_SIZE = 16_384
_PREFILTER_SIZE = 1 << 19
_LONG = pa.int64()
_WORDS_SCHEMA = "block bigint, n_words bigint, words binary"
_EXCERPT_FIELDS = {
    "source_id": _LONG,
    "from_word": _LONG,
    "to_word": _LONG,
    "salt": _LONG,
}
_EXCERPTS_SCHEMA = pa.schema(_EXCERPT_FIELDS | {"source_words": pa.binary()})
_CHAINS_SCHEMA = pa.schema(
    _EXCERPT_FIELDS
    | {
        "doc_id": _LONG,
        "row": _LONG,
        "origin": _LONG,
        "matches": pa.binary(),
        "words": pa.binary(),
    }
)
# Bitmap over a block's words: set if the k-mer starting at that word is repeated in the corpus.
_REPEATS_SCHEMA = pa.schema({"block": _LONG, "repeats": pa.binary()})
_PASSAGES_SCHEMA = pa.schema(
    dict.fromkeys(
        [
            "doc_id",
            "row",
            "source_id",
            "start",
            "end",
            "source_start",
            "source_end",
            "edits",
        ],
        _LONG,
    )
    | {"identity": pa.float64()}
)
_PACKED_CELL_SCHEMA = blocks.cell_schema("packed")
_UNRESOLVED_DTYPE = np.dtype(
    [(name, np.int64) for name in ("key", "first_id", "last_open", "count")]
)
# In a gapless run of the same seed (e.g. one repeated word), ``inner`` marks all but the first and
# last occurrence, and ``closes`` marks the last. Only query seeds (``asks``) have a ``place``.
_SEED_TYPE = pa.struct(
    {"key": _LONG, "position": _LONG, "place": pa.binary()}
    | dict.fromkeys(["asks", "leads", "answers", "inner", "closes"], pa.bool_())
)
_SEED_DOCS_SCHEMA = pa.schema(
    {"doc_id": _LONG, "words": pa.binary(), "seeds": pa.list_(_SEED_TYPE)}
)
_PASSAGE_TYPE = pa.struct(list(_PASSAGES_SCHEMA)[2:])
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": _LONG,
        "text": pa.string(),
        "n_words": _LONG,
        "n_removed": _LONG,
        "passages": pa.list_(_PASSAGE_TYPE),
    }
)


def remove_fuzzy_passages(
    docs: DataFrame,
    min_words: int = 50,
    min_identity: float = 0.8,
    seed_words: int = 5,
    gap_cost: float = 0.1,
    max_gap: int = 30,
) -> DataFrame:
    """Remove passages that are exact or near duplicates of text in a document with a smaller id.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A
    passage has at least ``min_words`` words, shares ``seed_words`` consecutive words with its
    source, and has an ``identity`` (one minus word edits per word) of at least ``min_identity``.
    Chaining applies a ``gap_cost`` penalty per unmatched word, and a passage ends where more than
    ``max_gap`` consecutive words match no seed.

    Returns one row per input row with ``doc_id``, the cleaned ``text``, ``n_words``, ``n_removed``
    and ``passages``. Each passage has ``source_id``, the half-open word ranges in both texts,
    ``edits`` and ``identity``. Passages contained in another from the same source are omitted. A
    long passage whose seeds first occur in other documents may be reported as overlapping parts.

    A null text has no words and stays null. Rows that share an id are not deduplicated against each
    other, and are concatenated when used as a source. Rows with a null id are left unchanged and
    are never used as a source.
    """
    if seed_words < 1 or min_words < seed_words:
        raise ValueError("Need 1 <= seed_words <= min_words")
    corpus = blocks.Blocks(docs)
    sizes = corpus.count, max(corpus.size, LEAST_PASS_BYTES)
    steps = _PassageSteps(
        min_words, min_identity, seed_words, gap_cost, max_gap, *sizes
    )
    with short_lived_shuffles(docs.sparkSession), ExitStack() as stack:
        with written_for_now(corpus.apply(_split, _WORDS_SCHEMA)) as words:
            passages, unresolved = _match_first_occurrences(corpus, words, steps)
            side_inputs = _union_all(
                unresolved,
                _find_nearby_repeats(words, steps, unresolved),
                _select_spans(passages),
            )
            seed_docs = _map_blocks_with_rows(
                words, side_inputs, steps.holders, from_arrow_schema(_SEED_DOCS_SCHEMA)
            )
            materialized_seed_docs = stack.enter_context(written_for_now(seed_docs))
        extra_passages = steps.search.passages(materialized_seed_docs, _PASSAGES_SCHEMA)
    extra_passages = extra_passages.withColumn(
        "block", corpus.block_of(F.col("doc_id"))
    )
    return corpus.apply_with(
        passages.union(extra_passages),
        _remove_passages,
        from_arrow_schema(_RESULT_SCHEMA),
    )


def _match_first_occurrences(
    corpus: blocks.Blocks, words: DataFrame, steps: _PassageSteps
) -> tuple[DataFrame, DataFrame]:
    """Match seeds to their first occurrences and return the passages and unresolved seeds."""
    with written_for_now(
        _map_blocks(words, steps.send_seeds, _PACKED_CELL_SCHEMA)
        .groupBy("shard")
        .applyInArrow(_first_occurrences, blocks.cell_schema("shared", "packed"))
    ) as first_occurrences:
        schema = from_arrow_schema(pa.unify_schemas([_CHAINS_SCHEMA, _REPEATS_SCHEMA]))
        with written_for_now(
            _map_blocks_with_rows(words, first_occurrences, steps.chain, schema)
        ) as chain_output:
            chains = chain_output.where(F.col("block").isNull()).select(
                *_CHAINS_SCHEMA.names
            )
            requests = chains.select(*_EXCERPT_FIELDS).distinct()
            requests = requests.withColumn("block", corpus.block_of(F.col("source_id")))
            excerpts = _map_blocks_with_rows(
                words, requests, _extract_excerpts, from_arrow_schema(_EXCERPTS_SCHEMA)
            )
            passages = written(
                chains.join(excerpts.hint("merge"), list(_EXCERPT_FIELDS))
                .mapInArrow(steps.align, from_arrow_schema(_PASSAGES_SCHEMA))
                .withColumn("block", corpus.block_of(F.col("doc_id")))
            )
            side_inputs = _union_all(
                chain_output.select(*_REPEATS_SCHEMA.names).dropna(),
                _select_spans(passages),
            )
            return passages, written(
                _map_blocks_with_rows(
                    words, side_inputs, steps.shared_seeds, _PACKED_CELL_SCHEMA
                )
                .groupBy("shard")
                .applyInArrow(_find_unresolved_seeds, "block bigint, unsettled binary")
            )


def _find_nearby_repeats(
    words: DataFrame, steps: _PassageSteps, unsettled: DataFrame
) -> DataFrame:
    """Flag the k-mer and step keys near common unresolved seeds that also occur in other blocks."""
    with written_for_now(
        _map_blocks_with_rows(words, unsettled, steps.cut_stretches, _WORDS_SCHEMA)
    ) as stretches:
        n_keys = KEYS_PER_WORD * (stretches.agg(F.sum("n_words")).first()[0] or 1)
        n_passes = min(
            math.ceil(n_keys * _ENTRY_BYTES / steps.pass_bytes), steps.n_shards
        )

        def build_pass(number: int) -> DataFrame:
            emit_keys = partial(steps.send_stretches, number=number, n_passes=n_passes)
            by_shard = _map_blocks(stretches, emit_keys, _PACKED_CELL_SCHEMA).groupBy(
                "shard"
            )
            return by_shard.applyInArrow(
                _flag_repeated_keys, blocks.cell_schema("shared")
            )

        return materialize_in_passes(build_pass, n_passes)


def _map_blocks(
    words: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to the compressed words of each block without a shuffle."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield from func(pa.table(batch.slice(row, 1))).to_batches()

    return words.mapInArrow(map_batches, schema)


def _map_blocks_with_rows(
    words: DataFrame,
    rows: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Like :func:`_map_blocks`, but also pass ``func`` the ``rows`` cogrouped by ``block``."""
    cogrouped = words.groupBy("block").cogroup(rows.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda packed, block_rows: func(packed, block_rows), schema
    )


def _select_spans(passages: DataFrame) -> DataFrame:
    return passages.select("block", "row", "start", "end")


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _split(docs: pa.Table) -> pa.Table:
    """Tokenize a block's rows with a non-null id and return the compressed words."""
    valid_docs = blocks.drop_null_ids(docs)
    batches = list(slice_batches([valid_docs])) or [valid_docs]
    tokenized = [split_words(batch["text"], ALPHANUMERIC) for batch in batches]
    counts = np.concatenate([words.counts for words in tokenized])
    hashes = np.concatenate([words.hashes for words in tokenized])
    return _dictionary_encode_words(
        docs, valid_docs["doc_id"].to_numpy(), counts, hashes
    )


def _dictionary_encode_words(
    block: pa.Table, doc_ids: np.ndarray, counts: np.ndarray, hashes: np.ndarray
) -> pa.Table:
    """Compress doc ids, word counts and dictionary-encoded word hashes into a single row."""
    encoded = pa.array(hashes).dictionary_encode()
    packed = compress(
        doc_ids, counts, encoded.dictionary.to_numpy(), encoded.indices.to_numpy()
    )
    return pa.table(
        {"block": block["block"][:1], "n_words": [len(hashes)], "words": [packed]}
    )


class _BlockWords:
    """Decoded words of a block's rows with a non-null id.

    Word positions are relative to the first row with the same doc id.
    """

    def __init__(self, words: pa.Table) -> None:
        self.doc_ids, self.counts, dictionary, indices = decompress(
            words["words"][0].as_py(), np.int64, np.int64, np.uint64, np.int32
        )
        self.hashes, self.bounds = dictionary.take(indices), lengths_to_offsets(
            self.counts
        )
        self.rows = np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def range_of(self, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start_rows, end_rows = (
            np.searchsorted(self.doc_ids, doc_ids, side) for side in ("left", "right")
        )
        return self.bounds[start_rows], self.bounds[end_rows]

    def kmers(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the k-mer hash at each word and a mask of the k-mers that fit within one row."""
        kmer_hashes = np.empty_like(self.hashes[size - 1 :])
        for start in range(0, len(kmer_hashes), _WORD_BATCH_SIZE):
            end = start + _WORD_BATCH_SIZE
            kmer_hashes[start:end] = hash_ngrams(
                self.hashes[start : end + size - 1], size
            )
        return kmer_hashes, self.rows[: len(kmer_hashes)] == self.rows[size - 1 :]

    def keep_only(self, starts: np.ndarray, ends: np.ndarray) -> None:
        """Mask the words outside the given spans so that they take no space once compressed."""
        starts, ends = merge_spans(starts, ends)
        offsets = expand_ranges(starts, ends - starts)
        masked = np.full_like(self.hashes, NO_WORD)
        masked[offsets] = self.hashes[offsets]
        self.hashes = masked

    def packed(self, start: int, end: int) -> bytes:
        return self.hashes[start:end].astype(np.uint32).tobytes()

    def open_starts(self, rows: pa.Table, size: int, min_words: int) -> np.ndarray:
        """Flag each word whose k-mer has removable words not covered by a passage in ``rows``."""
        spans = rows.select(["row", "start", "end"]).drop_null()
        bounds = self.bounds
        row, start, end = (column.to_numpy() for column in spans.columns)
        starts, ends = merge_spans(bounds[row] + start, bounds[row] + end)
        is_resolved = np.repeat(self.counts < min_words, self.counts)
        is_resolved[expand_ranges(starts, ends - starts)] = True
        return ~sliding_min(np.append(is_resolved, np.ones(size - 1, bool)), size)


def _sort_by_key(
    offsets: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order, keys = sort_hashes(keys)
    return offsets.astype(np.int32).take(order), keys


def _short_seeds(block: _BlockWords, size: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, is_valid = block.kmers(size)
    return _sort_by_key(np.flatnonzero(is_valid), hashes[is_valid])


def _numbered_seeds(
    block: _BlockWords, offsets: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Key a k-mer's repeats within a text by occurrence number so that periodic texts align."""
    repeats = np.flatnonzero(~is_run_start(keys))
    repeats = repeats[
        block.rows.take(offsets[repeats]) == block.rows.take(offsets[repeats - 1])
    ]
    ordinals = expand_ranges(1, find_runs(repeats - np.arange(len(repeats)))[1]).view(
        np.uint64
    )
    return _sort_by_key(offsets[repeats], mix64(keys[repeats] + ordinals))


def _long_seeds(block: _BlockWords, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and hash of each minimizer (smallest k-mer in a window), sorted by hash."""
    (hashes, mask), sentinel, window = (
        block.kmers(size),
        np.iinfo(np.uint64).max,
        size // 5 + 1,
    )
    hashes[~mask] = sentinel
    padded = np.pad(hashes, window - 1, constant_values=sentinel)
    for start in range(0, len(hashes), _WORD_BATCH_SIZE):
        end = start + _WORD_BATCH_SIZE
        minima = sliding_min(padded[start : end + 2 * (window - 1)], window)
        mask[start:end] &= hashes[start:end] == ~sliding_min(~minima, window)
    offsets = np.flatnonzero(mask)
    offsets, keys = _sort_by_key(offsets, hashes[offsets])
    # When repeats of a long seed overlap, one occurrence per seed length is enough.
    rows = block.rows.take(offsets)
    is_sampled = is_run_start(keys, rows, (offsets - block.bounds.take(rows)) // size)
    return offsets[is_sampled], keys[is_sampled]


class _Seeds:
    """All seeds in a block, sorted by key, with the block's first occurrence of each key."""

    def __init__(self, block: _BlockWords, size: int, long_size: int) -> None:
        by_kind = [_long_seeds(block, long_size), _short_seeds(block, size)]
        by_kind.append(_numbered_seeds(block, *by_kind[1]))
        kind = np.repeat(
            np.arange(3, dtype=np.int8), [len(offsets) for offsets, _ in by_kind]
        )
        offsets, keys = map(np.concatenate, zip(*by_kind, strict=True))
        del by_kind
        order = np.argsort(keys, kind="stable")
        self._keys = keys.take(order)
        self.at = offsets.take(order)
        self._kind = kind.take(order)
        self._opens = is_run_start(self._keys)
        self._block = block

    @property
    def keys(self) -> np.ndarray:
        return self._keys[self._opens]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(np.flatnonzero(self._opens), append=len(self._opens))

    @property
    def long(self) -> np.ndarray:
        """Mask of the long (passage-length) seeds."""
        return self._kind == 0

    @property
    def repeated(self) -> np.ndarray:
        """Mask of the distinct keys that occur more than once in the block."""
        return ~np.roll(self._opens, -1)[self._opens]

    def plain_starts(self) -> bytes:
        """Return a bitmap over the block's words marking where unnumbered short seeds start."""
        starts = np.zeros(len(self._block.hashes), bool)
        starts[self.at[np.repeat(self._kind[self._opens] == 1, self.counts)]] = True
        return np.packbits(starts).tobytes()

    def keep_only(self, key_indices: np.ndarray) -> None:
        """Filter seeds to the selected keys. Most keys are unique in the corpus and need no work."""
        bounds = np.flatnonzero(np.append(self._opens, True))
        indices = expand_ranges(
            bounds[key_indices], bounds[key_indices + 1] - bounds[key_indices]
        )
        self._keys, self.at, self._kind, self._opens = (
            column.take(indices)
            for column in (self._keys, self.at, self._kind, self._opens)
        )

    def firsts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the doc id and position of each key's first occurrence."""
        block = self._block
        first_offsets = self.at[self._opens]
        rows = block.rows.take(first_offsets).astype(np.intp)
        doc_starts = block.range_of(block.doc_ids)[0].astype(np.int32)
        return block.doc_ids.take(rows), (first_offsets - doc_starts.take(rows)).view(
            np.uint32
        )


def _self_repeat_extents(
    keys: np.ndarray, offsets: np.ndarray, size: int, *group_columns: np.ndarray
) -> np.ndarray:
    """Return each seed's distance in words to the start and end of its key's gapless run.

    Seeds must be in text order. A run also ends where any of ``group_columns`` changes.
    """
    order = argsort_hashes(keys)
    offsets = offsets[order]
    is_start = is_run_start(*(column[order] for column in (keys, *group_columns)))
    is_start[1:] |= np.diff(offsets) > size
    run_ids = np.cumsum(is_start) - 1
    distances = np.empty((2, len(offsets)), np.int64)
    distances[:, order] = (
        offsets - offsets[is_start][run_ids],
        offsets[np.roll(is_start, -1)][run_ids] - offsets,
    )
    return distances


@dataclass(frozen=True)
class _PassageSteps:
    min_words: int
    min_identity: float
    seed_words: int
    gap_cost: float
    max_gap: int
    n_shards: int
    pass_bytes: int

    def send_seeds(self, words: pa.Table) -> pa.Table:
        """Emit the block's seed keys and their first occurrences, partitioned by shard.

        Truncated keys are enough, as a hash collision does not chain and fails alignment.
        """
        seeds = _Seeds(_BlockWords(words), self.seed_words, self.min_words)
        return blocks.to_compressed_cells(
            words, seeds.keys, self.n_shards, *seeds.firsts()
        )

    def chain(self, words: pa.Table, responses: pa.Table) -> pa.Table:
        """Return each chain with its context words and the source range to align it against.

        An extra row marks the block's repeated k-mers so that later steps avoid sorting all k-mers.
        """
        block = _BlockWords(words)
        salt = words["block"][0].as_py() % _NUM_SALTS
        chain_rows = []
        seeds = _Seeds(block, self.seed_words, self.min_words)
        trim = self._trim
        shared = np.flatnonzero(
            (_read_shared_flags(responses) == SHARED) | seeds.repeated
        )
        seeds.keep_only(shared)
        first_occurrences = [
            column.take(shared)
            for column in blocks.decompress_responses(responses, np.int64, np.uint32)
        ]
        repeats = pa.table(
            [words["block"], [seeds.plain_starts()]], schema=_REPEATS_SCHEMA
        )
        by_source = self._matches(block, seeds, *first_occurrences)
        del seeds, shared, first_occurrences
        for row, source_id, matches in by_source:
            text_start, text_end = block.bounds[row : row + 2].tolist()
            for chain in find_chains(matches, self.gap_cost, self.max_gap):
                if 5 * sum([length + trim for _, _, length in chain]) < self.min_words:
                    continue
                first, last = Match(*chain[0]), Match(*chain[-1])
                start = max(text_start, first.x - self.min_words)
                end = min(text_end, last.x + last.length + self.min_words)
                from_word = max(0, first.y - self.min_words)
                to_word = last.y + last.length + self.min_words
                packed_matches = b"".join(
                    [pack("3i", x - start, y - from_word, n) for x, y, n in chain]
                )
                doc_fields = (
                    block.doc_ids[row],
                    row,
                    start - text_start,
                    packed_matches,
                    block.packed(start, end),
                )
                chain_rows.append((source_id, from_word, to_word, salt, *doc_fields))
        return pa.concat_tables(
            [_rows_to_table(chain_rows, _CHAINS_SCHEMA), repeats],
            promote_options="default",
        )

    @property
    def _trim(self) -> int:
        """Words trimmed from the end of a match, as matches around an edit may overlap by chance."""
        return self.seed_words // 2

    def _matches(
        self,
        block: _BlockWords,
        seeds: _Seeds,
        id_deltas: np.ndarray,
        source_positions: np.ndarray,
    ) -> Iterator[tuple[int, int, list]]:
        """Yield matches, merged along diagonals, for each (row, source) that may form a passage."""
        (first_ids, first_positions), counts = seeds.firsts(), seeds.counts
        source = np.repeat(first_ids - id_deltas, counts)
        rows = block.rows.take(seeds.at)
        y = np.repeat(
            np.where(id_deltas != 0, source_positions, first_positions), counts
        )
        matched = np.flatnonzero(source < block.doc_ids[rows])
        matched = matched[np.argsort(seeds.at[matched])]
        x = seeds.at[matched]
        sizes = np.where(seeds.long[matched], self.min_words, self.seed_words)
        columns = np.stack(
            [x + sizes, x, y[matched] - x, source[matched], rows[matched]]
        )
        del (
            seeds,
            id_deltas,
            source_positions,
            first_ids,
            first_positions,
            y,
            rows,
            matched,
            sizes,
        )
        end, x, diagonal, source, row = columns[:, np.lexsort(columns[2:])]

        is_start = is_run_start(row, source, diagonal)
        # Shift each diagonal above the previous ones so that the running maximum resets.
        shift = np.cumsum(is_start) * len(block.hashes)
        max_end = np.maximum.accumulate(end + shift) - shift
        is_start[1:] |= x[1:] > max_end[:-1]
        lengths = max_end[np.roll(is_start, -1)] - x[is_start]
        merged = np.stack([x[is_start], (x + diagonal)[is_start], lengths - self._trim])
        source, row = source[is_start], row[is_start]
        starts, counts = find_runs(row, source)
        is_candidate = 5 * np.add.reduceat(lengths, starts) >= self.min_words
        for start, count in zip(
            starts[is_candidate], counts[is_candidate], strict=True
        ):
            matches = sorted(
                zip(*merged[:, start : start + count].tolist(), strict=True)
            )
            yield int(row[start]), int(source[start]), matches

    def align(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = [
                passage
                for chain in batch.to_pylist()
                for passage in self._passages(chain)
            ]
            yield from _rows_to_table(passages, _PASSAGES_SCHEMA).to_batches()

    def _passages(self, chain: dict) -> Iterator[tuple]:
        words, source = (
            memoryview(chain[name]).cast("I") for name in ("words", "source_words")
        )
        candidates = np.frombuffer(chain["matches"], np.int32).reshape(-1, 3).tolist()
        matches = [
            Match(x, y, n)
            for x, y, n in candidates
            if words[x : x + n] == source[y : y + n]
        ]
        pair_key = chain["doc_id"], chain["row"], chain["source_id"]
        for alignment in alignments(
            matches, words, source, self.min_words, self.min_identity
        ):
            doc_span = (
                chain["origin"] + alignment.start,
                chain["origin"] + alignment.end,
            )
            source_span = (
                chain["from_word"] + alignment.source_start,
                chain["from_word"] + alignment.source_end,
            )
            yield *pair_key, *doc_span, *source_span, alignment.edits, alignment.identity

    @property
    def search(self) -> ContextSearch:
        params = (
            self.min_words,
            self.min_identity,
            self.seed_words,
            self.gap_cost,
            self.max_gap,
        )
        return ContextSearch(*params, self.pass_bytes)

    def shared_seeds(self, words: pa.Table, rows: pa.Table) -> pa.Table:
        """Emit each repeated k-mer's first doc id, last uncovered doc id and count in the block."""
        block = _BlockWords(words)
        offsets = np.flatnonzero(
            np.unpackbits(raw_bytes(rows["repeats"])[0]).view(bool)
        )
        offsets, keys = _sort_by_key(
            offsets, block.kmers(self.seed_words)[0].take(offsets)
        )
        starts, counts = find_runs(keys)
        is_uncovered = block.open_starts(rows, self.seed_words, self.min_words)[offsets]
        ids = block.doc_ids.take(block.rows.take(offsets))
        last_uncovered_id = np.maximum.reduceat(
            np.where(is_uncovered, ids, np.iinfo(np.int64).min), starts
        )
        columns = ids[starts], last_uncovered_id, counts
        return blocks.to_compressed_cells(words, keys[starts], self.n_shards, *columns)

    def cut_stretches(self, words: pa.Table, rows: pa.Table) -> pa.Table:
        """Extract and compress the words around the block's common unresolved seeds."""
        block = _BlockWords(words)
        unresolved = blocks.read_entries(rows, "unsettled", _UNRESOLVED_DTYPE)
        offsets, *_ = self._occurrences(block, unresolved[_is_common(unresolved)])
        starts, lengths = spans_to_stretches(self._contexts(block, offsets))
        ids = block.doc_ids[block.rows[starts]]
        hashes = block.hashes[expand_ranges(starts, lengths)]
        return _dictionary_encode_words(words, ids, lengths, hashes)

    def send_stretches(self, words: pa.Table, number: int, n_passes: int) -> pa.Table:
        """Emit the k-mer and step keys of a block's stretches that belong to this pass."""
        stretches = _BlockWords(words)
        pass_filter = partial(
            blocks.in_pass, n_shards=self.n_shards, number=number, n_passes=n_passes
        )
        ids = np.repeat(stretches.doc_ids, stretches.counts)
        keys, ids = find_first_doc_ids(
            stretches.hashes, ids, self.seed_words, pass_filter
        )
        return blocks.to_compressed_cells(words, keys, self.n_shards, ids)

    def _occurrences(
        self, block: _BlockWords, unsettled: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each occurrence's offset, full key, index in ``unsettled`` and common-seed flag."""
        keys, mask = block.kmers(self.seed_words)
        # Prefilter on the low bits of each key so that most k-mers skip the lookup.
        prefilter = np.zeros(_PREFILTER_SIZE, bool)
        prefilter[unsettled["key"] & _PREFILTER_SIZE - 1] = True
        for start in range(0, len(keys), _WORD_BATCH_SIZE):
            short_keys = blocks.short_keys(
                keys[start : start + _WORD_BATCH_SIZE], self.n_shards
            )
            mask[start : start + _WORD_BATCH_SIZE] &= prefilter.take(
                short_keys & _PREFILTER_SIZE - 1
            )
        offsets = np.flatnonzero(mask)
        indices = index_in(
            blocks.short_keys(keys[offsets], self.n_shards), unsettled["key"]
        )
        offsets = offsets[indices >= 0]
        indices = indices[indices >= 0]
        return offsets, keys[offsets], indices, _is_common(unsettled)[indices]

    def _contexts(
        self, block: _BlockWords, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        doc_starts, doc_ends = (
            bounds[block.rows[offsets]] for bounds in block.range_of(block.doc_ids)
        )
        radius = self.search.reach
        return np.maximum(offsets - radius, doc_starts), np.minimum(
            offsets + self.seed_words + radius, doc_ends
        )

    def _stretches(self, block: _BlockWords, offsets: np.ndarray) -> Stretches:
        ids = np.repeat(block.doc_ids, block.counts)
        return Stretches(
            block.hashes, ids, self._contexts(block, offsets), self.seed_words
        )

    def holders(self, words: pa.Table, rows: pa.Table) -> pa.Table:
        """Return each document's words with its query seeds and candidate source seeds."""
        block = _BlockWords(words)
        unresolved = blocks.read_entries(rows, "unsettled", _UNRESOLVED_DTYPE)
        offsets, keys, indices, is_common = self._occurrences(block, unresolved)
        max_lengths = np.full((2, len(offsets)), self.min_words)
        max_lengths[:, is_common] = self._stretches(block, offsets[is_common]).longest(
            offsets[is_common], _read_shared_flags(rows), self.max_gap
        )
        ids, bounds = block.doc_ids[block.rows[offsets]], block.bounds
        is_uncovered = block.open_starts(rows, self.seed_words, self.min_words)
        is_query = is_uncovered[offsets] & (ids > unresolved["first_id"][indices])
        is_query &= max_lengths[1] >= self.min_words
        is_source = ids < unresolved["last_open"][indices]
        # A source may be shorter than its passage by the number of inserted words.
        is_source &= max_lengths[0] >= int(self.min_identity * self.min_words)
        is_used = is_query | is_source
        offsets, keys, ids, is_query, is_source = (
            column[is_used] for column in (offsets, keys, ids, is_query, is_source)
        )

        row = block.rows[offsets].astype(np.int64)
        words_before = offsets - bounds[row]
        words_after = bounds[row + 1] - offsets
        is_leading = ~is_uncovered[offsets - 1] | (words_before % self.min_words == 0)
        run_before, run_after = _self_repeat_extents(
            keys, offsets, self.seed_words, row, is_query
        )
        doc_starts, doc_ends = block.range_of(ids)
        locations = pack_seed_locations(
            is_query,
            row,
            words_before,
            words_after,
            run_before * (run_after == 0),
            run_after,
        )
        flags = (
            is_query,
            is_leading,
            is_source,
            (run_before > 0) & (run_after > 0),
            (run_before > 0) & (run_after == 0),
        )
        fields = keys.view(np.int64), offsets - doc_starts, locations, *flags
        seeds = pa.StructArray.from_arrays(fields, fields=list(_SEED_TYPE))

        starts, _ = find_runs(ids)
        block.keep_only(*self._contexts(block, offsets))
        padding = np.full(self.search.reach, NO_WORD, np.uint32).tobytes()
        words = [
            padding + block.packed(doc_starts[start], doc_ends[start]) + padding
            for start in starts
        ]
        seeds_by_doc = pa.ListArray.from_arrays(
            np.append(starts, len(ids)).astype(np.int32), seeds
        )
        return pa.table([ids[starts], words, seeds_by_doc], schema=_SEED_DOCS_SCHEMA)


def _first_occurrences(cells: pa.Table) -> pa.Table:
    """Return each seed's first occurrence in the corpus as a doc id delta and a position.

    Both are zero if there is no earlier occurrence, which compresses well.
    """
    keys, doc_ids, positions = blocks.decompress_entries(cells, np.int64, np.uint32)
    order, starts, counts = _find_duplicate_keys(keys)
    grouped_ids = doc_ids[order]
    is_first = grouped_ids == np.repeat(
        np.minimum.reduceat(grouped_ids, starts), counts
    )
    first_indices = np.repeat(np.maximum.reduceat(order * is_first, starts), counts)
    id_deltas = np.zeros_like(doc_ids)
    first_positions = np.zeros_like(positions)
    shared = np.zeros(len(keys), np.uint8)
    id_deltas[order], shared[order] = grouped_ids - doc_ids[first_indices], SHARED
    first_positions[order] = positions[first_indices] * ~is_first
    return blocks.with_compressed_columns(
        blocks.build_response_cells(cells, shared=shared), id_deltas, first_positions
    )


def _find_unresolved_seeds(cells: pa.Table) -> pa.Table:
    """Return each block's seeds that are uncovered in any document after their first one."""
    keys, *aggregates = blocks.decompress_entries(cells, np.int64, np.int64, np.int64)
    order, starts, counts = _find_duplicate_keys(keys)
    for values, reducer in zip(
        aggregates, (np.minimum, np.maximum, np.add), strict=True
    ):
        values[order] = np.repeat(reducer.reduceat(values[order], starts), counts)
    first_id, last_uncovered_id, _ = aggregates
    indices = np.flatnonzero(first_id < last_uncovered_id)
    columns = keys.astype(np.int64) | cells["shard"][0].as_py() << 32, *aggregates
    sizes = np.diff(
        np.searchsorted(indices, lengths_to_offsets(cells["size"].to_numpy()))
    )
    cells = (
        cells.select(["block", "shard"])
        .append_column("size", [sizes])
        .filter(sizes > 0)
    )
    entries = np.stack([column[indices] for column in columns], axis=1)
    return blocks.build_response_cells(cells, unsettled=entries).select(
        ["block", "unsettled"]
    )


def _is_common(unsettled: np.ndarray) -> np.ndarray:
    return unsettled["count"] >= _COMMON_SEED_THRESHOLD


def _flag_repeated_keys(cells: pa.Table) -> pa.Table:
    """Flag whether each key also occurs in another block, and if so with a smaller doc id."""
    keys, doc_ids = blocks.decompress_entries(cells, np.int64)
    order, starts, counts = _find_duplicate_keys(keys)
    grouped_ids = doc_ids[order]
    shared = np.zeros(len(keys), np.uint8)
    is_first = grouped_ids == np.repeat(
        np.minimum.reduceat(grouped_ids, starts), counts
    )
    shared[order] = np.where(is_first, SHARED, EARLIER)
    return blocks.build_response_cells(cells, shared=shared)


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of duplicate 32-bit keys in key order, with each key's start and count."""
    indexed_keys = np.empty((len(keys), 2), "<u4")
    indexed_keys[:, 0], indexed_keys[:, 1] = np.arange(len(keys), dtype=np.uint32), keys
    indexed_keys.view("<u8").ravel().sort()
    is_start = is_run_start(indexed_keys[:, 1])
    order, keys = indexed_keys.take(
        np.flatnonzero(~(is_start & np.roll(is_start, -1))), axis=0
    ).T
    return order.astype(np.intp), *find_runs(keys)


def _read_shared_flags(rows: pa.Table) -> np.ndarray:
    return blocks.answers(
        rows.select(["shard", "shared"]).drop_null(), "shared", np.uint8
    )


def _extract_excerpts(packed: pa.Table, wanted: pa.Table) -> pa.Table:
    block = _BlockWords(packed)
    doc_starts, doc_ends = block.range_of(wanted["source_id"].to_numpy())
    starts = doc_starts + wanted["from_word"].to_numpy()
    ends = np.minimum(doc_starts + wanted["to_word"].to_numpy(), doc_ends)
    words = pa.array(map(block.packed, starts, ends), pa.binary())
    return wanted.select(list(_EXCERPT_FIELDS)).append_column("source_words", words)


def _remove_passages(docs: pa.Table, passages: pa.Table) -> pa.Table:
    words = split_words(docs["text"], ALPHANUMERIC, hashed=False)
    by_row = defaultdict(list)
    tie_breakers = [
        (name, "ascending")
        for name in ("source_id", "edits", "source_start", "source_end")
    ]
    sorted_passages = passages.sort_by(
        [("start", "ascending"), ("end", "descending"), *tie_breakers]
    )
    max_end = defaultdict(int)
    for passage in sorted_passages.to_pylist():
        pair_key = passage["row"], passage["source_id"]
        if passage["end"] > max_end[pair_key]:
            max_end[pair_key] = passage["end"]
            by_row[passage["row"]].append(passage)
    texts = docs["text"].cast(pa.binary()).to_pylist()
    n_removed = np.zeros(docs.num_rows, np.int64)
    for row, row_passages in by_row.items():
        starts, ends = ([p[name] for p in row_passages] for name in ("start", "end"))
        if len(row_passages) > 1:
            starts, ends = merge_spans(np.array(starts), np.array(ends))
        n_removed[row] = sum(ends) - sum(starts)
        byte_spans = [
            words.byte_span(row, *span) for span in zip(starts, ends, strict=True)
        ]
        texts[row] = remove_spans(texts[row], byte_spans)
    passage_lists = [by_row.get(row, []) for row in range(docs.num_rows)]
    return pa.table(
        [docs["doc_id"], texts, words.counts, n_removed, passage_lists],
        schema=_RESULT_SCHEMA,
    )


def _rows_to_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return (
        pa.table(list(zip(*rows, strict=True)), schema=schema)
        if rows
        else schema.empty_table()
    )
