"""Align the context of each seed with the contexts of its earlier occurrences.

A *context* is a seed plus a fixed number of words on each side. Query contexts (``asks``) are
matched against source contexts (``answers``). Source contexts are deduplicated, keeping the
earliest, and a seed with many contexts is split into tiles that are compared pairwise. This
distributes the work and bounds it per task, but is still quadratic in the contexts of one seed.
Filters on shared bigrams, shared words and edit distance, applied cheapest first, prune pairs that
cannot contain a passage through the seed.

A repeated word or short phrase produces the same seed at every repetition. Two contexts are aligned
on all diagonals, and the gap penalty makes a chain align two such runs at one of their ends. A
frequent seed is therefore compared at both ends of a run, which represent the interior occurrences.

Contexts overlap, so their total size far exceeds that of the texts. They are counted and
deduplicated by hash, extracted only for comparison, and compared in passes that each release their
disk space.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from landfall.execution import written, written_for_now, materialize_in_passes
from landfall.llm.arrays import lengths_to_offsets, expand_ranges, raw_bytes, find_runs
from landfall.llm.chaining import (
    MAX_RESUME_SKIP,
    Aligner,
    Alignment,
    find_chains,
    find_maximal_matches,
    least_edits,
    unshared_words,
)
from landfall.operators.joins import prepare_lookup

TILE_CONTEXTS = 4096
# A seed is frequent if its query and source occurrences form more pairs than this.
FREQUENT_PAIRS = 256**2
# Padding for positions outside a source text. Query texts are padded with a different value.
NO_WORD = 0

# Approximate shuffle size of a context row, excluding its words.
_SEED_BYTES = 112
_CONTEXTS_PER_GROUP = 20_000
_CONTEXT_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 2048
_PAIRS_TO_RANK = 200_000
_PAIR_BITS = 13
_LOCATION_FIELDS = ("row", "before", "after", "back", "ahead")


def pack_seed_locations(is_query: np.ndarray, *fields: np.ndarray) -> pa.Array:
    """Pack each query seed's ``_LOCATION_FIELDS`` into one binary value to reduce transfer cost.

    ``before`` and ``after`` count the row's words on each side of the seed's start. In a contiguous
    run of one seed, ``back`` and ``ahead`` are the word distances to its first and last occurrence.
    """
    data = np.stack(fields, axis=1).astype(np.int32)
    return pa.array(
        data.view(f"V{4 * len(_LOCATION_FIELDS)}").ravel().tolist(),
        pa.binary(),
        mask=~is_query,
    )


@dataclass(frozen=True)
class ContextSearch:
    min_words: int
    min_identity: float
    seed_words: int
    gap_cost: float
    max_gap: int
    pass_bytes: int
    """Approximate number of context bytes shuffled per pass."""

    @property
    def reach(self) -> int:
        """Number of words on each side of a seed, enough for a full passage after the largest gap."""
        return self.min_words + self.max_gap

    def passages(self, seeded_docs: DataFrame, schema: pa.Schema) -> DataFrame:
        """Find passages through the query seeds that match a source with a smaller id.

        ``seeded_docs`` has ``doc_id``, ``words`` (padded by ``reach`` at both ends) and ``seeds``.
        """
        with written_for_now(self._seeds(seeded_docs)) as seeds:
            tiles = written(_tiles(seeds))
            n_contexts = tiles.agg(
                F.expr("sum(n_own * source_tiles + n_source * own_tiles)")
            ).first()[0]
            n_groups = math.ceil((n_contexts or 1) / _CONTEXTS_PER_GROUP)
            n_bytes = (n_contexts or 1) * (self._context_bytes + _SEED_BYTES)
            n_passes = min(math.ceil(n_bytes / self.pass_bytes), n_groups)
            seeds_by_pass = _group_seeds_by_pass(
                _select_candidate_seeds(seeds, tiles), n_groups, n_passes
            )
            texts = seeded_docs.select("doc_id", "words").hint("merge")
            with written_for_now(texts.join(seeds_by_pass, "doc_id")) as candidate_docs:
                run_pass = partial(self._compared, candidate_docs, schema, n_groups)
                return materialize_in_passes(run_pass, n_passes)

    @property
    def _context_bytes(self) -> int:
        return 4 * (2 * self.reach + self.seed_words)

    def _context(self) -> Column:
        return F.substring(
            "words", (4 * F.col("position") + 1).cast("int"), self._context_bytes
        )

    def _seeds(self, seeded_docs: DataFrame) -> DataFrame:
        """Return the non-redundant seeds with hashes of their context and preceding word."""
        seeds = seeded_docs.select("doc_id", "words", F.inline("seeds"))
        frequent_keys = prepare_lookup(
            seeds.groupBy("key")
            .agg(
                (F.count_if("asks").cast("double") * F.count_if("answers")).alias(
                    "pairs"
                )
            )
            .where(F.col("pairs") > FREQUENT_PAIRS)
        )
        is_frequent = F.col("pairs").isNotNull()
        prev_word_pos = 4 * (F.col("position") + self.reach) - 3
        return (
            seeds.withColumn(
                "context", F.when(F.col("answers"), F.xxhash64(self._context()))
            )
            .withColumn(
                "previous", F.hash(F.substring("words", prev_word_pos.cast("int"), 4))
            )
            .drop("words")
            .join(frequent_keys, "key", "left")
            .where(~is_frequent | ~F.col("inner") | (F.col("asks") & F.col("leads")))
            .withColumn("frequent", is_frequent)
            .withColumn("leads", F.col("leads") | (is_frequent & F.col("closes")))
            .drop("pairs", "inner", "closes")
        )

    def _compared(
        self, candidate_docs: DataFrame, schema: pa.Schema, n_groups: int, number: int
    ) -> DataFrame:
        """Extract the contexts for pass ``number`` and compare them within each group."""

        def search_group(rows: pa.Table) -> pa.Table:
            unique_passages = dict.fromkeys(_Tiles(self, rows))
            records = [
                dict(zip(schema.names, passage, strict=True))
                for passage in unique_passages
            ]
            return pa.Table.from_pylist(records, schema)

        seeds = candidate_docs.select("doc_id", "words", F.inline(f"pass_{number}"))
        columns = {"words": self._context(), "group": F.pmod("tiles", F.lit(n_groups))}
        groups = seeds.withColumns(columns).groupBy("group")
        return groups.applyInArrow(search_group, from_arrow_schema(schema))

    def may_align(
        self, query_words: np.ndarray, source_words: np.ndarray
    ) -> np.ndarray:
        """Flag context pairs whose seed may lie in a long enough span within the edit limit."""
        is_candidate = self._within_limit(unshared_words, query_words, source_words)
        if is_candidate.any():
            is_candidate[is_candidate] = self._within_limit(
                least_edits, query_words[is_candidate], source_words[is_candidate]
            )
        return is_candidate

    def _within_limit(
        self, count_edits: Callable, query_words: np.ndarray, source_words: np.ndarray
    ) -> np.ndarray:
        seed_words = self.seed_words
        max_edit_rate = 1 - self.min_identity
        lengths = np.arange(self.reach + 1)
        left_scores, right_scores = (
            max_edit_rate * lengths[:, None]
            - self.min_identity
            * count_edits(query_words[side], source_words[side], seed_words)
            for side in (
                np.s_[:, self.reach - 1 :: -1],
                np.s_[:, self.reach + seed_words :],
            )
        )
        right_suffix_max = np.maximum.accumulate(right_scores[::-1])[::-1]
        best_scores = (
            left_scores
            + right_suffix_max[np.maximum(self.min_words - seed_words - lengths, 0)]
        )
        return best_scores.max(axis=0) + max_edit_rate * seed_words > -1e-9

    def alignments(
        self, query_words: np.ndarray, source_words: np.ndarray
    ) -> Iterator[Alignment]:
        """Chain and align all seeds that two contexts share."""
        x, y, lengths, *resume_masks = find_maximal_matches(
            query_words, source_words, self.seed_words
        )
        trim = self.seed_words // 2
        matches = list(
            zip(x.tolist(), y.tolist(), (lengths - trim).tolist(), strict=True)
        )
        extends_left, extends_right = (
            set(compress(matches, mask.tolist())) for mask in resume_masks
        )
        aligner = Aligner(
            query_words.tolist(),
            source_words.tolist(),
            self.min_words,
            self.min_identity,
        )
        min_span = self.min_words - trim
        for chain in find_chains(matches, self.gap_cost, self.max_gap):
            (start, _, _), (last_start, _, length) = first, last = chain[0], chain[-1]
            if (
                last_start + length - start >= min_span
                or first in extends_left
                or last in extends_right
            ):
                yield from aligner.alignments(chain)


def _tiles(seeds: DataFrame) -> DataFrame:
    """Count the query and source contexts and tiles for each key that may start a shared run."""
    may_start_run = F.bool_or(F.col("asks") & F.col("leads")) | (
        F.min("previous") != F.max("previous")
    )
    return (
        seeds.groupBy("key")
        .agg(
            F.count_if("asks").alias("n_own"),
            F.count_distinct(F.when(F.col("answers"), F.col("context"))).alias(
                "n_source"
            ),
            may_start_run.alias("begins"),
        )
        .where("begins and n_own > 0 and n_source > 0")
        .withColumn("own_tiles", F.ceil(F.col("n_own") / TILE_CONTEXTS))
        .withColumn("source_tiles", F.ceil(F.col("n_source") / TILE_CONTEXTS))
    )


def _select_candidate_seeds(seeds: DataFrame, tiles: DataFrame) -> DataFrame:
    """Select the query seeds and the earliest source seed per context, and assign each a tile."""
    tile_counts = prepare_lookup(tiles.select("key", "own_tiles", "source_tiles"))
    seeds = seeds.join(tile_counts, "key")

    def assign_tiles(
        rows: DataFrame, side: str, other_side: str, hash_col: Column
    ) -> DataFrame:
        return (
            rows.withColumn("tile", F.pmod(hash_col, F.col(f"{side}_tiles")))
            .withColumn("other_tiles", F.col(f"{other_side}_tiles"))
            .drop("own_tiles", "source_tiles", "context")
        )

    sources = (
        seeds.where("answers")
        .groupBy("context", *tile_counts.columns)
        .agg(F.min(F.struct("doc_id", "position")).alias("first"))
        .select("context", *tile_counts.columns, "first.*", F.lit(False).alias("asks"))
    )
    queries = seeds.where("asks").drop("answers", "previous")
    return assign_tiles(
        queries, "own", "source", F.xxhash64("doc_id", "position")
    ).unionByName(
        assign_tiles(sources, "source", "own", F.col("context")),
        allowMissingColumns=True,
    )


def _group_seeds_by_pass(seeds: DataFrame, n_groups: int, n_passes: int) -> DataFrame:
    """Replicate each seed to every tile of the other side, then collect by document and pass."""
    is_query = F.col("asks")
    tile = F.col("tile")
    other_tile = F.col("other")
    query_tile = F.when(is_query, tile).otherwise(other_tile)
    source_tile = F.when(is_query, other_tile).otherwise(tile)
    replicated = (
        seeds.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("other_tiles") - 1))
        )
        .withColumn("tiles", F.xxhash64("key", query_tile, source_tile))
        .withColumn("number", F.pmod("tiles", F.lit(n_groups)) % n_passes)
        .withColumn("seed", F.struct("tiles", "position", "place", "leads", "frequent"))
        .select("doc_id", "number", "seed")
    )
    seed, pass_number = F.col("seed"), F.col("number")
    pass_columns = (
        F.collect_list(F.when(pass_number == n, seed)).alias(f"pass_{n}")
        for n in range(n_passes)
    )
    return replicated.repartition("doc_id").groupBy("doc_id").agg(*pass_columns)


def _build_pair_bitmap(bigram_hashes: np.ndarray) -> np.ndarray:
    """Build a bitmap index of the contexts containing each bigram hash, in blocks of 64 contexts."""
    bitmap = np.zeros(((len(bigram_hashes) + 63) // 64, 1 << _PAIR_BITS), np.uint64)
    block, byte_index = np.divmod(np.arange(_CONTEXT_BATCH_SIZE // 8), 8)
    base_offsets = ((8 * block << _PAIR_BITS) + byte_index)[:, None]
    for start in range(0, len(bigram_hashes), _CONTEXT_BATCH_SIZE):
        batch = bigram_hashes[start : start + _CONTEXT_BATCH_SIZE]
        bitmap_bytes = bitmap[start // 64 :].view(np.uint8).ravel()
        for bit in range(8):
            offsets = batch[bit::8] * np.int64(8)
            offsets += base_offsets[: len(offsets)]
            bitmap_bytes[offsets] |= 1 << bit
    return bitmap


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack 64-bit values along a new axis, least significant bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(
        *values.shape, 64
    )


class _Tiles:
    """The contexts of a group of tiles. Iterating yields the matching passages."""

    def __init__(self, search: ContextSearch, rows: pa.Table) -> None:
        rows = rows.append_column("asks", rows["place"].is_valid())
        sort_keys = ["tiles", "asks", "doc_id", "position"]
        rows = rows.sort_by([(name, "ascending") for name in sort_keys])
        tiles, self.asks, self.ids, self.positions = (
            rows[name].to_numpy() for name in sort_keys
        )
        self.search, self.tiles = search, find_runs(tiles)
        self.words = (
            raw_bytes(rows["words"])[0]
            .view(np.uint32)
            .reshape(rows.num_rows, -1)
            .copy()
        )
        locations = np.zeros((rows.num_rows, len(_LOCATION_FIELDS)), np.int64)
        locations[self.asks] = (
            raw_bytes(rows["place"])[0]
            .view(np.int32)
            .reshape(-1, len(_LOCATION_FIELDS))
        )
        self.leads, is_frequent = (
            rows[n].fill_null(False).to_numpy() for n in ("leads", "frequent")
        )
        self.rows, self.before, after, back, ahead = locations.T
        # The ends of a run represent its interior occurrences only for frequent seeds.
        self.back = back * is_frequent
        self.ahead = ahead * is_frequent
        offsets = np.arange(self.words.shape[1]) - search.reach
        needs_padding = self.asks & (
            (self.before < search.reach) | (after <= offsets[-1])
        )
        side_bit = (offsets[:-1] < 0).astype(np.uint16)
        self.pairs = np.empty((len(self.words), len(offsets) - 1), np.uint16)
        for start in range(0, len(self.words), _CONTEXT_BATCH_SIZE):
            batch = slice(start, start + _CONTEXT_BATCH_SIZE)
            rows_to_pad = start + np.flatnonzero(needs_padding[batch])
            out_of_bounds = (offsets < -self.before[rows_to_pad, None]) | (
                offsets >= after[rows_to_pad, None]
            )
            self.words[rows_to_pad] = np.where(
                out_of_bounds, np.uint32(NO_WORD + 1), self.words[rows_to_pad]
            )
            words = self.words[batch]
            bigram_hashes = (
                words[:, :-1] * np.uint32(0x9E3779B1) + words[:, 1:]
            ) >> 33 - _PAIR_BITS
            np.add(2 * bigram_hashes.astype(np.uint16), side_bit, out=self.pairs[batch])

    def __iter__(self) -> Iterator[tuple]:
        pending, n_pending = [], 0
        for pairs in self._candidates():
            pending.append(pairs)
            n_pending += pairs.shape[1]
            if n_pending >= _PAIRS_TO_RANK:
                yield from self._aligned(*np.hstack(pending))
                pending, n_pending = [], 0
        if pending:
            yield from self._aligned(*np.hstack(pending))

    def _earlier_sources(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each query, the index range of sources in the same tile with a smaller id."""
        starts, counts = self.tiles
        tile_offsets = np.repeat(starts, counts) * len(self.ids)
        sort_keys = tile_offsets + np.unique(self.ids, return_inverse=True)[1]
        return np.searchsorted(
            sort_keys[~self.asks], [tile_offsets[self.asks], sort_keys[self.asks]]
        )

    def _candidates(self) -> Iterator[np.ndarray]:
        """Yield batches of (query, earlier source) pairs that share enough bigrams for a passage.

        Sources from all tiles are packed into blocks of 64, and a query checks a block at a time.
        """
        search = self.search
        # An edit breaks at most two bigrams.
        min_shared = math.floor((2 * search.min_identity - 1) * search.min_words) - 1
        prev_words = self.words[:, search.reach - 1].copy()
        count_dtype = np.min_scalar_type(self.pairs.shape[1])
        queries = np.flatnonzero(self.asks)
        sources = np.flatnonzero(~self.asks)
        bitmap, (source_starts, source_ends) = (
            _build_pair_bitmap(self.pairs[sources]),
            self._earlier_sources(),
        )
        sources = np.pad(sources, (0, -len(sources) % 64)).reshape(-1, 64)
        source_positions = np.arange(sources.size).reshape(-1, 64)
        source_prev_words = prev_words[sources]
        n_blocks = ((source_ends + 63) // 64 - source_starts // 64) * (
            source_starts < source_ends
        )
        for start, count in zip(
            *find_runs(lengths_to_offsets(n_blocks)[:-1] // _CONTEXT_BATCH_SIZE),
            strict=True,
        ):
            batch = np.arange(start, start + count)
            blocks = expand_ranges(source_starts[batch] // 64, n_blocks[batch])
            batch = np.repeat(batch, n_blocks[batch])
            batch_queries = queries[batch]
            positions = source_positions[blocks]
            # Compare a run of shared seeds at its start and then at regular intervals.
            is_candidate = (
                source_prev_words[blocks] != prev_words[batch_queries, None]
            ) | self.leads[batch_queries, None]
            is_candidate &= (source_starts[batch, None] <= positions) & (
                positions < source_ends[batch, None]
            )
            bigram_hits = bitmap.take(
                np.add(self.pairs[batch_queries].T, blocks << _PAIR_BITS, order="C")
            )
            is_candidate &= self._far_apart(bigram_hits)
            remaining = np.flatnonzero(is_candidate.any(axis=1))
            n_shared = _unpack_bits(bigram_hits.take(remaining, axis=1)).sum(
                axis=0, dtype=count_dtype
            )
            row, bit = np.nonzero(is_candidate[remaining] & (n_shared >= min_shared))
            if len(row):
                yield np.stack(
                    [
                        batch_queries[remaining[row]],
                        sources[blocks[remaining[row]], bit],
                    ]
                )

    def _far_apart(self, bigram_hits: np.ndarray) -> np.ndarray:
        """Flag sources whose matches are far enough apart to start and end a full passage.

        ``bigram_hits`` has a row per bigram and a column per query context, with a bit per source.
        """
        reach = self.search.reach
        seed_words = self.search.seed_words
        min_words = self.search.min_words
        if seed_words < MAX_RESUME_SKIP:
            return np.ones((bigram_hits.shape[1], 64), bool)
        trigram_hits = bigram_hits[:-1] & bigram_hits[1:]
        has_start = np.bitwise_or.accumulate(trigram_hits[: reach + 1])
        ends = np.arange(reach + seed_words, len(bigram_hits) + 2)
        has_full_span = (
            has_start[np.minimum(ends - min_words, reach)]
            & trigram_hits[reach + seed_words - 3 :]
        )
        return _unpack_bits(np.bitwise_or.reduce(has_full_span)).view(bool)

    def _aligned(self, queries: np.ndarray, sources: np.ndarray) -> Iterator[tuple]:
        """Align each query with its sources in rank order, skipping runs that are already covered."""
        search = self.search
        run_starts, run_ends, *ranks = self._in_portions(
            self._shared_run, queries, sources
        )
        order = np.lexsort([*ranks, queries])
        pending = np.stack([queries, sources, run_starts, run_ends])[:, order]
        covered_start, covered_end = np.full((2, len(self.ids)), search.reach)
        top_k = 4
        while pending.size:
            # Most contexts are either covered by a top-ranked source or have only a few sources.
            in_top_k = expand_ranges(0, find_runs(pending[0])[1]) < top_k
            batch = pending[:, in_top_k]
            pending = pending[:, ~in_top_k]
            top_k = 8 * top_k
            is_candidate = self._in_portions(self._may_align, *batch[:2])
            for query, source, run_start, run_end in batch[:, is_candidate].T.tolist():
                if covered_start[query] <= run_start and run_end <= covered_end[query]:
                    continue
                for alignment in search.alignments(
                    self.words[query], self.words[source]
                ):
                    if alignment.start < run_end and alignment.end > run_start:
                        yield self._passage(query, source, alignment)
                    if alignment.start <= run_start and alignment.end >= run_end:
                        covered_start[query] = min(
                            covered_start[query], alignment.start
                        )
                        covered_end[query] = max(covered_end[query], alignment.end)
                        break
            query, _, run_start, run_end = pending
            pending = pending[
                :, (run_start < covered_start[query]) | (covered_end[query] < run_end)
            ]

    @staticmethod
    def _in_portions(
        func: Callable, queries: np.ndarray, sources: np.ndarray
    ) -> np.ndarray:
        batches = (
            slice(start, start + _PAIR_BATCH_SIZE)
            for start in range(0, len(queries), _PAIR_BATCH_SIZE)
        )
        return np.hstack([func(queries[batch], sources[batch]) for batch in batches])

    def _may_align(self, queries: np.ndarray, sources: np.ndarray) -> np.ndarray:
        return self.search.may_align(self.words[queries], self.words[sources])

    def _shared_run(self, queries: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Return the start and end of the span each source may cover, plus two ranking keys."""
        search = self.search
        is_equal = self.words[queries] == self.words[sources]
        reach = search.reach
        n_equal = is_equal.sum(axis=1)
        back = self.back[queries]
        left, right = (
            np.where(side.all(axis=1), side.shape[1], side.argmin(axis=1))
            for side in (is_equal[:, reach - 1 :: -1], is_equal[:, reach:])
        )
        # A source can shift along a longer run of the same seed by up to its edit budget.
        max_shift = (
            np.ceil(n_equal / max(search.min_identity, 1 / reach)).astype(np.int64)
            - n_equal
        )
        query_run_length = self.ahead[queries] + search.seed_words
        starts = reach - np.minimum(left + max_shift, np.minimum(back, reach))
        ends = np.minimum(
            reach + np.clip(query_run_length, right, right + max_shift),
            is_equal.shape[1],
        )
        return np.stack([starts, ends, -n_equal, -right - np.minimum(left, back)])

    def _passage(self, query: int, source: int, alignment: Alignment) -> tuple:
        x = self.before[query] - self.search.reach
        y = self.positions[source] - self.search.reach
        spans = (
            x + alignment.start,
            x + alignment.end,
            y + alignment.source_start,
            y + alignment.source_end,
        )
        return (
            self.ids[query],
            self.rows[query],
            self.ids[source],
            *spans,
            alignment.edits,
            alignment.identity,
        )
