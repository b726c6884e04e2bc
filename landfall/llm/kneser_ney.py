"""A word trigram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

N-gram counts cover the full training text and are stored in a table sharded by context. Scoring
joins each shard with the corpus trigrams that map to it. The vocabulary and its unigram counts are
also stored in a table, which is broadcast only if it is small enough.

A trigram ``first middle last`` has the context key ``middle << 32 | first``, and shards are range
partitions of that key. The bigram counts that a shard backs off to therefore form a contiguous
range too, and a frequent middle word is split across shards in proportion to its frequency.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.execution import short_lived_shuffles, written, materialize_in_passes
from landfall.llm.arrays import lengths_to_offsets, expand_ranges, mix64, find_runs
from landfall.llm.frames import BroadcastObject, select_id_and_text
from landfall.llm.packing import compress, decompress
from landfall.llm.vocabulary import (
    BOUNDARY,
    FIRST_WORD,
    UNKNOWN,
    EncodedChunk,
    Vocabulary,
    build_vocabulary,
)
from landfall.operators.joins import prepare_lookup

# Spread the unknown token's probability over this many spellings so gibberish does not score well.
NUM_UNKNOWN_SPELLINGS = 2**20

TRAINING_TOKENS_PER_SHARD = 1_000_000
SCORED_TOKENS_PER_TASK = 8_000_000
# The trigrams of a corpus are larger than its compressed text, so scoring runs in multiple passes:
# one per TOKENS_PER_PASS tokens, up to MAX_PASSES.
MAX_PASSES = 3
TOKENS_PER_PASS = 8_000_000
_SCORED_TOKENS_PER_GROUP = 4_000_000
_CHUNK_BYTES = 4 * 1024 * 1024
# Surprisal is summed in fixed point so that the result does not depend on summation order.
_UNITS_PER_BIT = 2**16
# When balancing shards, word ids that share this many leading bits are treated as equally frequent.
_BALANCE_BITS = 13

_COUNTS_SCHEMA = "shard int, counts binary"
_LEVEL_SCHEMA = f"{_COUNTS_SCHEMA}, count_of_counts array<bigint>"

# Contexts, last words and counts of distinct n-grams, sorted by context and then by word.
_NgramCounts = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _UnigramModel:
    """Unigram continuation probabilities, interpolated with the uniform distribution."""

    discounts: np.ndarray
    mean_discount: float
    total: int
    reserved: np.ndarray
    """Counts of the unknown and boundary tokens, which are not in the vocabulary table."""

    def probabilities(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        counts = np.where(
            ids < FIRST_WORD, self.reserved.take(ids, mode="clip"), counts
        )
        return (
            counts - self.discounts[np.minimum(counts, 3)] + self.mean_discount
        ) / self.total


@dataclass(frozen=True)
class TrigramModel:
    vocabulary: Vocabulary
    """Column ``n`` holds each word's continuation count (number of distinct predecessors)."""
    cuts: np.ndarray
    """The inclusive lower bound of each shard's context range."""
    counts: DataFrame
    """Trigram counts and bigram continuation counts, keyed by ``shard`` and ``order``."""
    discounts: dict[int, np.ndarray]
    unigram: _UnigramModel


def train_trigram_model(docs: DataFrame) -> TrigramModel:
    """Train a model on every trigram of the ``text`` column.

    Text is split on ASCII whitespace, preserving case and punctuation. Words seen at least twice
    form the vocabulary; the rest map to the unknown token. Rows are not deduplicated. An empty
    corpus produces a uniform model.
    """
    if "doc_id" not in docs.columns:
        docs = docs.withColumn("doc_id", F.lit(None))
    with short_lived_shuffles(docs.sparkSession):
        return _fit_model(select_id_and_text(docs))


def _fit_model(texts: DataFrame) -> TrigramModel:
    vocabulary, n_tokens = build_vocabulary(texts)
    cuts = _context_range_bounds(vocabulary, n_tokens)

    def merge_by_shard(partial_counts: DataFrame, order: int) -> DataFrame:
        by_shard = partial_counts.groupBy("shard")
        return written(
            by_shard.applyInArrow(
                lambda rows: _merge_counts(rows, order, cuts), _LEVEL_SCHEMA
            )
        )

    count_fn = partial(_count_trigrams, cuts=cuts)
    trigrams = merge_by_shard(
        vocabulary.apply(texts, count_fn, _COUNTS_SCHEMA, _CHUNK_BYTES), 3
    )
    bigrams = merge_by_shard(
        trigrams.mapInArrow(partial(_count_bigrams, cuts=cuts), _COUNTS_SCHEMA), 2
    )
    unigrams = written(
        bigrams.mapInArrow(
            partial(_count_predecessors, cuts=cuts), "id bigint, n bigint"
        )
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
    )
    levels = {3: trigrams, 2: bigrams}
    counts = [
        level.withColumn("order", F.lit(order)) for order, level in levels.items()
    ]
    return TrigramModel(
        Vocabulary(vocabulary.table.drop("n").join(unigrams.hint("merge"), "id")),
        cuts,
        counts[0].union(counts[1]),
        {order: _level_discounts(level) for order, level in levels.items()},
        _unigram_distribution(unigrams, vocabulary.size + FIRST_WORD),
    )


def compute_perplexities(docs: DataFrame, model: TrigramModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` (words plus the end token) and ``perplexity`` per document.

    Rows that share an id are scored together. Rows with a null id or no words are dropped.
    Documents are scored in passes, and only per-document totals are materialized.
    """
    texts = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    compute_loads = partial(_shard_loads, cuts=model.cuts)
    with short_lived_shuffles(docs.sparkSession):
        loads = written(
            model.vocabulary.apply(
                texts, compute_loads, "shard int, load bigint", _CHUNK_BYTES
            )
            .groupBy("shard")
            .agg(F.sum("load").alias("load"))
        )
    n_tokens = loads.agg(F.sum("load")).first()[0] or 1
    n_passes = min(math.ceil(n_tokens / TOKENS_PER_PASS), MAX_PASSES)
    # Salt skewed shards, such as one with a very frequent word pair. Each salt value ("lane")
    # gets a copy of the shard's counts.
    n_salts = F.ceil(F.col("load") / (n_passes * SCORED_TOKENS_PER_TASK))
    salt_counts = prepare_lookup(loads.select("shard", n_salts.alias("lanes")))
    n_groups = math.ceil(n_tokens / (n_passes * _SCORED_TOKENS_PER_GROUP))

    def score_pass(pass_index: int) -> DataFrame:
        # Texts are assigned to blocks by a different hash, so each pass fills all blocks evenly.
        pass_texts = texts.filter(
            F.pmod(F.hash("doc_id"), F.lit(n_passes)) == pass_index
        )
        return _compute_surprisals(pass_texts, model, salt_counts, n_groups)

    totals = materialize_in_passes(score_pass, n_passes)
    perplexity = F.pow(2.0, F.col("units") / F.col("n_tokens") / _UNITS_PER_BIT)
    return totals.select("doc_id", "n_tokens", perplexity.alias("perplexity"))


def _compute_surprisals(
    texts: DataFrame, model: TrigramModel, salt_counts: DataFrame, n_groups: int
) -> DataFrame:
    """Return ``n_tokens`` and the total surprisal in fixed-point ``units`` per ``doc_id``."""
    shared = model.vocabulary.shared
    pack_fn = partial(_pack_trigrams, cuts=model.cuts, with_counts=not shared)
    query_trigrams = (
        model.vocabulary.apply(
            texts, pack_fn, "shard int, trigrams binary", _CHUNK_BYTES
        )
        # Salt by partition id: a recomputed task may reorder its rows but must keep the same salts.
        .withColumn("task", F.spark_partition_id())
        .join(salt_counts, "shard")
        .select("shard", F.pmod("task", "lanes").alias("lane"), "trigrams")
    )
    salt = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
    counts = model.counts.join(salt_counts, "shard").select(
        "shard", salt, "order", "counts"
    )

    # A document has one partial sum for every shard it spans, so the sums are packed as well.
    score_fn = partial(
        _score_shard,
        discounts=model.discounts,
        unigram=model.unigram,
        shared=shared,
        n_groups=n_groups,
    )
    return (
        query_trigrams.groupBy("shard", "lane")
        .cogroup(counts.groupBy("shard", "lane"))
        .applyInArrow(
            lambda trigrams, levels: score_fn(trigrams, levels),
            "group bigint, sums binary",
        )
        .groupBy("group")
        .applyInArrow(
            _sum_document_scores, "doc_id bigint, n_tokens bigint, units bigint"
        )
    )


def estimate_discounts(count_of_counts: Iterable[int]) -> np.ndarray:
    """Estimate discounts for counts 0, 1, 2 and 3+ from the number of n-grams with counts 1 to 4.

    Falls back to half the count if an estimate is undefined or out of range, as can happen with a
    tiny or atypical corpus.
    """
    n = np.array(list(count_of_counts), float)
    counts = np.arange(1, 4)
    with np.errstate(divide="ignore", invalid="ignore"):
        estimates = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
    return np.append(
        0.0, np.where((estimates > 0) & (estimates < counts), estimates, counts / 2)
    )


def _context_range_bounds(vocabulary: Vocabulary, n_tokens: int) -> np.ndarray:
    """Return lower bounds that partition the contexts into ranges of equal expected size."""
    n_low_bits = F.greatest(F.floor(F.log2("id")) + 1 - _BALANCE_BITS, F.lit(0))
    bin_start = (F.col("id") - F.col("id") % F.pow(2, n_low_bits).cast("long")).alias(
        "start"
    )
    bins = (
        vocabulary.table.groupBy(bin_start)
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("start")
    )
    frequency = bins["n"].to_numpy()
    end = (vocabulary.last_id or BOUNDARY) + 1
    ids = np.concatenate([[UNKNOWN, BOUNDARY], bins["start"].to_numpy(), [end]])
    cdf = lengths_to_offsets(
        np.append([n_tokens - frequency.sum() + 1, 1], frequency)
    ) / (n_tokens + 2)

    n_shards = max(1, math.ceil(n_tokens / TRAINING_TOKENS_PER_SHARD))
    middle_fraction, middle = np.modf(
        np.interp(np.arange(n_shards) / n_shards, cdf, ids)
    )
    first = np.interp(middle_fraction, cdf, ids)
    return np.unique(middle.astype(np.int64) << 32 | first.astype(np.int64))


def _level_discounts(level: DataFrame) -> np.ndarray:
    totals = level.agg(
        *(F.sum(F.col("count_of_counts")[index]) for index in range(4))
    ).first()
    return estimate_discounts(total or 0 for total in totals)


def _unigram_distribution(unigrams: DataFrame, n_words: int) -> _UnigramModel:
    n = F.col("n")
    total, count_of_counts, reserved = unigrams.agg(
        F.sum(n),
        F.array(*(F.count_if(F.least(n, F.lit(5)) == count) for count in range(1, 6))),
        F.array(
            *(
                F.sum(F.when(F.col("id") == i, n).otherwise(0))
                for i in range(FIRST_WORD)
            )
        ),
    ).first()
    if not total:
        return _UnigramModel(np.zeros(4), 1.0, n_words, np.zeros(FIRST_WORD, np.int64))
    discounts = estimate_discounts(count_of_counts[:4])
    return _UnigramModel(
        discounts,
        discounts[[1, 2, 3, 3, 3]] @ count_of_counts / n_words,
        total,
        np.array(reserved),
    )


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=5)[1:5]


def _extract_trigrams(chunk: EncodedChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each trigram's context and last word, and the number of trigrams per text.

    Each text that contains words is padded with two leading boundary tokens and one trailing one.
    """
    n_words = chunk.n_words
    starts = lengths_to_offsets(n_words + 2)[:-1] + 2
    tokens = np.full(n_words.sum() + 2 * len(n_words) + 1, BOUNDARY, np.uint32)
    tokens[expand_ranges(starts, n_words)] = chunk.ids
    n_trigrams = n_words + (n_words > 0)
    idx = expand_ranges(starts, n_trigrams)
    return (
        tokens[idx - 1].astype(np.int64) << 32 | tokens[idx - 2],
        tokens[idx],
        n_trigrams,
    )


def _is_owner_shard(cuts: np.ndarray, shard: int, middles: np.ndarray) -> np.ndarray:
    """Return a mask of the bigrams that ``shard`` owns.

    A replicated bigram is owned by the shard where its middle word's context range starts.
    """
    return middles << 32 >= cuts[shard]


def _argsort_ngrams(contexts: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Argsort by context, then last word. Using the context's rank lets both fit in one int64."""
    return np.argsort(np.unique(contexts, return_inverse=True)[1] << 32 | last)


def _sum_ngram_counts(parts: Iterable[_NgramCounts]) -> _NgramCounts:
    """Sum counts by n-gram, buffering about one shard of input at a time."""

    def aggregate(buffer: list[_NgramCounts]) -> _NgramCounts:
        contexts, last, counts = map(np.concatenate, zip(*buffer, strict=True))
        order = _argsort_ngrams(contexts, last)
        contexts, last = contexts[order], last[order]
        starts, _ = find_runs(contexts, last)
        return contexts[starts], last[starts], np.add.reduceat(counts[order], starts)

    return _in_portions(aggregate, parts)


def _count_trigrams(chunk: EncodedChunk, cuts: np.ndarray) -> pa.RecordBatch:
    contexts, last, _ = _extract_trigrams(chunk)
    ngrams = _sum_ngram_counts([(contexts, last, np.ones(len(last), np.int64))])
    starts = np.searchsorted(ngrams[0], cuts)
    return _pack_counts_by_shard(ngrams, starts, np.append(starts[1:], len(ngrams[0])))


def _count_bigrams(
    batches: Iterator[pa.RecordBatch], cuts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield bigram continuation counts, replicated to every shard that covers the middle word."""
    min_middle = cuts >> 32
    max_middle = np.append(cuts[1:] - 1, np.iinfo(np.int64).max) >> 32
    for batch in batches:
        for packed in batch["counts"]:
            contexts, last, counts = _unpack_counts(packed)
            ngrams = _sum_ngram_counts([(contexts >> 32, last, np.ones_like(counts))])
            yield _pack_counts_by_shard(
                ngrams, *np.searchsorted(ngrams[0], [min_middle, max_middle + 1])
            )


def _count_predecessors(
    batches: Iterator[pa.RecordBatch], cuts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, packed in zip(
            batch["shard"].to_pylist(), batch["counts"], strict=True
        ):
            middles, last, _ = _unpack_counts(packed)
            ids, counts = np.unique(
                last[_is_owner_shard(cuts, shard, middles)], return_counts=True
            )
            yield pa.record_batch({"id": ids.astype(np.int64), "n": counts})


def _pack_counts_by_shard(
    ngrams: _NgramCounts, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    shards = np.flatnonzero(ends > starts).astype(np.int32)
    parts = [slice(starts[shard], ends[shard]) for shard in shards]
    packed = [_pack_counts(*(column[part] for column in ngrams)) for part in parts]
    return pa.record_batch({"shard": shards, "counts": pa.array(packed, pa.binary())})


def _pack_counts(contexts: np.ndarray, last: np.ndarray, counts: np.ndarray) -> bytes:
    return compress(*_delta_encode_contexts(contexts), last, counts)


def _unpack_counts(packed: pa.Scalar) -> _NgramCounts:
    *deltas, last, counts = decompress(
        packed.as_py(), np.uint32, np.uint32, np.uint32, np.int64
    )
    return _delta_decode_contexts(*deltas), last, counts


def _delta_encode_contexts(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Delta-encode both words of sorted contexts. First-word deltas reset for each middle word."""
    middle_deltas = np.diff(contexts >> 32, prepend=0)
    first_deltas = np.where(middle_deltas > 0, contexts, np.diff(contexts, prepend=0))
    return middle_deltas.astype(np.uint32), first_deltas.astype(np.uint32)


def _delta_decode_contexts(
    middle_deltas: np.ndarray, first_deltas: np.ndarray
) -> np.ndarray:
    middles, firsts = (
        np.cumsum(deltas, dtype=np.int64) for deltas in (middle_deltas, first_deltas)
    )
    reset_offsets = np.maximum.accumulate((firsts - first_deltas) * (middle_deltas > 0))
    return middles << 32 | firsts - reset_offsets


def _sum_by_key(parts: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Sum (keys, values, ...) arrays by key, buffering about one shard of input at a time."""

    def aggregate(buffer: list[Sequence[np.ndarray]]) -> list[np.ndarray]:
        keys, *columns = map(np.concatenate, zip(*buffer, strict=True))
        order = np.argsort(keys)
        keys = keys[order]
        starts, _ = find_runs(keys)
        return [
            keys[starts],
            *(np.add.reduceat(values[order], starts) for values in columns),
        ]

    return _in_portions(aggregate, parts)


def _in_portions(
    aggregate: Callable, parts: Iterable[Sequence[np.ndarray]]
) -> Sequence[np.ndarray]:
    buffer, n_buffered = [], 0
    for part in parts:
        if n_buffered > TRAINING_TOKENS_PER_SHARD:
            buffer, n_buffered = [aggregate(buffer)], 0
        buffer.append(part)
        n_buffered += len(part[0])
    return aggregate(buffer)


def _merge_counts(parts: pa.Table, order: int, cuts: np.ndarray) -> pa.Table:
    contexts, last, counts = _sum_ngram_counts(map(_unpack_counts, parts["counts"]))
    owned_counts = (
        counts
        if order == 3
        else counts[_is_owner_shard(cuts, parts["shard"][0].as_py(), contexts)]
    )
    return pa.table(
        {
            "shard": parts["shard"][:1],
            "counts": [_pack_counts(contexts, last, counts)],
            "count_of_counts": [_count_of_counts(owned_counts)],
        }
    )


def _shard_loads(chunk: EncodedChunk, cuts: np.ndarray) -> pa.RecordBatch:
    contexts = np.sort(_extract_trigrams(chunk)[0])
    loads = np.diff(np.searchsorted(contexts, cuts), append=len(contexts))
    shards = np.flatnonzero(loads).astype(np.int32)
    return pa.record_batch({"shard": shards, "load": loads[shards]})


def _pack_trigrams(
    chunk: EncodedChunk, cuts: np.ndarray, with_counts: bool
) -> pa.RecordBatch:
    """Sort a chunk's trigrams and pack them by shard, each with its document index.

    ``with_counts`` includes the unigram count of each trigram's last word, which is needed when
    the vocabulary is not broadcast.
    """
    contexts, last, n_trigrams = _extract_trigrams(chunk)
    doc_ids = chunk.docs["doc_id"].to_numpy()
    doc_idx = np.repeat(np.arange(len(doc_ids)).astype(np.uint16), n_trigrams)
    counts = np.zeros(len(last), np.uint32)
    if with_counts:
        counts[last != BOUNDARY] = chunk.counts
    order = _argsort_ngrams(contexts, last)
    bounds = np.append(np.searchsorted(contexts[order], cuts), len(order))
    shards = np.flatnonzero(np.diff(bounds)).astype(np.int32)
    packed = []
    for shard in shards:
        trigram_idx = order[bounds[shard] : bounds[shard + 1]]
        doc_mask = np.bincount(doc_idx[trigram_idx], minlength=len(doc_ids)) > 0
        packed.append(
            compress(
                *_delta_encode_contexts(contexts[trigram_idx]),
                last[trigram_idx],
                counts[trigram_idx],
                (np.cumsum(doc_mask) - 1).astype(np.uint16)[doc_idx[trigram_idx]],
                np.diff(doc_ids[doc_mask], prepend=0),
            )
        )
    return pa.record_batch({"shard": shards, "trigrams": pa.array(packed, pa.binary())})


class _NgramLevel:
    """Discounted probabilities and backoff weights for one n-gram order in a shard."""

    def __init__(self, packed: pa.Scalar, discounts: np.ndarray) -> None:
        contexts, last, counts = _unpack_counts(packed)
        starts, lengths = find_runs(contexts)
        ngram_discounts = discounts[np.minimum(counts, 3)]
        totals = np.add.reduceat(counts, starts)
        self._contexts = contexts[starts]
        self._grams = np.repeat(np.arange(len(starts)), lengths) << 32 | last
        self._left_over = np.add.reduceat(ngram_discounts, starts) / totals
        self._discounted = (counts - ngram_discounts) / np.repeat(totals, lengths)

    def interpolate(
        self, contexts: np.ndarray, last: np.ndarray, backoff_probs: np.ndarray
    ) -> np.ndarray:
        """Interpolate with the lower-order probabilities, backing off fully for unseen contexts."""
        idx = np.searchsorted(self._contexts[:-1], contexts)
        probs = _lookup_or_default(idx << 32 | last, self._grams, self._discounted, 0.0)
        return np.where(
            self._contexts[idx] == contexts,
            probs + self._left_over[idx] * backoff_probs,
            backoff_probs,
        )


def _lookup_or_default(
    query_keys: np.ndarray, keys: np.ndarray, values: np.ndarray, default: float
) -> np.ndarray:
    idx = np.searchsorted(keys[:-1], query_keys)
    return np.where(keys[idx] == query_keys, values[idx], default)


def _score_shard(
    asked: pa.Table,
    counts: pa.Table,
    discounts: dict[int, np.ndarray],
    unigram: _UnigramModel,
    shared: BroadcastObject | None,
    n_groups: int,
) -> pa.Table:
    """Sum trigram surprisal per document within one shard, and pack the sums by document group."""
    counts_by_order = zip(counts["order"].to_pylist(), counts["counts"], strict=True)
    levels = {
        order: _NgramLevel(packed, discounts[order])
        for order, packed in counts_by_order
    }
    if shared:
        counts_by_id = np.zeros(shared.value.ids.max(initial=BOUNDARY) + 1, np.int64)
        counts_by_id[shared.value.ids] = shared.value.counts

    def compute_partial_sums(packed: pa.Scalar) -> tuple[np.ndarray, ...]:
        *deltas, last, unigram_counts, doc_idx, id_deltas = decompress(
            packed.as_py(), *[np.uint32] * 4, np.uint16, np.int64
        )
        contexts = _delta_decode_contexts(*deltas)
        probability = unigram.probabilities(
            last, counts_by_id[last] if shared else unigram_counts
        )
        for order, context in ((2, contexts >> 32), (3, contexts)):
            if order in levels:
                probability = levels[order].interpolate(context, last, probability)
        probability[last == UNKNOWN] /= NUM_UNKNOWN_SPELLINGS
        units = np.bincount(doc_idx, np.rint(-np.log2(probability) * _UNITS_PER_BIT))
        return np.cumsum(id_deltas), np.bincount(doc_idx), units.astype(np.int64)

    empty_sums = np.empty((3, 0), np.int64)
    sums = np.stack(
        _sum_by_key(chain([empty_sums], map(compute_partial_sums, asked["trigrams"])))
    )
    groups = mix64(sums[0].view(np.uint64)).view(np.int64) % n_groups
    group_order = np.argsort(groups, kind="stable")
    starts, _ = find_runs(groups[group_order])
    parts = np.split(sums[:, group_order], starts, axis=1)[1:]
    packed = [
        compress(np.diff(doc_ids, prepend=0), *values) for doc_ids, *values in parts
    ]
    return pa.table(
        {"group": groups[group_order[starts]], "sums": pa.array(packed, pa.binary())}
    )


def _sum_document_scores(parts: pa.Table) -> pa.Table:
    unpacked = (
        decompress(packed.as_py(), np.int64, np.int64, np.int64)
        for packed in parts["sums"]
    )
    totals = _sum_by_key(
        (np.cumsum(id_deltas), *values) for id_deltas, *values in unpacked
    )
    return pa.table(totals, names=["doc_id", "n_tokens", "units"])
