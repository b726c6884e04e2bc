"""Order MinHash fingerprints (Marçais et al., 2019), as Spark SQL expressions.

Each word k-mer is tagged with its occurrence number so that repeats count. Each signature slot
ranks the k-mers in its own random order, selects the few with the smallest ranks, sorts them by
text position and hashes the tuple. Two texts match in a slot only if they share the selected k-mers
*in the same order*, so the fraction of matching slots tracks their edit distance.

A single hash determines a k-mer's slot and rank, so the cost does not grow with the slot count.
Short texts are hashed for multiple rounds until the slots are full. Earlier rounds always take
precedence, which keeps texts of different lengths comparable (Dahlgaard et al., 2017).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.names import exact_column

# Scripts from U+2E80 on are written without spaces, so each character is treated as a word.
WORD_PATTERN = r"[!-\x{2E7F}]{1,32}|\S"
# Average number of top-ranked candidates initially considered per selected k-mer. Underfilled slots
# are refilled from the remaining candidates, so this only affects performance.
OVERSAMPLING_FACTOR = 3

# Sort keys are longs with an index in the low bits. From most to least significant, a ranked
# k-mer's key holds its slot, hashing round (DEAL_BITS), rank and index.
INDEX_BITS, RANK_BITS, DEAL_BITS = 26, 19, 11
SLOT_SHIFT = INDEX_BITS + RANK_BITS + DEAL_BITS
_DEAL_INCREMENT = 1 << INDEX_BITS + RANK_BITS
_MAX_RANK = (1 << SLOT_SHIFT) - 1
_SLOT_COUNTS = (8, 16, 32, 64, 128)
_MAX_PICKS = 5


def with_fingerprints(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    k: int = 2,
    picks: int = 2,
    slots: int = 64,
) -> DataFrame:
    """Add or replace ``output_col`` with the fingerprint of ``text_col``.

    Each non-empty slot contributes ten hex digits encoding its number and tuple hash. All k-mers
    in the text are ranked, per row and without a shuffle. The fingerprint depends only on the word
    sequence. A text with fewer than ``k`` words counts as one k-mer. Null texts and texts with no
    words get an empty fingerprint. Rank ties go to the k-mer with the smaller hash.
    """
    if k < 1 or not 1 <= picks <= _MAX_PICKS or slots not in _SLOT_COUNTS:
        raise ValueError(
            f"Need k >= 1, 1 to {_MAX_PICKS} picks, and slots among {_SLOT_COUNTS}"
        )
    words = F.regexp_extract_all(
        F.coalesce(exact_column(text_col), F.lit("")), F.lit(WORD_PATTERN), 0
    )
    docs = docs.withColumn(output_col, words)
    # Use one projection per step so each array is computed once and the sorts can use codegen.
    for step in (
        partial(_sorted_kmer_keys, k),
        partial(_rank_kmers, picks, slots),
        partial(_signature, picks),
    ):
        docs = docs.withColumn(output_col, step(exact_column(output_col)))
    return docs


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching slots: 1 for equal fingerprints, null if either is null."""
    left_slots = F.split(left, "-")
    right_slots = F.split(right, "-")
    n_shared = F.size(F.array_intersect(left_slots, right_slots))
    return n_shared / F.greatest(F.size(left_slots), F.size(right_slots))


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element re-evaluation inside lambdas."""
    return F.transform(F.array(value), body)[0]


def _index(key: Column) -> Column:
    return key.bitwiseAND((1 << INDEX_BITS) - 1).cast("int")


def _slot(key: Column) -> Column:
    return F.shiftright(key, SLOT_SHIFT)


def _without_index(key: Column) -> Column:
    return key.bitwiseAND(-1 << INDEX_BITS)


def _sorted_kmer_keys(k: int, words: Column) -> Column:
    """Return a packed key for each k-mer, sorted by hash and then by text position."""

    def build_key(word: Column, position: Column) -> Column:
        return (
            _without_index(
                F.xxhash64(word, *(F.get(words, position + i) for i in range(1, k)))
            )
            + position
        )

    n_kmers = F.greatest(F.size(words) - k + 1, F.lit(1))
    return F.sort_array(F.slice(F.transform(words, build_key), 1, n_kmers))


def _occurrence_number(kmers: Column, key: Column, index: Column) -> Column:
    """Count the equal k-mers before ``index`` in sorted order. Binary search is rarely needed."""

    def matches_previous(offset: Column | int) -> Column:
        return _without_index(F.get(kmers, index - offset).bitwiseXOR(key)) == 0

    def binary_search_step(acc: Column, bit: Column) -> Column:
        probe = acc + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(matches_previous(probe), probe).otherwise(acc)

    n_previous = F.aggregate(
        F.sequence(F.log2(index).cast("int"), F.lit(0)), F.lit(2), binary_search_step
    )
    return F.when(
        matches_previous(1), F.when(matches_previous(2), n_previous).otherwise(1)
    ).otherwise(0)


def _rank_kmers(picks: int, slots: int, kmers: Column) -> Column:
    """Return a struct of ``kmers`` and the ``ranked`` candidates, sorted by slot, round and rank."""
    slot_and_rank_mask = slots - 1 << SLOT_SHIFT | (1 << RANK_BITS) - 1 << INDEX_BITS
    scaled_sample_size = F.lit(OVERSAMPLING_FACTOR * picks * slots * _DEAL_INCREMENT)
    cutoff = F.call_function(
        "div", scaled_sample_size, F.greatest(F.size(kmers), F.lit(1))
    )

    def get_keys_in_range(
        numbered_kmers: Column, lower_bound: Column, upper_bound: Column
    ) -> Column:
        def hash_round(round_offset: Column) -> Column:
            def build_rank_key(kmer: Column, index: Column) -> Column:
                return (
                    F.xxhash64(kmer, round_offset).bitwiseAND(slot_and_rank_mask)
                    + round_offset
                    + index
                )

            keys = F.transform(numbered_kmers, build_rank_key)
            return F.filter(keys, lambda key: key.bitwiseAND(_MAX_RANK) <= upper_bound)

        keys = F.flatten(
            F.transform(
                F.sequence(F.lit(0), upper_bound, F.lit(_DEAL_INCREMENT)), hash_round
            )
        )
        return F.filter(keys, lambda key: key.bitwiseAND(_MAX_RANK) > lower_bound)

    def build_state(upper_bound: Column, ranked: Column) -> Column:
        def is_slot_full(key: Column, index: Column) -> Column:
            return _slot(F.get(ranked, index + picks - 1)) == _slot(key)

        full_slots = F.transform(F.filter(ranked, is_slot_full), _slot)
        underfilled_slots = F.array_except(
            F.sequence(F.lit(0).cast("long"), F.lit(slots - 1)), full_slots
        )
        return F.struct(
            ranked.alias("ranked"),
            underfilled_slots.alias("short"),
            upper_bound.alias("last"),
        )

    def select_candidates(numbered_kmers: Column, initial_cutoff: Column) -> Column:
        def raise_cutoff(state: Column, upper_bound: Column) -> Column:
            new_keys = get_keys_in_range(numbered_kmers, state["last"], upper_bound)
            refill_keys = F.filter(
                new_keys, lambda key: F.array_contains(state["short"], _slot(key))
            )
            ranked = F.sort_array(F.concat(state["ranked"], refill_keys))
            return _bind(ranked, partial(build_state, upper_bound))

        def refill(state: Column, _: Column) -> Column:
            upper_bound = F.least(2 * state["last"], F.lit(_MAX_RANK))
            done = (F.size(state["short"]) == 0) | (state["last"] == _MAX_RANK)
            return F.when(done, state).otherwise(
                _bind(upper_bound, partial(raise_cutoff, state))
            )

        initial_keys = F.sort_array(
            get_keys_in_range(numbered_kmers, F.lit(-1), initial_cutoff)
        )
        doublings = F.sequence(F.log2(initial_cutoff).cast("int"), F.lit(SLOT_SHIFT))
        initial_state = _bind(initial_keys, partial(build_state, initial_cutoff))
        return F.aggregate(
            doublings, initial_state, refill, lambda state: state["ranked"]
        )

    occurrence_keys = F.transform(
        kmers,
        lambda key, index: _without_index(key) + _occurrence_number(kmers, key, index),
    )
    candidates = _bind(
        occurrence_keys,
        lambda numbered_kmers: _bind(
            cutoff, partial(select_candidates, numbered_kmers)
        ),
    )
    return F.struct(kmers.alias("kmers"), candidates.alias("ranked"))


def _signature(picks: int, state: Column) -> Column:
    kmers, ranked = state["kmers"], state["ranked"]

    def encode_slot(key: Column, index: Column) -> Column:
        selected = F.filter(
            F.slice(ranked, index + 1, picks), lambda x: _slot(x) == _slot(key)
        )
        in_text_order = F.sort_array(
            F.transform(selected, lambda x: _position_sort_key(kmers[_index(x)]))
        )
        hashes = F.transform(in_text_order, lambda x: F.shiftleft(x, INDEX_BITS + 1))
        digest = F.xxhash64(hashes)
        hex_digits = F.hex(
            F.shiftleft(_slot(key), 32) + F.shiftrightunsigned(digest, 32)
        )
        is_first_in_slot = ~_slot(F.get(ranked, index - 1)).eqNullSafe(_slot(key))
        return F.when(is_first_in_slot, F.lpad(hex_digits, 10, "0"))

    return F.lower(F.array_join(F.transform(ranked, encode_slot), "-"))


def _position_sort_key(kmer: Column) -> Column:
    """Repack a k-mer key with the position in the high bits so that it sorts in text order."""
    position = F.shiftleft(_index(kmer).cast("long"), 63 - INDEX_BITS)
    return position + F.shiftrightunsigned(kmer, INDEX_BITS + 1)
