"""Test Order MinHash against a reference implementation and for edit and order sensitivity."""

import re
from collections import Counter, defaultdict
from functools import reduce

import pytest
import xxhash
from pyspark.sql import functions as F

from landfall.llm.fingerprints import (
    DEAL_BITS,
    INDEX_BITS,
    RANK_BITS,
    SLOT_SHIFT,
    fingerprint_similarity,
    with_fingerprints,
)
from landfall.session import create_small_df
from tests.helpers import sort_rows, get_executed_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    add_conflicting_columns,
)


def compute_spark_hash(*values):
    encoded = (
        v.encode() if type(v) is str else (v % 2**64).to_bytes(8, "little")
        for v in values
    )
    unsigned = reduce(
        lambda seed, data: xxhash.xxh64_intdigest(data, seed), encoded, 42
    )
    return unsigned - (unsigned >> 63 << 64)


def compute_reference_fingerprint(text, k, picks, slots):
    words = re.findall(r"[!-\u2e7f]{1,32}|\S", text or "", re.ASCII)
    if not words:
        return ""
    starts = range(max(1, len(words) - k + 1))
    kmers = [compute_spark_hash(*words[pos : pos + k]) >> INDEX_BITS for pos in starts]
    round_stride = 2 ** (INDEX_BITS + RANK_BITS)
    entries_by_slot = defaultdict(list)
    for round_offset in range(0, round_stride << DEAL_BITS, round_stride):
        kmer_counts = Counter()
        for index, (kmer, position) in enumerate(sorted(zip(kmers, starts))):
            hash_value = compute_spark_hash(
                (kmer << INDEX_BITS) + kmer_counts[kmer], round_offset
            )
            rank = (
                round_offset
                + (hash_value % round_stride >> INDEX_BITS << INDEX_BITS)
                + index
            )
            entries_by_slot[(hash_value >> SLOT_SHIFT) % slots].append((rank, position))
            kmer_counts[kmer] += 1
        if sum(len(entries) >= picks for entries in entries_by_slot.values()) == slots:
            break
    tokens = []
    for slot, entries in sorted(entries_by_slot.items()):
        positions = sorted(position for _, position in sorted(entries)[:picks])
        digest = (
            compute_spark_hash(
                *(kmers[pos] >> 1 << INDEX_BITS + 1 for pos in positions)
            )
            % 2**64
        )
        tokens.append(f"{slot:02x}{digest >> 32:08x}")
    return "-".join(tokens)


@pytest.mark.parametrize(("k", "picks", "slots"), [(2, 2, 64), (3, 5, 128)])
def test_fingerprints_match_reference(spark, k, picks, slots):
    generator = TextGenerator(11, size=20)
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 500,
        "a b " * 300,
        *map(generator.text, (2, 9, 400, 30_000)),
    ]
    docs = [*enumerate(texts), (None, texts[-2]), (0, None)]
    df = add_conflicting_columns(create_documents_df(spark, docs), "fingerprint")
    result_df = with_fingerprints(df, k=k, picks=picks, slots=slots).select(
        "doc_id", "fingerprint"
    )
    assert rows(result_df) == sort_rows(
        *((i, compute_reference_fingerprint(text, k, picks, slots)) for i, text in docs)
    )
    assert not re.search("Python|Arrow", get_executed_plan(result_df))
    assert not rows(with_fingerprints(create_documents_df(spark, [])))


def test_no_fingerprint_slot_is_underfilled(spark):
    generator = TextGenerator(13)
    docs = list(enumerate(map(generator.text, [3, 30, 300, 1000] * 10)))
    result_df = with_fingerprints(create_documents_df(spark, docs)).select(
        "doc_id", "fingerprint"
    )
    assert rows(result_df) == sort_rows(
        *((i, compute_reference_fingerprint(text, 2, 2, 64)) for i, text in docs)
    )


def test_similarity_decreases_with_edits_and_reordering(spark):
    generator = TextGenerator(12)
    words = generator.words(2000)
    reordered = [
        word for start in range(1900, -1, -100) for word in words[start : start + 100]
    ]
    variants = [generator.edited(words, n_edits) for n_edits in (0, 20, 200)] + [
        reordered,
        None,
    ]
    pairs = [
        (" ".join(words), variant and " ".join(variant)) for variant in variants
    ] + [("", None)]
    df = create_small_df(spark, pairs, "a string, b string")
    df = with_fingerprints(with_fingerprints(df, "a", "a"), "b", "b")
    scores_df = df.select(fingerprint_similarity(F.col("a"), F.col("b")))
    identical, few_edits, many_edits, shuffled, missing, both_empty = (
        row[0] for row in scores_df.collect()
    )
    assert (
        1
        == both_empty
        == identical
        > few_edits
        > 0.8
        > many_edits
        > 0.3
        > shuffled
        >= missing
        == 0
    )
