"""Tests for the column-wise suffix index and substring deduplication against naive references."""

import os
import random
import re
from pathlib import Path

import numpy as np
import pytest

from landfall.llm import blocks, collection_bwt, suffix_dedup
from landfall.llm.suffix_dedup import remove_repeated_substrings
from tests.helpers import sort_rows, get_executed_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    add_conflicting_columns,
)


@pytest.mark.parametrize("page_entries", [1, 7, 1000])
@pytest.mark.parametrize("seed", range(4))
def test_index_matches_naive_suffix_sort(tmp_path, monkeypatch, page_entries, seed):
    monkeypatch.setattr(collection_bwt, "PAGE_ENTRIES", page_entries)
    rng = random.Random(seed)
    alphabet = b"\x00a\xffb"[: seed + 1]
    strings = [bytes(rng.choices(alphabet, k=rng.randint(0, 9))) for _ in range(25)]
    strings.sort(key=len, reverse=True)
    matrix = np.array([list(string.ljust(10, b"\0")) for string in strings], np.uint8)
    index = collection_bwt.build_suffix_index(
        matrix, np.array([*map(len, strings)]), str(tmp_path)
    )

    suffixes = sorted(
        (s[pos:], n, pos) for n, s in enumerate(strings) for pos in range(len(s) + 1)
    )
    assert index.bwt.tolist() == [
        strings[n][pos - 1] if pos else 256 for _, n, pos in suffixes
    ]
    expected_lcp = [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert index.lcp.tolist() == [0, *expected_lcp]
    suffix_rows = index.suffix_rows(10)
    assert [suffix_rows[n, pos] for _, n, pos in suffixes] == list(range(len(suffixes)))
    assert not list(Path(tmp_path).iterdir())


def deduplicate_substrings_reference(docs, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_ids = {}
    for doc_id, data in sorted(doc for doc in encoded if doc[0] is not None):
        for pos in range(len(data) - length + 1):
            first_ids.setdefault(data[pos : pos + length], doc_id)
    for doc_id, data in encoded:
        mask = bytearray(len(data))
        for pos in range(len(data) - length + 1 if doc_id is not None else 0):
            if first_ids[data[pos : pos + length]] < doc_id:
                mask[pos : pos + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        yield doc_id, len(data), spans, bytes(
            b for b, removed in zip(data, mask) if not removed
        )


def result(df):
    return sort_rows(
        *(
            (*row[:2], list(map(tuple, row.spans)), bytes(row.kept))
            for row in df.collect()
        )
    )


def generate_overlapping_documents():
    generator = TextGenerator()
    rng, source = generator.rng, generator.text(400)

    def sample_fragment():
        start = rng.randrange(len(source))
        return rng.choice(
            [source[start : start + rng.randint(30, 120)], source[:70], "ab" * 45]
        )

    texts = [
        "".join(sample_fragment() + generator.text(rng.randint(0, 9)) for _ in range(3))
        for _ in range(90)
    ]
    long_text = generator.text(30_000)
    texts += [
        *EDGE_CASE_TEXTS * 2,
        long_text,
        long_text[70_001:150_000],
        "q" * 49,
        "q" * 49,
        "z" * 50,
        "z" * 500,
    ]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    unique_text = generator.text(40)
    docs += [
        (None, source),
        (600, unique_text),
        (600, f"{unique_text}!"),
        (2**62, source),
    ]
    return docs + docs[:3]


@pytest.mark.parametrize(("length", "hot"), [(50, 10**6), (50, 3), (3, 40), (100, 5)])
def test_deduplication_matches_brute_force_reference(spark, monkeypatch, length, hot):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 60_000)
    monkeypatch.setattr(suffix_dedup, "HOT_ANCHOR_FRAGMENTS", hot)
    monkeypatch.setattr(suffix_dedup, "_FRAGMENTS_PER_INDEX", 1000)
    docs = generate_overlapping_documents()
    df = add_conflicting_columns(
        create_documents_df(spark, docs), "block shard kept spans"
    )
    assert result(remove_repeated_substrings(df, length)) == sort_rows(
        *deduplicate_substrings_reference(docs, length)
    )


@pytest.mark.parametrize(
    "docs", [[], [(1, None)], [(None, "x" * 60)], [(1, "only " * 30)]]
)
def test_handles_corpus_without_duplicates(spark, docs):
    assert result(
        remove_repeated_substrings(create_documents_df(spark, docs))
    ) == sort_rows(*deduplicate_substrings_reference(docs, 50))


def test_texts_are_shuffled_once(spark, sample_dir):
    deduplicated_df = remove_repeated_substrings(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    assert rows(deduplicated_df)
    assert (
        get_executed_plan(deduplicated_df)
        .partition("Initial Plan")[0]
        .count("FileScan")
        == 1
    )
