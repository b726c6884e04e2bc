"""Tests for match chaining against a quadratic reference and for fuzzy passage removal."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import arrays, blocks, chaining, contexts, passages
from landfall.llm.chaining import (
    Match,
    alignments,
    chain_scores,
    find_chains,
    edit_distance,
)
from landfall.llm.passages import remove_fuzzy_passages
from tests.helpers import sort_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    add_conflicting_columns,
)


@pytest.mark.parametrize("seed", range(5))
def test_fenwick_tree_finds_best_predecessor(seed):
    rng = random.Random(seed)
    matches = sorted(
        Match(*rng.choices(range(90), k=2), rng.randint(1, 9)) for _ in range(80)
    )
    expected = []
    for x, y, length in matches:
        gaps = [
            (x - a - n, y - b - n, score) for (a, b, n), score in zip(matches, expected)
        ]
        gains = [score - 0.25 * (dx + dy) for dx, dy, score in gaps if min(dx, dy) >= 0]
        expected.append(length + max([0, *gains]))
    assert chain_scores(matches, 0.25)[0] == expected


def test_swapped_or_distant_matches_are_separate_chains():
    near = Match(22, 121, 20)
    swapped = Match(45, 0, 15)
    distant = Match(80, 180, 10)
    chains = find_chains(
        [Match(0, 100, 20), near, swapped, distant], gap_cost=0.1, max_gap=30
    )
    assert sorted(chains) == [[Match(0, 100, 20), near], [swapped], [distant]]


@pytest.mark.parametrize(
    ("left", "right", "edits"),
    [
        ("kitten", "sitting", 3),
        ("", "ab", 2),
        ("aaa", "aa", 1),
        ("abab", "baba", 2),
        ("a", "a", 0),
    ],
)
def test_edit_distance(left, right, edits):
    assert edit_distance(left, right) == edit_distance(right, left) == edits


def test_removes_only_injected_passages(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 60_000)
    generator = TextGenerator(2)
    source, texts, injected_spans = generator.words(30_000), {}, {}
    for doc_id in range(1, 61):
        start = generator.rng.choice([500, generator.rng.randrange(29_000)])
        passage = generator.edited(source[start : start + 120], doc_id % 7)
        texts[doc_id] = [
            *generator.words(40),
            f"open{doc_id}",
            *passage,
            *generator.words(40),
        ]
        injected_spans[doc_id] = 41, 41 + len(passage)
    texts |= {0: source} | {doc_id: generator.words(300) for doc_id in range(61, 90)}
    texts[90] = [*generator.words(30), *source[100:140], *generator.words(30)]
    texts[91] = [
        word for start in range(900, 700, -10) for word in source[start : start + 10]
    ]

    docs = create_documents_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    )
    results = remove_fuzzy_passages(
        add_conflicting_columns(docs, "block row passages source_id")
    ).collect()
    assert sorted(row.doc_id for row in results) == sorted(texts)
    for row in results:
        words = texts[row.doc_id]
        removed = {
            i for passage in row.passages for i in range(passage.start, passage.end)
        }
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert row.text.split() == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert len(removed ^ set(range(*injected_spans.get(row.doc_id, [0])))) <= 8
        for passage in row.passages:
            source_words = texts[passage.source_id][
                passage.source_start : passage.source_end
            ]
            min_edits = edit_distance(words[passage.start : passage.end], source_words)
            assert (
                passage.source_id < row.doc_id
                and min_edits <= passage.edits <= min_edits + 2
            )


def make_numbered_words(prefix, count):
    return [f"{prefix}{i}" for i in range(count)]


def get_remaining_words_in_last_doc(spark, *texts):
    docs = create_documents_df(spark, enumerate(map(" ".join, texts)))
    return max(remove_fuzzy_passages(docs).collect()).text.split()


def test_nearby_shared_footer_does_not_prevent_passage_removal(spark):
    passage = make_numbered_words("p", 55)
    unique = make_numbered_words("own", 22)
    footer = make_numbered_words("f", 20)
    source = [*passage, *make_numbered_words("other", 22), *footer]
    assert get_remaining_words_in_last_doc(
        spark, source, [*passage, *unique, *footer]
    ) == [*unique, *footer]


def test_removes_passage_whose_fragments_occur_in_earlier_documents(spark):
    passage = make_numbered_words("p", 60)
    before = make_numbered_words("a", 9)
    after = make_numbered_words("b", 9)
    fragments = [passage[start : start + 12] for start in range(0, 60, 6)]
    source = [*make_numbered_words("c", 30), *passage, *make_numbered_words("d", 30)]
    remaining = get_remaining_words_in_last_doc(
        spark, *fragments, source, [*before, *passage, *after]
    )
    assert remaining == [*before, *after]


def test_removal_with_shared_fragments_matches_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(contexts, "TILE_CONTEXTS", 2)
    fragments, texts = [], []
    cases = [
        (50, []),
        (53, []),
        (60, [30]),
        (59, range(5, 59, 6)),
        (400, range(20, 390, 40)),
    ]
    for case_id, (size, changed) in enumerate([*cases, (49, []), (60, range(20, 40))]):
        passage = make_numbered_words(f"p{case_id}w", size)
        fragments += [passage[start : start + 12] for start in range(0, size, 6)]
        texts += [
            passage,
            ["x" if i in changed else word for i, word in enumerate(passage)],
        ]
    is_duplicate = [
        len(text) >= 50
        and any(5 * edit_distance(text, other) <= len(text) for other in texts[:i])
        for i, text in enumerate(texts)
    ]
    assert sum(is_duplicate) == len(cases)

    padded = [[f"open{i}", *text, f"close{i}"] for i, text in enumerate(texts)]
    result_df = remove_fuzzy_passages(
        create_documents_df(spark, enumerate(map(" ".join, fragments + padded)))
    )
    expected = [
        [text[0], text[-1]] if is_dup else text
        for text, is_dup in zip(padded, is_duplicate)
    ]
    assert [
        row.text.split() for row in sorted(result_df.collect())
    ] == fragments + expected


def test_removes_passages_near_identity_threshold(spark):
    sources = [make_numbered_words(f"s{n}w", 59) for n in range(40)]
    copies = [
        ["x" if i % 6 == 5 else word for i, word in enumerate(text)] for text in sources
    ]
    result_df = remove_fuzzy_passages(
        create_documents_df(spark, enumerate(map(" ".join, sources + copies)))
    )
    assert [row.n_removed for row in sorted(result_df.collect())] == [0] * 40 + [
        59
    ] * 40


def test_removes_repeated_word_run_after_many_shorter_runs(spark):
    short_runs = [
        word
        for separator in make_numbered_words("m", 40)
        for word in ["la"] * 20 + [separator]
    ]
    remaining = get_remaining_words_in_last_doc(
        spark, short_runs, ["la"] * 200, ["a", *["la"] * 130, "b"]
    )
    assert remaining == ["a", "b"]


def test_common_line_is_compared_only_for_candidate_passages(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 60_000)
    original_passages = contexts.ContextSearch.passages
    query_doc_ids = set()

    def spy_passages(self, seeded_docs, schema):
        seeds = seeded_docs.select("doc_id", F.inline("seeds")).filter("asks")
        query_doc_ids.update(row.doc_id for row in seeds.collect())
        return original_passages(self, seeded_docs, schema)

    monkeypatch.setattr(contexts.ContextSearch, "passages", spy_passages)
    line = make_numbered_words("line", 12)
    texts = [
        [*make_numbered_words(f"a{n}w", 45), *line, *make_numbered_words(f"b{n}w", 45)]
        for n in range(200)
    ]
    # Outside the common line, these near-duplicates share no 5-gram with their source.
    texts.append([*line, *("x" if i % 5 == 0 else f"b70w{i}" for i in range(40))])
    texts.append(
        [*(f"a90w{i}" for i in range(45) if i % 5 != 4), *line, "b90w0", "b90w1"]
    )
    result_df = remove_fuzzy_passages(
        create_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    assert [row.n_removed for row in sorted(result_df.collect())] == [0] * 200 + [
        52,
        50,
    ]
    assert query_doc_ids == {200, 201}


def test_seeding_only_repeated_word_run_boundaries_gives_same_result(
    spark, monkeypatch
):
    rng = random.Random(4)
    words = make_numbered_words("w", 6)
    original_written = contexts.written
    source_counts = []
    runs = [
        [f"{rng.choice(words)} " * rng.randint(3, 40) for _ in range(5)]
        for _ in range(30)
    ]
    docs = create_documents_df(spark, enumerate(map("".join, runs)))

    def spy_written(tiles):
        source_counts.append(
            (tiles := original_written(tiles)).agg(F.sum("n_source")).first()[0]
        )
        return tiles

    monkeypatch.setattr(contexts, "written", spy_written)
    monkeypatch.setattr(contexts, "FREQUENT_PAIRS", 10**9, raising=False)
    all_seeds_result = rows(remove_fuzzy_passages(docs).select("doc_id", "text"))
    monkeypatch.setattr(contexts, "FREQUENT_PAIRS", 0)
    assert (
        rows(remove_fuzzy_passages(docs).select("doc_id", "text"))
        == all_seeds_result
        != rows(docs)
    )
    assert 5 * source_counts[1] < source_counts[0]


def test_shuffle_files_are_deleted_after_each_step_is_materialized(spark, monkeypatch):
    original_written = passages.written
    leaked_file_counts = []
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(str(local_dir)).glob("*/shuffle_*")
        }

    def spy_written(df):
        files_before = list_shuffle_files()
        materialized_df = original_written(df)
        leaked_file_counts.append(len(list_shuffle_files() - files_before))
        return materialized_df

    monkeypatch.setattr(passages, "written", spy_written)
    remove_fuzzy_passages(
        create_documents_df(spark, enumerate([TextGenerator(5).text(80)] * 2))
    )
    assert leaked_file_counts and not any(leaked_file_counts)


def test_shuffle_disk_usage_is_bounded_for_overlapping_contexts(
    spark, monkeypatch, shuffle_disk
):
    monkeypatch.setattr(passages, "LEAST_PASS_BYTES", 4_000_000, raising=False)
    monkeypatch.setattr(contexts, "_CONTEXTS_PER_GROUP", 1000)
    rng = random.Random(6)
    phrases = [make_numbered_words(f"p{n}w", 5) for n in range(300)]
    texts = [
        [
            w
            for i in range(30)
            for w in (*make_numbered_words(f"d{n}s{i}w", 40), *rng.choice(phrases))
        ]
        for n in range(300)
    ]
    passage = [word for phrase in phrases[:11] for word in phrase]
    texts += [passage, [*passage[:27], "x", *passage[28:]]]
    result_df = remove_fuzzy_passages(
        create_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    assert [row.n_removed for row in sorted(result_df.collect())] == [0] * 301 + [55]
    assert max(shuffle_disk) < 4_000_000


def test_common_line_context_words_are_counted_in_multiple_passes(
    spark, monkeypatch, shuffle_disk
):
    monkeypatch.setattr(passages, "LEAST_PASS_BYTES", 0, raising=False)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 200_000)
    line = make_numbered_words("line", 12)
    texts = [
        [*make_numbered_words(f"a{n}w", 45), *line, *make_numbered_words(f"b{n}w", 45)]
        for n in range(1000)
    ]
    texts.append([*line, *("x" if i % 5 == 0 else f"b70w{i}" for i in range(40))])
    texts = list(map(" ".join, texts))
    result_df = remove_fuzzy_passages(create_documents_df(spark, enumerate(texts)))
    assert [row.n_removed for row in sorted(result_df.collect())] == [0] * 1000 + [52]
    assert max(shuffle_disk) < 2 * sum(map(len, texts))


@pytest.mark.parametrize("seed_words", [1, 2, 5])
def test_unshared_words_is_lower_bound_on_least_edits(seed_words):
    rng = np.random.default_rng(seed_words)
    words, sources = rng.integers(
        0, rng.integers(2, 40, (500, 1)), (2, 500, 30), np.uint32
    )
    lower_bound = chaining.unshared_words(words, sources, seed_words)
    assert (
        lower_bound.any()
        and (lower_bound <= chaining.least_edits(words, sources, seed_words)).all()
    )


def test_argsort_is_stable_for_hashes_differing_only_in_low_bits():
    hashes = np.random.default_rng(0).integers(0, 5000, 3000, np.uint64)
    assert (
        arrays.argsort_hashes(hashes).tolist()
        == np.argsort(hashes, kind="stable").tolist()
    )


@pytest.fixture
def edit_distances(monkeypatch):
    """Record the arguments of every edit_distance call made during alignment."""
    calls = []

    def spy_edit_distance(left, right):
        calls.append((left, right))
        return edit_distance(left, right)

    monkeypatch.setattr(chaining, "edit_distance", spy_edit_distance)
    return calls


def test_split_chain_aligns_each_gap_only_once(edit_distances):
    source = list(range(80 * 64))
    words = [word if word % 80 < 50 else -1 for word in source]
    chain = [Match(start, start, 48) for start in source[::80]]
    actual = alignments(chain, words, source, min_words=50, min_identity=0.8)
    assert list(actual) == [(x, x + 50, y, y + 50, 0) for x, y, _ in chain]
    assert len(edit_distances) == len(chain) - 1


def test_chains_in_periodic_contexts_reuse_extensions(edit_distances):
    search = contexts.ContextSearch(50, 0.8, 5, gap_cost=0.1, max_gap=30, pass_bytes=1)
    pos = np.arange(165, dtype=np.uint32)
    actual = list(
        search.alignments(
            np.where(pos % 8, 7, 1000 + pos), np.where(pos % 11, 7, 2000 + pos)
        )
    )
    assert (len(actual), actual[0]) == (715, (1, 159, 4, 165, 32))
    assert 0 < len(edit_distances) < len(pos) ** 2


def test_edit_distance_matches_dynamic_programming_reference():
    rng = random.Random(7)
    for _ in range(200):
        left, right = (
            rng.choices(range(rng.randint(1, 6)), k=rng.randrange(80)) for _ in "lr"
        )
        row = list(range(len(right) + 1))
        for index, word in enumerate(left, 1):
            prev_row, row = row, [index]
            for other, diagonal, upper in zip(right, prev_row, prev_row[1:]):
                row.append(min(diagonal + (word != other), upper + 1, row[-1] + 1))
        assert edit_distance(left, right) == row[-1]


@pytest.mark.parametrize(("n_shards", "n_passes"), [(1, 1), (8, 4), (7, 7), (105, 4)])
def test_each_shard_is_assigned_to_exactly_one_pass(n_shards, n_passes):
    bounds = [
        (shard << 32) // n_shards + offset << 32
        for shard in range(n_shards)
        for offset in (0, 1)
    ]
    keys = np.array(
        [(bound - offset) % 2**64 for bound in bounds for offset in (0, 1)], np.uint64
    )
    pass_masks = np.array(
        [blocks.in_pass(keys, n_shards, n, n_passes) for n in range(n_passes)]
    )
    assert (pass_masks.sum(axis=0) == 1).all()
    assert (
        len(
            set(zip(blocks.short_keys(keys, n_shards) >> 32, pass_masks.argmax(axis=0)))
        )
        == n_shards
    )


def test_low_similarity_context_does_not_prevent_exact_match():
    source = list(range(150))
    words = [word if 48 <= word < 102 or word % 6 < 3 else -1 for word in source]
    actual = alignments(
        [Match(50, 50, 48)], words, source, min_words=50, min_identity=0.8
    )
    assert list(actual) == [(48, 105, 48, 105, 0)]


def test_handles_edge_case_rows_and_periodic_duplicates(spark):
    text = TextGenerator(3).text(50)
    periodic = "one two three four five six seven " * 60
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, text),
        (50, text),
        (50, text),
        (60, periodic),
    ]
    docs = create_documents_df(
        spark, [*unchanged, (51, text.replace(" ", ",\n").replace("k", "K"))]
    )
    result_df = remove_fuzzy_passages(
        docs.union(create_documents_df(spark, [(61, periodic)]))
    )
    assert rows(result_df.select("doc_id", "text")) == sort_rows(
        *unchanged, (51, ""), (61, " ")
    )


@pytest.mark.parametrize("docs", [[], [(1, None)], [(None, "a b c")], [(1, "a b c")]])
def test_corpus_without_seeds_is_unchanged(spark, docs):
    assert (
        rows(
            remove_fuzzy_passages(create_documents_df(spark, docs)).select(
                "doc_id", "text"
            )
        )
        == docs
    )
