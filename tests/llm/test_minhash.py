"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

from itertools import combinations

import pytest

from landfall.execution import written
from landfall.llm import minhash
from landfall.llm.minhash import (
    drop_near_duplicates,
    required_half_keys,
    find_near_duplicates,
)
from landfall.session import create_small_df
from tests.helpers import sort_rows, get_executed_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    add_conflicting_columns,
)


def compute_reference_clusters(docs, size):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))
        } - {()}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in docs]
    clusters = {doc_id: {doc_id} for doc_id, _ in docs}
    for (a, left), (b, right) in combinations(
        [s for s in shingle_sets if s[0] is not None and s[1]], 2
    ):
        if 100 * len(left & right) >= 80 * len(left | right):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return sort_rows(
        *(
            (i, len(shingles), min(clusters[i]), min(clusters[i]) == i)
            for i, shingles in shingle_sets
        )
    )


def generate_near_duplicates():
    """Generate documents with varying degrees of overlap.

    Includes copies above and below the similarity threshold, a chain of cumulative edits,
    and a passage shared by many documents.
    """
    generator = TextGenerator(1)
    original = generator.words(120)
    passage = generator.words(60)
    edit_chain = [generator.words(100)]
    for _ in range(25):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    unique_words = [f"w{index}" for index in range(200)]
    long_doc = generator.words(30_000)
    texts = [
        *(generator.edited(original, generator.rng.randint(0, 5)) for _ in range(120)),
        *(passage + generator.words(generator.rng.randint(2, 30)) for _ in range(60)),
        *edit_chain,
        *(
            unique_words[:43],
            unique_words[:53],
            unique_words[100:142],
            unique_words[100:153],
        ),
        *(long_doc, generator.edited(long_doc, 100)),
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS * 2,
        "Two  WORDS",
        "two\nwords",
        "É a",
        "é a",
    ]
    docs = list(zip(generator.rng.sample(range(-999, 999), len(texts)), texts))
    return [*docs, docs[0], (None, texts[0]), (5000, texts[0]), (5000, texts[190])]


@pytest.mark.parametrize(
    ("tile_shingles", "crowd"), [(10**6, 32), (5000, 32), (5000, 1)]
)
def test_clusters_match_all_pairs_reference(spark, monkeypatch, tile_shingles, crowd):
    monkeypatch.setattr(minhash, "TILE_SHINGLES", tile_shingles)
    monkeypatch.setattr(minhash, "CROWDED_TILES", crowd)
    docs = generate_near_duplicates()
    df = add_conflicting_columns(
        create_documents_df(spark, docs), "node digest kept n root"
    )
    assert rows(
        find_near_duplicates(df, shingle_words=4)
    ) == compute_reference_clusters(docs, 4)


def test_templated_documents_are_not_compared_pairwise(spark, monkeypatch):
    monkeypatch.setattr(minhash, "TILE_SHINGLES", 5000)
    monkeypatch.setattr(minhash, "CROWDED_TILES", 1)
    assignment_dfs = []
    original_assign = minhash._seats_by_bucket

    def record_assignments(*dfs):
        assignment_dfs.append(original_assign(*dfs))
        return assignment_dfs[-1]

    monkeypatch.setattr(minhash, "_seats_by_bucket", record_assignments)
    generator = TextGenerator(4)
    template = generator.text(100)
    texts = [f"{template} {generator.text(40)}" for _ in range(400)]
    docs = list(enumerate([*texts, *(f"{text} again" for text in texts[:20])]))
    assert rows(
        find_near_duplicates(create_documents_df(spark, docs))
    ) == compute_reference_clusters(docs, 5)
    assert assignment_dfs[0].count() < 3 * len(docs)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = [
        (2, "a b c"),
        (2, "a b c"),
        (3, "A B C"),
        (4, None),
        (5, None),
        (None, "a b c"),
    ]
    df = add_conflicting_columns(create_documents_df(spark, docs), "kept repeat others")
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert rows(deduped_df.select("doc_id", "kept")) == sort_rows(
        *((i, "decoy") for i in (2, 4, 5, None))
    )


def test_deduplicates_repeated_rows_without_window_function(spark):
    docs = [(None, "a b", f"s{index}") for index in range(300)] + [(1, None, "s0")] * 2
    docs += [(None, "c", "s0"), (2, "d", "s1"), (2, "d", "s0"), (2, "e", "s0")]
    docs += [(3, "D", "s0")] * 2
    deduped_df = drop_near_duplicates(
        create_small_df(spark, docs, "doc_id int, text string, source string")
    )
    assert "Window" not in get_executed_plan(deduped_df)
    expected = [(None, "a b"), (None, "c"), (1, None), (2, "d"), (2, "e")]
    assert rows(deduped_df) == sort_rows(*((*row, "s0") for row in expected))


def test_dropping_few_duplicates_does_not_shuffle_texts(spark):
    deduped_df = drop_near_duplicates(
        written(create_documents_df(spark, [(1, "a b"), (2, "A B"), (3, "c")]))
    )
    assert "hashpartitioning" not in get_executed_plan(deduped_df)
    assert rows(deduped_df) == [(1, "a b"), (3, "c")]


def test_empty_corpus_has_no_clusters(spark):
    assert not rows(find_near_duplicates(create_documents_df(spark, [])))


def test_lower_threshold_requires_more_half_keys():
    assert required_half_keys(1.0, 1e-6) == 2
    assert required_half_keys(0.8, 1e-6) == 24 < required_half_keys(0.7, 1e-6)
