"""Tests for the sharded Kneser-Ney model against a reference and for the quality classifier."""

import math
from collections import Counter, defaultdict

import pytest

from landfall.llm import kneser_ney
from landfall.llm.kneser_ney import (
    estimate_discounts,
    compute_perplexities,
    train_trigram_model,
)
from landfall.llm.quality import classify_quality, drop_low_quality
from landfall.session import create_small_df
from tests.helpers import sort_rows, rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


class ReferenceKneserNeyModel:
    def __init__(self, texts):
        word_counts = Counter(
            word for text in texts for word in (text or "").encode().split()
        )
        self.vocabulary = {word for word, count in word_counts.items() if count > 1} | {
            "unk",
            "mark",
        }
        counts, self.levels = (
            Counter(g for text in texts for g in self.trigrams(text)),
            {},
        )
        for order in (3, 2, 1):
            counts_by_context, count_of_counts = defaultdict(dict), Counter(
                counts.values()
            )
            for ngram, count in counts.items():
                counts_by_context[ngram[:-1]][ngram[-1]] = count
            discounts = estimate_discounts(count_of_counts[n] for n in (1, 2, 3, 4))
            self.levels[order] = counts_by_context, discounts
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text):
        words = [
            w if w in self.vocabulary else "unk" for w in (text or "").encode().split()
        ]
        tokens = ["mark", "mark", *words, "mark"] if words else []
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, ngram):
        if not ngram:
            return 1 / len(self.vocabulary)
        counts_by_context, discounts = self.levels[len(ngram)]
        counts = counts_by_context.get(ngram[:-1])
        backoff_prob = self.probability(ngram[1:])
        if not counts:
            return backoff_prob
        count = counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in counts.values())
        return (count - discounts[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            counts.values()
        )

    def perplexity(self, text):
        spellings = {"unk": kneser_ney.NUM_UNKNOWN_SPELLINGS}
        ngrams = self.trigrams(text)
        bits = [
            math.log2(spellings.get(ngram[-1], 1) / self.probability(ngram))
            for ngram in ngrams
        ]
        return 2 ** (sum(bits) / len(bits))


def test_estimates_discounts_from_count_of_counts():
    assert estimate_discounts([100, 50, 25, 10]) == pytest.approx([0, 0.5, 1.25, 2.2])
    assert estimate_discounts([7, 0, 0, 0]).tolist() == [0, 0.5, 1, 1.5]


@pytest.mark.parametrize("tokens_per_shard", [10**6, 150])
def test_perplexities_match_reference_model(spark, monkeypatch, tokens_per_shard):
    monkeypatch.setattr(kneser_ney, "TRAINING_TOKENS_PER_SHARD", tokens_per_shard)
    monkeypatch.setattr(kneser_ney, "SCORED_TOKENS_PER_TASK", tokens_per_shard)
    monkeypatch.setattr(kneser_ney, "_CHUNK_BYTES", 4000)
    generator = TextGenerator(6, size=300)
    train_texts = [
        *(generator.text(60) for _ in range(50)),
        "hot pair " * 700,
        *EDGE_CASE_TEXTS,
    ]
    eval_texts = dict(
        enumerate([*train_texts[47:], *(generator.text(30) for _ in range(20))], -5)
    )
    reference = ReferenceKneserNeyModel(train_texts)
    for context in (("mark", "mark"), (b"hot", b"pair"), ("unk", b"hot")):
        total = sum(
            reference.probability((*context, word)) for word in reference.vocabulary
        )
        assert total == pytest.approx(1)

    model = train_trigram_model(create_documents_df(spark, enumerate(train_texts)))
    docs = create_documents_df(
        spark, [*eval_texts.items(), (None, "no id"), (-5, eval_texts[-5])]
    )
    expected = {
        i: reference.perplexity(t)
        for i, t in eval_texts.items()
        if reference.trigrams(t)
    }
    actual = dict(
        compute_perplexities(docs, model).select("doc_id", "perplexity").collect()
    )
    assert actual == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize("broadcast", [True, False])
def test_vocabulary_includes_every_word_seen_twice(
    spark, request, monkeypatch, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    monkeypatch.setattr(kneser_ney, "TRAINING_TOKENS_PER_SHARD", 50_000)
    words = [f"w{i}" for i in range(66_000)]
    generator = TextGenerator(5, size=300)
    frequent_texts = [
        " ".join(words[start : start + 1000]) for start in range(0, len(words), 1000)
    ]
    train_texts = [
        *frequent_texts * 3,
        *["a rare tongue"] * 2,
        *(generator.text(60) for _ in range(30)),
        *EDGE_CASE_TEXTS,
    ]
    texts = [
        "a rare tongue",
        "tongue rare a",
        "never seen before",
        generator.text(9),
        *EDGE_CASE_TEXTS,
    ]
    eval_texts = dict(
        enumerate([*texts, *(text[:40] for text in frequent_texts[::30])])
    )
    reference = ReferenceKneserNeyModel(train_texts)

    model = train_trigram_model(
        create_documents_df(spark, enumerate(train_texts)).select("text")
    )
    result_df = compute_perplexities(
        create_documents_df(spark, eval_texts.items()), model
    )
    expected = {
        i: reference.perplexity(t)
        for i, t in eval_texts.items()
        if reference.trigrams(t)
    }
    assert dict(result_df.select("doc_id", "perplexity").collect()) == pytest.approx(
        expected, rel=1e-4
    )


def test_handles_empty_vocabulary_without_broadcast(spark, no_broadcasts):
    model = train_trigram_model(create_documents_df(spark, [(1, None)]))
    result_df = compute_perplexities(
        create_documents_df(spark, [(1, "a"), (2, None)]), model
    )
    assert rows(result_df) == [(1, 2, 2 * math.sqrt(kneser_ney.NUM_UNKNOWN_SPELLINGS))]


def test_multi_pass_scoring_limits_disk_usage_and_matches_single_pass(
    spark, monkeypatch, shuffle_disk
):
    generator = TextGenerator(9)
    n_docs = 2000
    n_words = 300
    texts = [(doc_id, generator.text(n_words), "xx") for doc_id in range(n_docs)]
    docs = create_small_df(
        spark, [*texts, texts[-1], (None, "no id", "xx")], LABELLED_SCHEMA
    )
    trusted_df = create_small_df(spark, list(zip(range(400))), "doc_id bigint")
    monkeypatch.setattr(kneser_ney, "TOKENS_PER_PASS", 1000, raising=False)
    multi_pass_result = rows(classify_quality(docs, trusted_df))
    assert max(shuffle_disk) < 2 * n_docs * n_words
    monkeypatch.setattr(kneser_ney, "TOKENS_PER_PASS", 10**9)
    assert rows(classify_quality(docs, trusted_df)) == multi_pass_result


def test_handles_empty_scoring_pass_without_broadcast(
    spark, monkeypatch, no_broadcasts
):
    docs = create_small_df(spark, [(1, "a b a b"), (1, "b a")], DOCUMENT_SCHEMA)
    model = train_trigram_model(docs)
    single_pass_result = rows(compute_perplexities(docs, model))
    monkeypatch.setattr(kneser_ney, "TOKENS_PER_PASS", 1)
    assert rows(compute_perplexities(docs, model)) == single_pass_result != []


def test_rejects_low_quality_documents_using_per_language_thresholds(spark):
    generators = {
        "plain": TextGenerator(7, size=30),
        "rich": TextGenerator(8, "ba do fi gu he ju", size=3000),
    }
    clean = [
        (generator.text(120), lang)
        for _ in range(250)
        for lang, generator in generators.items()
    ]
    clean += [
        (generators["plain"].text(30_000), "plain"),
        (generators["plain"].text(99), None),
    ]
    # Deliberately corrupted text.
    low_quality = [(text.replace(" ", "### "), lang) for text, lang in clean[-12:]]
    low_quality += [
        (generators["rich"].text(120), "plain"),
        (None, "rich"),
        (" ", None),
    ]
    docs = [(doc_id, *row) for doc_id, row in enumerate(clean + low_quality)]
    df = create_small_df(
        spark, [*docs, docs[0], (None, "x###", "rich")], LABELLED_SCHEMA
    )
    trusted_df = create_small_df(
        spark, [*zip(range(400)), (0,), (None,)], "doc_id bigint"
    )

    results = classify_quality(
        add_conflicting_columns(df, "kept held_out language n"), trusted_df
    ).collect()
    assert len(results) == len(docs) + 2
    assert {row.doc_id for row in results if not row.kept} == set(
        range(len(clean), len(docs))
    )
    thresholds = {row.lang: row.threshold for row in results}
    assert 5 * thresholds["plain"] < thresholds[None] <= thresholds["rich"]


@pytest.mark.parametrize("docs", [[], [(1, "a b", None), (2, None, "x")]])
def test_drops_only_empty_documents_without_trusted_text(spark, docs):
    df = add_conflicting_columns(create_small_df(spark, docs, LABELLED_SCHEMA), "kept")
    filtered_df = drop_low_quality(df, create_small_df(spark, [], "doc_id bigint"))
    assert rows(filtered_df) == sort_rows(
        *((*doc, "decoy", "decoy") for doc in docs[:1])
    )
