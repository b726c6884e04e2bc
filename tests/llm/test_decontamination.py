"""Test the suffix automaton and decontamination against a brute-force sliding-window search."""

import random
import re

import pytest

from landfall.llm.automaton import SuffixAutomaton
from landfall.llm.decontamination import decontaminate
from landfall.session import create_small_df
from tests.helpers import sort_rows, get_executed_plan, rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    add_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def find_matching_windows(words, items, window):
    for index, item in enumerate(items):
        size = min(window, len(item))
        ngrams = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} - {()}
        starts = range(len(words) - size + 1)
        yield from (
            (i, i + size, index) for i in starts if tuple(words[i : i + size]) in ngrams
        )


@pytest.mark.parametrize("seed", range(20))
def test_automaton_finds_longest_matches_and_all_matching_windows(seed):
    rng = random.Random(seed)
    items = ["".join(rng.choices("abc", k=rng.randint(0, 12))) for _ in range(8)]
    text = "".join(rng.choices("aabbccd", k=300))
    automaton = SuffixAutomaton(items, 4)
    expected_lengths = [
        max(
            end - start
            for start in range(end + 1)
            if any(text[start:end] in i for i in items)
        )
        for end in range(1, 61)
    ]
    assert [length for _, length in automaton.matches(text[:60])] == expected_lengths
    matches = automaton.occurrences(text)
    by_item = [
        (start, end, n)
        for start, end, state in matches
        for n in automaton.items_of[state]
    ]
    assert sorted(by_item) == sorted(find_matching_windows(text, items, 4))


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


@pytest.mark.parametrize("portion_bytes", [10**6, 900])
def test_removes_all_contaminated_spans(spark, portion_bytes):
    generator = TextGenerator(5)
    rng = generator.rng
    long_items = [generator.words(30) for _ in range(8)]
    items = [
        *enumerate(map(" ".join, long_items), 5),
        (20, "Short, item!"),
        (21, "ALONE"),
    ]
    items += [(None, "no id"), (22, None), (23, "..."), (24, items[0][1]), items[1]]

    def generate_fragment():
        start = rng.randrange(20)
        excerpt = "-".join(rng.choice(long_items)[start : start + rng.randint(8, 14)])
        return rng.choice(
            [excerpt, generator.text(15), "short ITEM", "short", "alone", "no id"]
        )

    texts = [
        " ".join(generate_fragment() for _ in range(rng.randint(1, 4)))
        for _ in range(80)
    ]
    docs = [
        *enumerate(
            [*texts, *EDGE_CASE_TEXTS, f"{generator.text(30_000)} {items[2][1]}"]
        )
    ]
    docs += [docs[0], (None, items[0][1])]
    expected = []
    for doc_id, text in docs:
        words = tokenize(text)
        matches = list(
            find_matching_windows(words, [tokenize(item) for _, item in items], 10)
        )
        hit_positions = {pos for start, end, _ in matches for pos in range(start, end)}
        ids = sorted({str(items[index][0]) for *_, index in matches} - {"None"})
        remaining = text and [
            word for pos, word in enumerate(words) if pos not in hit_positions
        ]
        discarded = 2 * len(hit_positions) > len(words)
        expected.append(
            (doc_id, len(words), len(hit_positions), ids, discarded, remaining or None)
        )

    df = add_conflicting_columns(create_documents_df(spark, docs), "others spans n_hit")
    cleaned_df = decontaminate(
        df, create_small_df(spark, items, ITEM_SCHEMA), portion_bytes=portion_bytes
    )
    assert cleaned_df.columns[: len(df.columns)] == df.columns
    actual = rows(
        cleaned_df.select("doc_id", "n_words", "n_hit", "item_ids", "discarded", "text")
    )
    assert sort_rows(
        *((*row, tokenize(text) or None) for *row, text in actual)
    ) == sort_rows(*expected)


def test_empty_inputs_leave_documents_unchanged_without_shuffle(spark):
    docs = list(enumerate(EDGE_CASE_TEXTS))
    cleaned_df = decontaminate(
        create_small_df(spark, docs, DOCUMENT_SCHEMA),
        create_small_df(spark, [], ITEM_SCHEMA),
    )
    assert rows(cleaned_df.select("doc_id", "text")) == sort_rows(*docs)
    assert "Exchange" not in get_executed_plan(cleaned_df)
    assert not rows(
        decontaminate(
            create_documents_df(spark, []),
            create_small_df(spark, [(1, "a")], ITEM_SCHEMA),
        )
    )
