"""Test line deduplication against a pure Python reference implementation."""

from collections import defaultdict

import pytest

from landfall.llm.lines import drop_repeated_lines
from tests.helpers import sort_rows, get_executed_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    add_conflicting_columns,
)


def deduplicate_lines_reference(docs):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 40:
                doc_ids_by_line[normalize(line)].add(doc_id)
    max_id_by_line = {
        line: max(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= 5
    }
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if doc_id in (None, max_id_by_line.get(normalize(line), doc_id))
        ]
        yield doc_id, text and "\n".join(retained), len(lines), len(lines) - len(
            retained
        )


@pytest.mark.parametrize("plan", [None, "no_broadcasts"])
def test_keeps_frequent_long_lines_only_in_document_with_max_id(spark, request, plan):
    if plan:
        request.getfixturevalue(plan)
    generator = TextGenerator(4)
    rng, rare_line = generator.rng, "r" * 45
    common_lines = [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "é" + "x" * 40,
        *(generator.text(12) for _ in range(25)),
    ]

    def generate_line():
        line = rng.choice([*common_lines, generator.text(12), ""])
        return rng.choice([line, f"\v {line}\r", line.upper(), f"\xa0{line}"])

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 12))) for _ in range(60)
    ]
    docs = list(
        enumerate(
            [*EDGE_CASE_TEXTS, "\n".join([common_lines[5], "x"] * 20_000), *texts], -9
        )
    )
    docs += [
        docs[20],
        (3, texts[0]),
        (None, texts[1]),
        *[(i, rare_line) for i in range(90, 94)] * 2,
    ]

    df = add_conflicting_columns(
        create_documents_df(spark, docs), "version lines dropped others N_lines"
    )
    cleaned_df = drop_repeated_lines(df)
    assert cleaned_df.columns == [*map(str.lower, df.columns), "n_dropped"]
    expected = ((*row, "decoy") for row in deduplicate_lines_reference(docs))
    assert rows(
        cleaned_df.select("doc_id", "text", "n_lines", "n_dropped", "lines")
    ) == sort_rows(*expected)


def test_downstream_filter_does_not_recompute_split_per_line(spark):
    footer = "f" * 40
    docs = [(doc_id, f"own{doc_id}\n{footer}") for doc_id in range(5)] + [(-1, footer)]
    filtered_df = drop_repeated_lines(create_documents_df(spark, docs)).filter(
        "text != ''"
    )
    assert "lambdafunction(split(" not in get_executed_plan(filtered_df)
    assert rows(filtered_df.select("doc_id", "text")) == sort_rows(
        *((i, f"own{i}") for i in range(4)), docs[4]
    )


def test_empty_corpus_returns_no_rows(spark):
    assert not rows(drop_repeated_lines(create_documents_df(spark, [])))
