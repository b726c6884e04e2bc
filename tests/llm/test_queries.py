"""Tests for the built-in corpus queries on sample tables."""

import duckdb
import pytest

from landfall.llm import queries
from tests.helpers import sort_rows, rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_substrings, queries.REPEATED_SUBSTRINGS_SQL),
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
        (queries.repeated_lines, queries.REPEATED_LINES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(statement)
        result_df = query(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert rows(result_df) == sort_rows(*expected.fetchall())


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    held_out_df = queries.predicted_languages(spark, sample_dir).filter("held_out")
    correct = [
        row.lang_pred == row.lang
        for row in held_out_df.join(labels_df, "doc_id").collect()
    ]
    assert len(correct) > 30 and sum(correct) >= 0.97 * len(correct)


def test_fuzzy_passages_removes_all_words_from_long_duplicates(spark, sample_dir):
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")["doc_id", "text"].collect()
    )
    results = queries.fuzzy_passages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in results) == sorted(texts)
    first_ids = {text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)}
    duplicates = [
        row
        for row in results
        if first_ids[texts[row.doc_id]] < row.doc_id and row.n_words >= 50
    ]
    assert duplicates and all(row.n_removed == row.n_words for row in duplicates)
