"""Tests that each pipeline stage applies its changes and leaves clean documents unchanged."""

import pytest

import corpus_pipeline
from landfall.execution import written
from landfall.session import create_small_df
from tests.llm.corpus import TextGenerator, add_conflicting_columns

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_tables(spark, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        create_small_df(spark, tables.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )


def test_each_stage_removes_its_injected_defects(spark, tmp_path):
    generator = TextGenerator(14)
    clean = {doc_id: generator.text(150) for doc_id in range(300)}
    footer = generator.text(12)
    benchmark_text = generator.text(25)
    texts = clean | {doc_id: f"{clean[doc_id]}\n{footer}" for doc_id in range(280, 286)}
    texts |= {
        290: f"{clean[290]} {benchmark_text}",
        300: None,
        302: f"{clean[7]} ka",
        303: benchmark_text,
    }
    texts[301] = generator.text(150).replace(" ", "$$$ ")  # Deliberately corrupted.
    rows = [
        (i, t, "aa" if i else None, "ab"[i % 5 == 0], t and len(t))
        for i, t in texts.items()
    ]
    labels = [(doc_id, 1, None) for doc_id in range(250)] + [
        (301, 0, 0),
        (None, None, None),
    ]
    write_tables(
        spark,
        tmp_path,
        documents=[*rows, rows[9]],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    docs = add_conflicting_columns(
        spark.read.parquet(f"{tmp_path}/documents.parquet"), "n_lines spans others"
    )
    drops_by_stage = [{300, 301}, set(), {302}, {303}]
    edits_by_stage = [
        {},
        {i: clean[i] for i in range(280, 285)},
        {},
        {290: f"{clean[290]} "},
    ]
    for (_, stage), dropped, rewritten in zip(
        corpus_pipeline.STAGES, drops_by_stage, edits_by_stage
    ):
        input_dtypes = docs.dtypes
        docs = written(stage(spark, docs, str(tmp_path)))
        texts = {i: text for i, text in (texts | rewritten).items() if i not in dropped}
        output_rows = docs.collect()
        assert docs.dtypes == input_dtypes
        assert {row.doc_id: row.text for row in output_rows} == texts
        assert all(
            row.n_chars == len(row.text) and row.spans == "decoy" for row in output_rows
        )
    assert len(output_rows) == len(clean)

    mixture = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert sum(row.copies for row in mixture) == pytest.approx(150, abs=25)
    assert sum(row.copies for row in mixture if row.source == "b") == pytest.approx(
        50, abs=10
    )


def test_empty_tables_produce_empty_mixture(spark, tmp_path):
    write_tables(spark, tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
