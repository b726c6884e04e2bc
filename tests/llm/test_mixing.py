"""Test raking against a dense NumPy reference and check that samples match the target shares."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from landfall.llm import mixing, queries
from landfall.llm.mixing import mix_to_targets
from landfall.session import create_small_df
from tests.helpers import sort_rows, get_executed_plan, rows
from tests.llm.corpus import create_documents_df, add_conflicting_columns

SCHEMA = "doc_id bigint, source string, lang string, topic string, n_tokens bigint"
TARGETS = {
    "source": {"web": 0.4, "books": 0.4, None: 0.2},
    "lang": {"aa": 0.5, "bb": 0.5},
    "topic": {"x": 0.7, "y": 0.3},
}


def generate_skewed_documents():
    rng = random.Random(13)
    for doc_id in range(6000):
        source = rng.choices(list(TARGETS["source"]), [20, 3, 1])[0]
        lang = rng.choices(["aa", "bb"], [3 if source == "web" else 1, 1])[0]
        yield doc_id, source, lang, rng.choice("xy"), rng.randint(1, 200)


def compute_reference_weights(docs, n_sweeps):
    def get_cell_index(doc):
        return tuple(
            list(shares).index(value)
            for shares, value in zip(TARGETS.values(), doc[1:])
        )

    tokens = np.zeros([len(shares) for shares in TARGETS.values()])
    for doc in docs:
        tokens[get_cell_index(doc)] += doc[-1]
    fitted = tokens.copy()
    for axis, shares in list(enumerate(TARGETS.values())) * n_sweeps:
        marginal = fitted.sum(tuple({0, 1, 2} - {axis}), keepdims=True)
        fitted *= (
            np.reshape(list(shares.values()), marginal.shape) * tokens.sum() / marginal
        )
    return {
        doc[0]: fitted[get_cell_index(doc)] / tokens[get_cell_index(doc)]
        for doc in docs
    }


def test_sample_matches_all_target_shares(spark):
    docs = list(generate_skewed_documents())
    df = add_conflicting_columns(
        create_small_df(spark, docs, SCHEMA), "row cell tokens n draw Weight"
    )
    mixed_rows = mix_to_targets(df, TARGETS).collect()
    assert {r.doc_id: r.weight for r in mixed_rows} == pytest.approx(
        compute_reference_weights(docs, 50), rel=1e-3
    )
    token_budget = sum(doc[-1] for doc in docs) / 2
    for column, target_shares in TARGETS.items():
        sampled_shares = Counter()
        for row in mixed_rows:
            sampled_shares[row[column]] += row.copies * row.n_tokens / token_budget
        assert sampled_shares == pytest.approx(target_shares, abs=0.03)
    assert rows(mix_to_targets(df.repartition(5), TARGETS)) == sort_rows(
        *map(tuple, mixed_rows)
    )


def test_distributed_raking_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ONE_TASK_BYTES", 0)
    docs = list(generate_skewed_documents())
    mixed_df = mix_to_targets(
        create_small_df(spark, docs, SCHEMA), TARGETS, max_sweeps=2
    )
    assert dict(rows(mixed_df.select("doc_id", "weight"))) == pytest.approx(
        compute_reference_weights(docs, 2)
    )


def test_handles_edge_case_rows_and_logs_infeasible_targets(spark, caplog):
    docs = [(1, "a", "aa", "x", 10)] * 2 + [
        (None, "b", "bb", "x", 20),
        (2, "c", "aa", "x", 40),
    ]
    docs += [(3, "a", None, None, None), (4, "a", "cc", "x", -5)]
    targets = {"source": {"a": 9, "b": 1, "absent": 5}, "lang": 0}
    mixed_df = mix_to_targets(
        create_small_df(spark, docs, SCHEMA), targets, fraction=1, max_sweeps=3
    )
    assert rows(mixed_df.select("doc_id", "weight", "copies")) == sort_rows(
        *((doc_id, 2.0, 2) for doc_id in (1, 1, None)),
        *((doc_id, 0.0, 0) for doc_id in (2, 3, 4)),
    )
    assert "misses its target" in caplog.text
    assert not rows(mix_to_targets(create_small_df(spark, [], SCHEMA), TARGETS))


def test_adds_topic_and_token_count_columns(spark):
    texts = [None, "", " see\thttp://example.test ", "word " * 50_000 + "Copyright"]
    enriched_df = queries.with_mixing_columns(
        create_documents_df(spark, enumerate(texts))
    )
    assert rows(enriched_df.select("topic", "n_tokens")) == sort_rows(
        ("general", 0), ("general", 0), ("web", 2), ("legal", 50_001)
    )


def test_source_mixture_query_uses_no_python_udfs_or_rdds(spark, sample_dir):
    mixed_df = queries.source_mixture(spark, sample_dir)
    assert not re.search("Python|Arrow|RDD", get_executed_plan(mixed_df))
    weighted_tokens, total_tokens = mixed_df.selectExpr(
        "sum(weight * n_tokens)", "sum(n_tokens)"
    ).first()
    assert weighted_tokens == pytest.approx(total_tokens)
