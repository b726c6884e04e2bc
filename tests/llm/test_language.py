"""Test language identification on synthetic languages."""

import pytest
from pyspark.sql import functions as F

from landfall.llm import language
from landfall.llm.language import identify_languages, train_language_model
from landfall.session import create_small_df
from tests.helpers import sort_rows, get_executed_plan, rows
from tests.llm.corpus import TextGenerator, create_documents_df, add_conflicting_columns

LABELLED_SCHEMA = "text string, lang string"
# The first two languages share most of their syllables, so single words are often ambiguous.
SYLLABLES = {
    "aa": "ka lo mi ne ru sa",
    "bb": "ka lo mi ne tö vi",
    "cc": "да ло ми не ру са",
}


@pytest.fixture(scope="module")
def labelled(spark):
    generators = {
        lang: TextGenerator(9, syllables) for lang, syllables in SYLLABLES.items()
    }
    texts = [
        (generators[lang].text(80), lang) for lang in ["aa"] * 300 + ["bb", "cc"] * 40
    ]
    return create_small_df(
        spark, [*texts, (None, "xx"), ("123", "yy"), ("kalo", None)], LABELLED_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(
        add_conflicting_columns(labelled, "draw turn"), sample_documents=120
    )


def get_predictions(spark, model, n_words):
    generators = {
        lang: TextGenerator(10, syllables) for lang, syllables in SYLLABLES.items()
    }
    labels = list(SYLLABLES) * 300
    df = create_documents_df(
        spark, [(i, generators[lang].text(n_words)) for i, lang in enumerate(labels)]
    )
    predictions = identify_languages(df, model).collect()
    return [(row, row.lang_pred == labels[row.doc_id]) for row in predictions]


def test_identifies_language_of_unseen_texts(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    assert all(
        is_correct and not row.rejected
        for row, is_correct in get_predictions(spark, model, 40)
    )


def test_scores_are_calibrated_and_low_confidence_predictions_rejected(spark, model):
    predictions = get_predictions(spark, model, 1)
    accuracy = sum(is_correct for _, is_correct in predictions) / len(predictions)
    assert sum(row.score for row, _ in predictions) / len(predictions) == pytest.approx(
        accuracy, abs=0.06
    )
    accepted = [is_correct for row, is_correct in predictions if not row.rejected]
    assert len(accepted) > len(predictions) / 2
    assert sum(accepted) / len(accepted) > accuracy + 0.02


def test_handles_edge_case_rows(spark, model):
    docs = [
        (1, None),
        (2, ""),
        (3, "12 ?! 🙂"),
        (None, "ДАЛО"),
        *[(4, "дало " * 50_000)] * 2,
    ]
    result_df = identify_languages(
        add_conflicting_columns(create_documents_df(spark, docs), "lang score"), model
    )
    assert rows(
        result_df.select("doc_id", "lang_pred", "rejected", result_df.score > 0)
    ) == sort_rows(
        *((doc_id, "und", True, False) for doc_id in (1, 2, 3)),
        *((doc_id, "cc", False, True) for doc_id in (None, 4, 4)),
    )
    assert not rows(identify_languages(create_documents_df(spark, []), model))


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = train_language_model(create_small_df(spark, [], LABELLED_SCHEMA))
    result_df = identify_languages(create_documents_df(spark, [(1, "a")]), empty_model)
    assert rows(result_df) == [(1, "und", 0, True)]


def test_sample_is_bounded_balanced_and_deterministic(labelled):
    sample = language._draw_sample(labelled, max_documents=100, max_bytes=20_000)
    assert (
        15_000
        < sum(len(text.encode()) for text in sample["text"].to_pylist())
        <= 20_000
    )
    assert sample["lang"].to_pylist().count("aa") < sample.num_rows / 2
    assert sample == language._draw_sample(labelled.repartition(5), 100, 20_000)


def test_samples_smallest_hashes_per_language_with_salted_window(labelled, monkeypatch):
    hashes = sorted(
        labelled.select(F.xxhash64("text", "lang"), "lang").distinct().collect()
    )
    smallest_hashes = [
        [h for h, label in hashes if label == lang][:3] for lang in SYLLABLES
    ]
    plans = []
    original_collect = type(labelled).collect

    def collect_and_record_plan(df):
        plans.append(get_executed_plan(df))
        return original_collect(df)

    monkeypatch.setattr(type(labelled), "collect", collect_and_record_plan)
    sample = language._draw_sample(labelled, max_documents=9, max_bytes=20_000)
    assert sample["draw"].to_pylist() == sorted(
        h for group in smallest_hashes for h in group
    )
    first_window_spec = (
        plans[0].rpartition("windowspecdefinition(")[2].partition(")")[0]
    )
    assert "salt" in first_window_spec
