"""Test language identification on held-out text."""

from collections import Counter

import pytest

from tests.llm.corpora import (
    LANGUAGES,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import rows
from tillwise.llm import corpus, language


@pytest.fixture(scope="module")
def model(spark):
    langs = ["en"] * 200 + ["de"] * 20 + ["es"] * 5
    records = [(n, generate_text(200, n, lang), lang) for n, lang in enumerate(langs)]
    records += [
        (None, None, "xx"),
        (1, "123", "yy"),
        (2, generate_text(50, 2, "de"), None),
    ]
    return language.train_language_model(documents(spark, records, ", lang string"))


def test_classifies_held_out_texts_of_three_or_more_words(spark, model):
    labels = dict(enumerate(list(LANGUAGES) * 100))
    records = [
        (n, generate_text(3 + n % 40, f"unseen {n}", lang))
        for n, lang in labels.items()
    ]
    predictions = language.identify_language(documents(spark, records), model).collect()
    assert model.languages == ["de", "en", "es"]
    assert sum(row.lang_pred == labels[row.doc_id] for row in predictions) >= 297
    assert all(1 / 3 <= row.score <= 1 for row in predictions)


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    mixed_text = f"{generate_text(20_000, 1, 'en')} {generate_text(40_000, 2, 'de')}"
    [prediction] = language.identify_language(
        documents(spark, [(1, mixed_text)]), model
    ).collect()
    assert prediction.lang_pred == "de" and 0.6 < prediction.score < 0.8


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = language.identify_language(
        documents(spark, make_edge_case_documents()), model
    ).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in make_edge_case_documents()
    )
    undetermined = [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ]
    assert Counter(undetermined) == Counter(
        (doc_id, 0.0) for doc_id in (9001, 9002, 9003, 9004, None)
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = documents(spark, [(1, generate_text(9, 1), None)], ", lang string")
    predictions = language.identify_language(docs, language.train_language_model(docs))
    assert rows(predictions) == [(1, "und", 0.0)]


def test_balanced_sample_is_bounded_and_keeps_rare_label(spark):
    labelled_df = spark.range(50_000).selectExpr(
        "IF(id < 20, 'rare', 'common') AS label", "id"
    )
    sample_df = corpus.balanced_sample(labelled_df, "label", "id", 100, seed=0)
    label_counts = Counter(row.label for row in sample_df.collect())
    assert label_counts["rare"] == 20 and 50 < label_counts["common"] <= 80
