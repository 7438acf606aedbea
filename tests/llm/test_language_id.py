"""Tests for language identification on synthetic languages and the sample corpus."""

import numpy as np
import pytest

from kerbline.llm import language_id, queries
from kerbline.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
)
from tests.llm.support import generate_random_words, table
from tests.support import collect_sorted_tuples

ALPHABETS = {"aa": "ptkaiumn", "bb": "ptkeolrs", "cy": "бвгдаеи"}
LABELLED_TEXT_SCHEMA = "text string, lang string"


def test_chunking_does_not_change_ngram_counts(monkeypatch):
    text = "Über 12 Brücken, über 請 " * 20
    expected = language_id.count_ngrams(text)
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 7)
    assert all(map(np.array_equal, language_id.count_ngrams(text), expected))


def test_model_is_sparse_calibrated_and_handles_edge_cases(spark):
    def generate_text(language, seed, num_words):
        return " ".join(generate_random_words(seed, num_words, ALPHABETS[language]))

    rows = [
        (generate_text(language, seed, 20), language)
        for language in ALPHABETS
        for seed in range(60)
    ]
    rows += [(None, "aa"), ("123", "digits"), ("ptk", None), *rows[:1] * 50]
    config = TrainingConfig(texts_per_language=50, texts_per_shard=60, l1=0.05)
    model = fit_language_model(table(spark, LABELLED_TEXT_SCHEMA, rows), config)
    observed_mask = model.idf > 0
    assert model.languages == tuple(ALPHABETS) and model.temperature != 1
    assert (
        0
        < np.count_nonzero(model.weights[observed_mask])
        < 0.5 * model.weights[observed_mask].size
    )

    cases = [(generate_text(language, 99, 5), language) for language in ALPHABETS]
    cases += [
        (generate_text("aa", 98, 3) + " " + generate_text("cy", 98, 200_000), "cy")
    ]
    cases += [(None, "und"), ("", "und"), ("12 + 3 😀", "und"), ("", "und")]
    input_df = table(
        spark,
        f"{LABELLED_TEXT_SCHEMA}, score string",
        [(*case, "clash") for case in cases],
    )
    predictions = collect_sorted_tuples(
        identify_languages(input_df, model), "lang", "lang_pred", "score"
    )
    assert len(predictions) == len(cases) and all(
        row[0] == row[1] for row in predictions
    )
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1
        for lang, _, score in predictions
    )


@pytest.mark.parametrize(
    ("rows", "guess"), [([], ("und", 0.0)), ([("a", "aa")], ("aa", 1.0))]
)
def test_handles_empty_or_single_language_training_set(spark, rows, guess):
    model = fit_language_model(table(spark, LABELLED_TEXT_SCHEMA, rows))
    predictions_df = identify_languages(
        table(spark, LABELLED_TEXT_SCHEMA, [("word", None)]), model
    )
    assert collect_sorted_tuples(predictions_df, "lang_pred", "score") == [guess]
    assert (
        identify_languages(table(spark, LABELLED_TEXT_SCHEMA, []), model).collect()
        == []
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "documents")
    predictions_df = (
        queries.detect_document_languages(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    rows = collect_sorted_tuples(
        predictions_df.where("lang_pred <> 'und'").dropna(),
        "lang",
        "lang_pred",
        "score",
    )
    accuracy = np.mean([lang == lang_pred for lang, lang_pred, _ in rows])
    assert accuracy >= 0.97 and abs(np.mean([row[2] for row in rows]) - accuracy) < 0.05
