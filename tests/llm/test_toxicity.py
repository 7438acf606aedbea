"""Tests for the toxicity grammar and model fitting. All abusive text is synthetic test data."""

import random

import pyarrow as pa
import pytest

from kerbline.llm import queries
from kerbline.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from kerbline.llm.toxicity_grammar import Grammar
from tests.llm.support import documents, generate_random_words, table
from tests.support import collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "clauses"),
    [
        ("A fine day. Kill the process; you may beat eggs.", []),
        ("Fine. What an idiot, really", [("What an idiot", "insult", 1)]),
        ("You’re an IDIOT!", [("You’re an IDIOT", "insult", 2)]),
        ("you stupid clown", [("you stupid clown", "insult", 4.5)]),
        ("You aren’t an idiot.", [("You aren’t an idiot", "insult", 0.2)]),
        ("No, you idiot", [("you idiot", "insult", 2)]),
        ("Sam said you are a fool.", [("Sam said you are a fool", "insult", 0.5)]),
        (
            '"Fool" hurts; you fool',
            [('"Fool" hurts', "insult", 0.25), ("you fool", "insult", 2)],
        ),
        ("I'll hurt you", [("I'll hurt you", "threat", 3)]),
        ("I will never hurt you", [("I will never hurt you", "threat", 0.3)]),
        ("İİ 😀. Du Zorgling", [("Du Zorgling", "insult", 1)]),
        ("Trash day. " * 9, [("Trash day", "insult", 1)]),
        ("The foolproof gazorg", []),
    ],
)
def test_clauses_are_weighted_by_context(text, clauses):
    (matches,) = (
        Grammar(ToxicityModel().cues | {"zorg*": 0.5})
        .match(pa.array([text]))
        .to_pylist()
    )
    actual = [
        (text[m["start"] : m["end"]], m["kind"], round(m["weight"], 9)) for m in matches
    ]
    assert actual == clauses


def test_scoring_handles_empty_and_long_texts_and_column_name_collisions(spark):
    texts = [
        None,
        "",
        "take out the trash",
        "you are not stupid",
        "calm. " * 200_000 + "You moron",
    ]
    rows = [
        (*row, "mine")
        for row in [*enumerate(texts), (None, "I will kill you"), (1, "")]
    ]
    input_df = table(spark, "doc_id long, text string, score string", rows)
    scores = collect_sorted_tuples(score_toxicity(input_df), "doc_id", "score")
    assert [doc_id for doc_id, score in scores if score >= 0.7] == [None, 4]
    assert all(0 < score < 1 for _, score in scores)
    assert collect_sorted_tuples(drop_toxic(input_df), "doc_id", "score") == [
        (n, "mine") for n in (0, 1, 1, 2, 3)
    ]


def test_fit_learns_new_insults_without_overfitting_to_duplicated_text(spark):
    rng = random.Random(0)
    clean_words = generate_random_words(0, 400)
    duplicated_words = generate_random_words(1, 60)

    def make_text(num_insults):
        insults = [f"zorg{suffix}" for suffix in rng.sample("xyzwkh", num_insults)]
        return " ".join(rng.choices(clean_words, k=40) + insults)

    texts = [make_text(0) for _ in range(300)] + [make_text(2) for _ in range(40)]
    texts += [" ".join([*duplicated_words, "zorgx", "zorgy"])] * 30
    labels = [(n, int(n >= 300)) for n in range(len(texts))] + [
        (0, None),
        (None, 1),
        (300, 1),
    ]
    model = fit_toxicity(
        documents(spark, enumerate(texts)), table(spark, LABELS_SCHEMA, labels)
    )
    learned_cues = model.cues.keys() - ToxicityModel().cues.keys()
    assert "zorg*" in learned_cues and len(learned_cues) <= 4
    held_out_df = documents(
        spark, [(1, make_text(0)), (2, f"zorgish {make_text(0)} zorgs")]
    )
    assert collect_sorted_tuples(drop_toxic(held_out_df, model), "doc_id") == [(1,)]


def test_fit_on_single_class_labels_returns_default_model(spark):
    clean_inputs = documents(spark, [(1, "fine")]), table(
        spark, LABELS_SCHEMA, [(1, 0)]
    )
    assert fit_toxicity(*clean_inputs) == ToxicityModel()


def test_held_out_recall_and_precision_meet_thresholds(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "labels")
    scored_df = (
        queries.score_document_toxicity(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    outcomes = collect_sorted_tuples(scored_df, "toxic", "predicted")
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert (
        true_pos >= 0.75 * (true_pos + false_neg)
        and true_pos >= 0.9 * (true_pos + false_pos) > 0
    )
