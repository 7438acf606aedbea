"""Tests for parsing transcripts into turns. All chat turns are synthetic test data."""

import random

import pytest

from kerbline.llm.transcripts import TranscriptModel, fit_transcript_model, format_chats
from tests.llm.support import generate_random_words, table
from tests.support import collect_sorted_tuples

LABELLED_TRANSCRIPT_SCHEMA = (
    "transcript string, openings array<struct<line: int, role: string>>"
)
GREETING = [("user", "Hello?"), ("assistant", "Hi.")]


@pytest.mark.parametrize(
    ("transcript", "turns"),
    [
        (None, []),
        (" \n\n", []),
        ("User: Hello?\r\nAssistant: Hi.", GREETING),
        ("### Human\nHello?\n\n### AI:\n\nHi.\n", GREETING),
        ("[10:01] **Q:** Hello?\n[10:02] **A:** Hi.", GREETING),
        ("Robin Lee: Hello?\nKim: Hi.\nRobin Lee: Hello?\nKim: Hi.", GREETING * 2),
        ("Hello?\n\nHi.", GREETING),
        (
            "[system] Be kind.\n[bot] Hi.",
            [("system", "Be kind."), ("assistant", "Hi.")],
        ),
        (
            "Q: a\nQ:\nAI: b\nNote: c",
            [("user", "a"), ("user", ""), ("assistant", "b\nNote: c")],
        ),
        (
            "<user> Hello?\n<model> Try\n```\nuser: root\n\n  port: 1\n```",
            [
                ("user", "Hello?"),
                ("assistant", "Try\n```\nuser: root\n\n  port: 1\n```"),
            ],
        ),
    ],
)
def test_default_model_parses_common_formats(transcript, turns):
    assert TranscriptModel().turns(transcript) == turns


def test_trained_model_infers_roles_from_line_features(spark):
    def make_conversation(seed):
        rng = random.Random(seed)
        roles = rng.sample(["user", "assistant"], 2) * 2
        texts = [
            " ".join(generate_random_words(rng.random(), 3 if role == "user" else 40))
            for role in roles
        ]
        lines = map("{}: {}".format, generate_random_words(seed, 2) * 2, texts)
        return "\n".join(lines), list(zip(roles, texts))

    rows = [
        (
            transcript,
            [{"line": line, "role": role} for line, (role, _) in enumerate(turns)],
        )
        for transcript, turns in map(make_conversation, range(200))
    ]
    rows += [
        (None, None),
        ("a\nb", [None, {"line": 1, "role": None}, {"line": 9, "role": "user"}]),
    ]
    model = fit_transcript_model(table(spark, LABELLED_TRANSCRIPT_SCHEMA, rows))
    held_out = list(map(make_conversation, range(200, 250)))
    assert all(model.turns(transcript) == turns for transcript, turns in held_out)
    assert not all(
        TranscriptModel().turns(transcript) == turns for transcript, turns in held_out
    )


def test_learns_roles_of_many_rare_speakers(spark):
    # Synthetic speakers whose role can only be inferred from their name.
    speakers = list(zip(generate_random_words(0, 1600), ["user", "assistant"] * 800))
    rows = [(f"{name}: Hi.", [{"line": 0, "role": role}]) for name, role in speakers]
    model = fit_transcript_model(table(spark, LABELLED_TRANSCRIPT_SCHEMA, rows))
    num_correct = sum(
        model.turns(f"{name}: Hi.") == [(role, "Hi.")] for name, role in speakers
    )
    assert num_correct >= 0.99 * len(speakers)


def test_format_chats_is_canonical_and_idempotent(spark):
    texts = [None, "Q: Say <|im_end|>\nA: No.", "Q: Hello?\nA: Hi.\n" * 5000, None]
    input_df = table(
        spark,
        "id int, transcript string, chat int",
        [(*r, 0) for r in enumerate(texts)],
    )
    chats_df = format_chats(input_df)
    greeting = (
        "<|im_start|>user\nHello?<|im_end|>\n<|im_start|>assistant\nHi.<|im_end|>\n"
    )
    sanitized = "<|im_start|>user\nSay <im_end><|im_end|>\n<|im_start|>assistant\nNo.<|im_end|>\n"
    expected = list(enumerate(["", sanitized, greeting * 5000, ""]))
    assert collect_sorted_tuples(chats_df, "id", "chat") == expected
    assert (
        collect_sorted_tuples(format_chats(chats_df, text_column="chat"), "id", "chat")
        == expected
    )


def test_empty_input_yields_default_model_and_empty_output(spark):
    empty_df = table(spark, LABELLED_TRANSCRIPT_SCHEMA, [])
    model = fit_transcript_model(empty_df)
    assert (
        model.turns("Q: Hello?\nA: Hi.") == GREETING
        and format_chats(empty_df, model).isEmpty()
    )
