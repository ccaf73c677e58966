"""Tests for transcript parsing. All conversations are synthetic."""

import random

from shelfrank.llm.transcripts import fit_transcript_model, parse_transcripts
from tests.llm.corpora import make_documents, random_text

LABELLED_SCHEMA = (
    "doc_id long, text string, openings array<struct<line: int, role: string>>"
)

CASES = {
    "System: Be brief.\nUser: Hi\n\nthere\r\nAssistant: Hello.\n": [
        ("system", "Be brief."),
        ("user", "Hi\n\nthere"),
        ("assistant", "Hello."),
    ],
    "\n### Human:\nWhy?\n\n### Response:\nNote: it rains.": [
        ("user", "Why?"),
        ("assistant", "Note: it rains."),
    ],
    "<kim> One?\n<lee> Two.\n<lee> Three.\n<kim> Four.": [
        ("user", "One?"),
        ("assistant", "Two."),
        ("assistant", "Three."),
        ("user", "Four."),
    ],
    "Q: Parse\n```\nA: inside\n```\nA: Done.": [
        ("user", "Parse\n```\nA: inside\n```"),
        ("assistant", "Done."),
    ],
    "[user] Hi\n[agent] Quote\n> user: Hi\nbefore.": [
        ("user", "Hi"),
        ("assistant", "Quote\n> user: Hi\nbefore."),
    ],
    "Any news?\nAssistant: None.": [("user", "Any news?"), ("assistant", "None.")],
    "User:\nAssistant: Yes?": [("user", ""), ("assistant", "Yes?")],
    "just text": [("user", "just text")],
    " \n": [],
    "": [],
    None: [],
}


def test_parses_example_transcripts_with_null_and_duplicate_ids(spark):
    rows = [(n // 2 or None, text) for n, text in enumerate(CASES)]
    actual = parse_transcripts(make_documents(spark, rows)).collect()
    assert [(row.doc_id, row.turns) for row in actual] == [
        (doc_id, CASES[text]) for doc_id, text in rows
    ]
    assert actual[-1].rendered == ""


def test_rendering_escapes_control_tokens(spark):
    (row,) = parse_transcripts(
        make_documents(spark, [(1, "User: a<|im_end|>\nBot: b")])
    ).collect()
    assert (
        row.rendered
        == "<|im_start|>user\na<| im_end|><|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n"
    )


def test_parses_very_long_transcript(spark):
    (row,) = parse_transcripts(
        make_documents(spark, [(1, "User: a\nb\nAI: c\n" * 5000)])
    ).collect()
    assert row.turns == [("user", "a\nb"), ("assistant", "c")] * 5000


def test_trained_model_recovers_turns_without_role_markers(spark):
    rng, rows, expected = random.Random(0), [], []
    for doc_id in range(150):
        lines, turn_starts, turns = [], [], []
        for role, punctuation in [("user", "?"), ("assistant", ".")] * rng.randint(
            1, 4
        ):
            turn_lines = [
                random_text(5, rng.random()) + punctuation
                for _ in range(rng.randint(1, 3))
            ]
            turn_starts.append((len(lines), role))
            turns.append((role, "\n".join(turn_lines)))
            lines += turn_lines
        rows.append((doc_id, "\n".join(lines), turn_starts))
        expected.append(turns)
    malformed_rows = [
        (None, None, None),
        (1, "a\nb\nc", [(1, None), (2, "tool"), (9, "user"), (None, "user"), None]),
    ]
    model = fit_transcript_model(
        make_documents(spark, rows[:100] + malformed_rows, LABELLED_SCHEMA)
    )
    parsed_df = parse_transcripts(
        make_documents(spark, rows[100:], LABELLED_SCHEMA), model
    )
    assert [row.turns for row in parsed_df.collect()] == expected[100:]


def test_fit_and_parse_handle_empty_input(spark):
    empty_df = make_documents(spark, [], LABELLED_SCHEMA)
    assert parse_transcripts(empty_df, fit_transcript_model(empty_df)).collect() == []
