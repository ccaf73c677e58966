"""Parse raw chat transcripts into canonical turns using a line-level hidden Markov model.

A line's hidden state encodes the speaker's role and whether the line starts a turn. The observations
are its speaker marker, if any, and a few formatting features. This lets the model handle named
speakers, turns with a missing marker, and markers that are quoted within a turn.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, concat, lit, replace, transform

from shelfrank.llm.documents import select_id_and_valid_text, map_chunks
from shelfrank.llm.viterbi import viterbi

# Canonical roles and their common aliases in speaker markers.
ROLE_WORDS = {
    "system": ("system", "sys", "instructions", "context"),
    "user": ("user", "human", "q", "question", "customer", "prompt", "me"),
    "assistant": (
        "assistant",
        "ai",
        "a",
        "answer",
        "agent",
        "bot",
        "response",
        "model",
    ),
}
ROLES = tuple(ROLE_WORDS)

_ROLE_OF_WORD = {
    word: role for role, words in enumerate(ROLE_WORDS.values()) for word in words
}
_NAME = r"[^\W\d_][\w.'-]{0,23}(?: [\w.'-]{1,23})?"
_MARKER = re.compile(
    rf"(?:#{{1,4}} |\*\*|> )?({_NAME})(?::\*\*|\*\*:|:)(?: |$)|\[({_NAME})\]:? ?|<({_NAME})>:? ?"
)

# State 2r starts a turn of role r, and state 2r + 1 continues it.
_N_STATES = 2 * len(ROLES)
# Markers 0 to 2 are the role aliases. Named speakers are encoded in order of first appearance.
_FIRST_NAME, _SECOND_NAME, _OTHER_NAME, _QUOTED, _UNMARKED = range(3, 8)
# Each line has three categorical features: its marker, its ending, and the previous line's ending.
_ENDINGS = ("", "?", ".", ":")
_FEATURE_SIZES = (_UNMARKED + 1, len(_ENDINGS) + 1, len(_ENDINGS) + 1)
_FEATURE_STARTS = np.cumsum([0, *_FEATURE_SIZES])
# Each state's row holds its emission counts, then its transition counts, then its initial-state count.
_FIRST_SUCCESSOR = _FEATURE_STARTS[-1]
_COUNTS_SHAPE = _N_STATES, _FIRST_SUCCESSOR + _N_STATES + 1


class _ParsedLine(NamedTuple):
    text: str
    marker_length: int
    features: tuple[int, int, int]


@dataclass(frozen=True)
class TranscriptModel:
    """Initial-state, transition and emission log-probabilities of the hidden Markov model."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, observed_counts: np.ndarray | int = 0) -> TranscriptModel:
        """Build a model from observed counts plus a weak prior. The prior alone handles simple transcripts."""

        def to_log_probs(counts: np.ndarray) -> np.ndarray:
            with np.errstate(divide="ignore"):
                return np.log(counts / counts.sum(axis=-1, keepdims=True))

        *feature_counts, state_counts = np.split(
            _prior_counts() + observed_counts, _FEATURE_STARTS[1:], axis=1
        )
        return cls(
            to_log_probs(state_counts[:, -1]),
            to_log_probs(state_counts[:, :-1]),
            np.hstack(list(map(to_log_probs, feature_counts))),
        )


def fit_transcript_model(labelled: DataFrame) -> TranscriptModel:
    """Fit a model by counting the states and features of the lines in labelled transcripts.

    The ``openings`` column lists each turn's first ``line`` (zero-based) and ``role``. Lines before the
    first opening, and turns with a null or unknown role, are ignored.
    """

    def count_batch(batch: pa.RecordBatch) -> list:
        counts = np.zeros(_COUNTS_SHAPE, np.int64)
        for text, openings in zip(
            batch["text"].to_pylist(), batch["openings"].to_pylist()
        ):
            role_by_line = {
                turn["line"]: turn["role"] for turn in openings or [] if turn
            }
            _count_transcript(counts, _parse_lines(text), role_by_line)
        return [np.arange(counts.size), counts.ravel()]

    cell_counts = (
        map_chunks(
            select_id_and_valid_text(labelled, "openings"),
            count_batch,
            "cell long, n long",
        )
        .groupBy("cell")
        .sum("n")
    )
    totals = np.zeros(_COUNTS_SHAPE)
    for flat_idx, total in cell_counts.collect():
        totals.flat[flat_idx] = total
    return TranscriptModel.from_counts(totals)


def parse_transcripts(
    transcripts: DataFrame, model: TranscriptModel | None = None
) -> DataFrame:
    """Return each transcript's ``doc_id``, ``turns`` (``role`` and ``text``) and canonical ``rendered`` form.

    Only the marker and surrounding blank lines are stripped from a turn. A null, empty or blank
    transcript has no turns. Rows are parsed independently, so null and duplicate ids are preserved.
    """
    model = model or TranscriptModel.from_counts()

    def parse_batch(batch: pa.RecordBatch) -> list:
        parsed_docs = list(map(_parse_lines, batch["text"].to_pylist()))
        lengths = np.array([len(lines) for lines in parsed_docs])
        features = np.array(
            [line.features for lines in parsed_docs for line in lines], int
        ).reshape(-1, len(_FEATURE_SIZES))
        scores = model.emissions.T[features + _FEATURE_STARTS[:-1]].sum(axis=1)
        states = viterbi(
            scores, lengths, model.transitions, model.initial, np.zeros(_N_STATES)
        )
        return [
            batch["doc_id"],
            list(map(_build_turns, parsed_docs, np.split(states, np.cumsum(lengths)))),
        ]

    schema = "doc_id long, turns array<struct<role: string, text: string>>"
    parsed = map_chunks(select_id_and_valid_text(transcripts), parse_batch, schema)
    return parsed.withColumn("rendered", render_turns(col("turns")))


def render_turns(turns: Column) -> Column:
    """Render turns as ChatML, escaping control tokens in the text to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        text = replace(turn["text"], lit("<|im_"), lit("<| im_"))
        return concat(
            lit("<|im_start|>"), turn["role"], lit("\n"), text, lit("<|im_end|>\n")
        )

    return array_join(transform(turns, render_turn), "")


def _parse_lines(transcript: str) -> list[_ParsedLine]:
    """Extract per-line features. Markers inside a code fence, or not in the most common style, count as quoted."""
    lines = re.split(r"\r?\n", transcript) if transcript.strip() else []
    matches = list(map(_MARKER.match, lines))
    dominant_style = next(
        iter(Counter(map(_marker_style, filter(None, matches))).most_common(1)), [None]
    )[0]
    parsed_lines = []
    marker_by_name = {}
    in_code_fence = False
    ending = 0
    for line, match in zip(lines, matches):
        if in_code_fence or match and _marker_style(match) != dominant_style:
            marker = _QUOTED
        elif not match:
            marker = _UNMARKED
        elif (speaker := match[match.lastindex].lower()) in _ROLE_OF_WORD:
            marker = _ROLE_OF_WORD[speaker]
        else:
            marker = marker_by_name.setdefault(
                speaker, min(_FIRST_NAME + len(marker_by_name), _OTHER_NAME)
            )
        in_code_fence ^= line.count("```") % 2 == 1
        last_char = line.rstrip()[-1:]
        previous_ending = ending
        ending = _ENDINGS.index(last_char) if last_char in _ENDINGS else len(_ENDINGS)
        parsed_lines.append(
            _ParsedLine(
                line, match.end() if match else 0, (marker, ending, previous_ending)
            )
        )
    return parsed_lines


def _marker_style(match: re.Match) -> str:
    start, end = match.span(match.lastindex)
    return (match[0][:start] + match[0][end:]).rstrip()


def _build_turns(lines: list[_ParsedLine], states: np.ndarray) -> list[tuple[str, str]]:
    turns = []
    for line, state in zip(lines, states):
        if state % 2 and turns:
            turns[-1][1].append(line.text)
        elif line.text.strip():
            turns.append((ROLES[state // 2], [line.text[line.marker_length :]]))
    return [(role, "\n".join(texts).strip("\n")) for role, texts in turns]


def _count_transcript(
    counts: np.ndarray, lines: list[_ParsedLine], openings: dict[int, str]
) -> None:
    role = previous_state = None
    for line_idx, line in enumerate(lines):
        role = openings.get(line_idx, role)
        state = (
            2 * ROLES.index(role) + (line_idx not in openings)
            if role in ROLES
            else None
        )
        if state is not None:
            counts[state, line.features + _FEATURE_STARTS[:-1]] += 1
            counts[state, -1] += line_idx == 0
            if previous_state is not None:
                counts[previous_state, _FIRST_SUCCESSOR + state] += 1
        previous_state = state


def _prior_counts() -> np.ndarray:
    """Return prior counts: markers start turns, other lines continue them, user and assistant alternate after system."""
    counts = np.ones(_COUNTS_SHAPE)
    markers = counts[:, : _UNMARKED + 1]
    transitions = counts[:, _FIRST_SUCCESSOR:-1]
    initial = counts[:, -1]
    roles = np.arange(len(ROLES))
    states = np.arange(_N_STATES)
    markers[:] = 0.01
    markers[2 * roles, roles] = 8
    markers[0::2, _FIRST_NAME:_QUOTED] = [
        [0.1, 0.01, 0.01],
        [2, 0.05, 0.2],
        [0.05, 2, 0.2],
    ]
    markers[0::2, _UNMARKED] = 0.2
    markers[1::2, _OTHER_NAME:] = [0.5, 1, 10]
    transitions[:] = 0
    transitions[:, 0::2] = np.repeat(
        [[0.1, 5, 0.5], [0.05, 0.2, 5], [0.05, 5, 0.2]], 2, axis=0
    )
    transitions[states, states | 1] = 5
    initial[:] = [2, 0, 6, 0, 1, 0]
    return counts
