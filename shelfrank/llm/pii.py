"""Detect PII with regex patterns, plus a character-level BiLSTM-CRF for values the patterns miss."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.llm import lstm_crf
from shelfrank.llm.documents import bounded_sample, select_id_and_valid_text, map_chunks
from shelfrank.llm.pii_examples import Example
from shelfrank.llm.pii_patterns import KINDS, Span, extract_digits, find_pattern_spans
from shelfrank.llm.ragged import Ragged, code_points
from shelfrank.schema import filter_not_null, require_columns, require_positive

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
_NOT_ASCII = 128
_MIN_DIGITS = {"ip": 4, "card": 12, "phone": 7}
_AT_SIGN = re.compile(r"\w ?(?:@|\Wat\W) ?\w", re.IGNORECASE)


@dataclass(frozen=True)
class Tagger:
    """Applies a trained network to texts in sliding windows of ``window`` characters with the given ``overlap``."""

    network: lstm_crf.Network
    window: int = 256
    overlap: int = 48

    def __post_init__(self) -> None:
        if not 0 < 2 * self.overlap <= self.window:
            raise ValueError(
                f"overlap must be positive and at most half the window, not {self.overlap!r}"
            )

    @classmethod
    def train(
        cls, examples: Sequence[Example], steps: int = 400, seed: int = 0
    ) -> Tagger:
        """Train a tagger on texts with labelled spans, from ``sample_labelled_examples`` or ``label_excerpts``."""
        require_positive(steps=steps)
        symbols = to_symbols(
            pa.array([f"{text} " for text, _ in examples], pa.string())
        )
        tags = np.zeros(len(symbols.values), np.int64)
        for offset, (text, spans) in zip(symbols.offsets, examples):
            for kind, start, end in spans:
                tags[offset : offset + len(text)][start:end] = 1 + KINDS.index(kind)
        untrained = lstm_crf.Network.random(_NOT_ASCII + 1, 1 + len(KINDS), seed=seed)
        return cls(lstm_crf.train(untrained, symbols.values, tags, steps, seed))

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans on the Viterbi path of each full text."""
        spans = [[] for _ in range(len(texts))]
        predictions = lstm_crf.decode(
            self.network, to_symbols(texts), self.window, self.overlap
        )
        for row, start, end, tag in zip(*(column.tolist() for column in predictions)):
            spans[row].append(Span(KINDS[tag - 1], start, end))
        return spans


def to_symbols(texts: pa.Array) -> Ragged:
    """Encode each code point as a lowercased symbol. Digits, whitespace and non-ASCII each map to a single symbol."""
    normalized = re.sub(
        "[0-9]", "0", bytes(range(_NOT_ASCII + 1)).lower().decode("latin-1")
    )
    symbol_table = np.array(
        [lstm_crf.PADDING if char.isspace() else ord(char) for char in normalized],
        np.uint8,
    )
    characters = code_points(texts)
    return Ragged(symbol_table.take(characters.values, mode="clip"), characters.offsets)


def sample_labelled_examples(
    labelled: DataFrame, max_examples: int = 5000, seed: int = 0
) -> list[Example]:
    """Sample up to ``max_examples`` rows from an annotated table with ``text`` and ``spans`` (kind, start, end)."""
    valid_rows = filter_not_null(
        require_columns(labelled, ["text", "spans"]).select("text", "spans"),
        "text",
        "spans",
    )
    sample = bounded_sample(valid_rows, max_examples, seed, "text").collect()
    return sorted(
        (text, [Span(span.kind, span.start, span.end) for span in spans])
        for text, spans in sample
    )


def detect_pii(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Return the ``doc_id``, PII ``spans`` and ``redacted`` text of every row.

    A span has a ``kind`` (email, ip, card or phone), ``start`` and ``end`` in code points, and a
    ``by_pattern`` flag. All pattern matches are kept. The tagger also scans the full text, and its spans
    are added if they don't overlap a pattern match and contain an at sign or enough digits.

    Spans are ordered by start, then kind. ``redacted`` is null when there are no spans, including for null
    and empty texts. Rows are processed independently, so null and duplicate ids pass through unchanged.
    """

    def process_chunk(chunk: pa.RecordBatch) -> list:
        texts = chunk["text"].to_pylist()
        spans = list(map(_combine_spans, texts, tagger.tag(chunk["text"])))
        return [chunk["doc_id"], spans, list(map(_redact, texts, spans))]

    return map_chunks(
        select_id_and_valid_text(documents),
        process_chunk,
        f"doc_id long, spans {_SPANS_TYPE}, redacted string",
    )


def _combine_spans(text: str, tagged: list[Span]) -> list[tuple]:
    pattern_spans = find_pattern_spans(text)
    covered = bytearray(len(text))
    for _, start, end in pattern_spans:
        covered[start:end] = b"\1" * (end - start)
    model_spans = [
        span
        for span in tagged
        if not any(covered[span.start : span.end]) and _is_plausible(span, text)
    ]
    spans = [(*span, True) for span in pattern_spans] + [
        (*span, False) for span in model_spans
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _is_plausible(span: Span, text: str) -> bool:
    value = text[span.start : span.end]
    if span.kind == "email":
        return bool(_AT_SIGN.search(value))
    inside_word = (
        text[span.start - 1 : span.start].isalnum()
        or text[span.end : span.end + 1].isalnum()
    )
    return not inside_word and len(extract_digits(value)) >= _MIN_DIGITS[span.kind]


def _redact(text: str, spans: list[tuple]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else None
