"""Detect PII in standard formats with regex patterns, in time linear in the text length."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMERIC_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_NUMERIC_CANDIDATE = re.compile(r"[+0-9][+ ().0-9-]{6,}")


class Span(NamedTuple):
    """A PII span of one ``kind``, from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str, check_values: bool = True) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind; matches of different kinds may overlap.

    Card numbers need 12 to 19 digits and phone numbers 9 to 15. With ``check_values``, card numbers must
    also pass the Luhn check and IP octets must be at most 255. An invalid match is dropped entirely.
    """
    spans = list(_find_emails(text))
    for candidate in _NUMERIC_CANDIDATE.finditer(text):
        for kind, pattern in _NUMERIC_PATTERNS.items():
            matches = pattern.finditer(text, *candidate.span())
            spans += [
                Span(kind, *match.span())
                for match in matches
                if _is_valid(kind, match[0], check_values)
            ]
    return spans


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return re.sub("[^0-9]+", "", text)


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by matching the domain and extending left, since searching for the local part would be quadratic."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield Span("email", start, cursor)


def _is_valid(kind: str, value: str, check_values: bool) -> bool:
    if kind == "ip":
        return not check_values or all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split(".")
        )
    digits = extract_digits(value)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return 12 <= len(digits) <= 19 and (not check_values or _passes_luhn(digits))


def _passes_luhn(digits: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0
