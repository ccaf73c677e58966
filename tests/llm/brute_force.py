"""Brute-force reference implementations of the operators."""

import re
from collections import Counter

import xxhash

PII_KINDS = ("email", "ip", "card", "phone")
PII_PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_duplicate_positions(sequences, window_size):
    """Return each sequence's positions covered by a window that also occurs in a sequence with a smaller id."""
    seen, duplicates = set(), {}
    for doc_id, sequence in sorted(sequences.items()):
        windows = [
            sequence[start : start + window_size]
            for start in range(len(sequence) - window_size + 1)
        ]
        duplicates[doc_id] = {
            start + i
            for start, window in enumerate(windows)
            if window in seen
            for i in range(window_size)
        }
        seen.update(windows)
    return duplicates


def simhash(text, shingle_size=4):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return sum(
        1 << 63 - i
        for i, column in enumerate(zip(*hash_bits))
        if 2 * column.count("1") > len(hash_bits)
    )


def find_pii_spans(text):
    def is_valid(kind, value):
        digits = [int(character) for character in value if character.isdigit()]
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        if kind == "ip":
            return all(float(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in zip(PII_KINDS, PII_PATTERNS)
        for match in re.finditer(pattern, text or "")
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def text_measures(text):
    """Return the counts of words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
