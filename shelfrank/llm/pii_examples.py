"""Generate training examples for the PII tagger from an unlabelled corpus.

Corpus excerpts are weakly labelled with the regex patterns. To help the tagger generalize beyond them,
excerpts are augmented with synthetic values in other formats, and with non-PII numbers as negative examples.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    nullif,
    pmod,
    regexp_instr,
    substring,
    xxhash64,
)

from shelfrank.llm.documents import bounded_sample, select_id_and_valid_text
from shelfrank.llm.pii_patterns import Span, find_pattern_spans

Example = tuple[str, list[Span]]

# Placeholders: # is a digit, % one to three digits, ~ a hex digit and W a word. Kind None is non-PII.
_TEMPLATES = {
    "email": (
        "W.W@W.com",
        "W%@W.W.org",
        "W [at] W [dot] com",
        "W.W(at)W.net",
        "W @ W.com",
        "W%[at]W.org",
    ),
    "ip": ("%.%.%.%", "%[.]%[.]%[.]%", "~~~~:~~~~:~~~~::~~~~:~~~~"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ### #######",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
    ),
    None: (
        "####",
        "%",
        "%.##",
        "####-##-##",
        "##.##.####",
        "##:##:##",
        "v#.#.%",
        "$%,###,###",
        "@W",
        "(%)",
        "~" * 32,
    ),
}
_EXCERPT_LENGTH = 240
# Trim both ends of an excerpt, since they may contain a truncated value that the patterns miss.
_MARGIN = 70


def label_excerpts(
    documents: DataFrame, max_excerpts: int = 2000, seed: int = 0
) -> list[Example]:
    """Build two examples from each of ``max_excerpts`` excerpts, centred on a digit or @ if the text has one."""
    texts = bounded_sample(
        select_id_and_valid_text(documents), max_excerpts, seed, "doc_id"
    )
    fallback_position = pmod(xxhash64("doc_id"), length("text") + 1).cast("int")
    centre = coalesce(
        nullif(regexp_instr("text", lit("[0-9@]")), lit(0)), fallback_position
    )
    padded = concat(
        lit(" " * (_EXCERPT_LENGTH // 2)), "text", lit(" " * _EXCERPT_LENGTH)
    )
    excerpts = sorted(
        row[0]
        for row in texts.select(
            substring(padded, centre + 1, _EXCERPT_LENGTH)
        ).collect()
    )

    rng, examples = random.Random(seed), []
    for text in rng.choices(excerpts or [" " * _EXCERPT_LENGTH], k=max_excerpts):
        example = _trim_example(text, find_pattern_spans(text, check_values=False))
        examples += [example, _insert_synthetic_value(example[0], rng)]
    return examples


def _trim_example(text: str, spans: list[Span]) -> Example:
    trimmed = text[_MARGIN:-_MARGIN]
    shifted = (
        Span(kind, max(start - _MARGIN, 0), min(end - _MARGIN, len(trimmed)))
        for kind, start, end in spans
    )
    return trimmed, [span for span in shifted if span.start < span.end]


def _insert_synthetic_value(text: str, rng: random.Random) -> Example:
    words = [word for word in text.split() if not re.search("[0-9@]", word)]
    names = re.findall("[A-Za-z]{2,12}", " ".join(words))
    names += [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(len(names) + 1)
    ]
    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: str(rng.randrange(10 ** rng.randint(1, 3))),
        "~": lambda: f"{rng.randrange(16):x}",
        "W": lambda: rng.choice(names),
    }
    kind = rng.choice(list(_TEMPLATES))
    value = re.sub(
        "[#%~W]", lambda match: generators[match[0]](), rng.choice(_TEMPLATES[kind])
    )
    prefix = " ".join([*words[:3], ""])
    suffix = rng.choice(["", "", ".", ",", "!"]) + " ".join(["", *words[3:6]])
    return prefix + value + suffix, (
        [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
    )
