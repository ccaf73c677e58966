"""Reject low-quality documents with a short-circuit cascade of rules, using only DataFrame functions."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    length,
    lit,
    reflect,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from shelfrank.llm.documents import select_id_and_text
from shelfrank.llm.expressions import HAS_WORD, WORD, let
from shelfrank.schema import require_positive

log = logging.getLogger(__name__)

# A predicate on a non-null text column that is true to reject the document. A null result counts as a pass.
Rule = Callable[[Column], Column]

_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 3
_MIN_WORDS = 50


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def count_word_characters(words: Column) -> Column:
    """Count the code points in an array of words."""
    return length(concat_ws("", words))


def count_symbols(text: Column) -> Column:
    """Count the markup and decorative symbols in a text."""
    return regexp_count(text, lit(_SYMBOL))


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return let(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )


def count_repeated_words(words: Column) -> Column:
    """Count the words in an array that are part of a trigram occurring more than once in that array.

    Sorting makes duplicate trigrams adjacent, so this takes O(n log n) time and needs no shuffle.
    """

    def count_from_sorted_ngrams(ngrams: Column) -> Column:
        def equals_previous(i: Column) -> Column:
            return ngrams[i]["0"] == ngrams[i - 1]["0"]

        def get_covered_positions(i: Column) -> Column:
            return array(
                *(
                    ngrams[i - lag]["1"] + offset
                    for lag in (0, 1)
                    for offset in range(_WINDOW_WORDS)
                )
            )

        duplicate_indices = F.filter(
            sequence(lit(1), size(ngrams) - 1), equals_previous
        )
        return size(
            array_distinct(flatten(transform(duplicate_indices, get_covered_positions)))
        )

    def count_from_words(words: Column) -> Column:
        starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
        ngrams = transform(
            starts,
            lambda i: concat_ws(" ", *(words[i + n] for n in range(_WINDOW_WORDS))),
        )
        sorted_ngrams = sort_array(arrays_zip(ngrams, starts))
        return when(
            size(words) > _WINDOW_WORDS, let(sorted_ngrams, count_from_sorted_ngrams)
        ).otherwise(0)

    return let(words, count_from_words)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(HAS_WORD))


def _match_ratio(text: Column, pattern: str) -> Column:
    return try_divide(regexp_count(text, lit(pattern)), length(text))


def _duplicate_line_ratio(lines: Column) -> Column:
    return 1 - try_divide(
        count_word_characters(array_distinct(lines)), count_word_characters(lines)
    )


def _mean_word_length(words: Column) -> Column:
    return try_divide(count_word_characters(words), size(words))


# Writing style heuristics. Normal prose is well within these thresholds.
STYLE_RULES: dict[str, Rule] = {
    "symbols": lambda text: _match_ratio(text, _SYMBOL) > 0.02,
    "capitals": lambda text: _match_ratio(text, r"\p{Lu}") > 0.4,
    "few_letters": lambda text: _match_ratio(text, r"[\p{N}\p{P}\p{S}]") > 0.35,
    "duplicate_lines": lambda text: let(_non_blank_lines(text), _duplicate_line_ratio)
    > 0.3,
    "word_length": lambda text: let(
        extract_words(text), lambda words: F.abs(_mean_word_length(words) - 7) > 5
    ),
}
STANDARD_RULES: dict[str, Rule] = {
    "few_words": lambda text: size(extract_words(text)) < _MIN_WORDS,
    "repeated_words": lambda text: let(
        extract_words(text), lambda words: count_repeated_words(words) > size(words) / 2
    ),
    **STYLE_RULES,
}


class CascadeStep(NamedTuple):
    """A ``rule``, its mean cost per document, and its rejection rate among the sampled documents that reach it."""

    rule: str
    nanoseconds: float
    rejected_share: float


def plan_cascade(
    documents: DataFrame,
    rules: Mapping[str, Rule] = STANDARD_RULES,
    sample_rows: int = 2000,
    seed: int = 0,
) -> list[CascadeStep]:
    """Profile every rule on about ``sample_rows`` documents, and order the rules by rejection rate per unit cost.

    Timestamps are taken on the executors around each rule, so one job measures them all.
    """
    require_positive(sample_rows=sample_rows, rules=len(rules))
    texts = select_id_and_text(documents)
    text = col("text")
    sample = texts.sample(min(1.0, sample_rows / max(1, texts.count())), seed)

    def nano_time() -> Column:
        return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def time_rule(rule: Rule) -> Column:
        """Time one rule, rebinding the text so Spark can't evaluate common subexpressions before the timer starts."""
        return struct(
            nano_time().alias("began"),
            let(text, rule).alias("rejects"),
            nano_time().alias("ended"),
        )

    names = [f"trial{i}" for i in range(len(rules))]
    trials = sample.select(*map(time_rule, rules.values())).toDF(*names)
    costs = array(*(expr(f"sum({name}.ended - {name}.began)") for name in names))
    outcomes = (
        trials.groupBy(array(*(f"{name}.rejects" for name in names)))
        .agg(F.count("*"), costs)
        .collect()
    )

    n_sampled = max(1, sum(count for _, count, _ in outcomes))
    cost_ns = {
        rule: sum(elapsed[i] for _, _, elapsed in outcomes) / n_sampled
        for i, rule in enumerate(rules)
    }
    failures = [
        ({rule for rule, rejects in zip(rules, results) if rejects}, count)
        for results, count, _ in outcomes
    ]
    return order_rules(cost_ns, failures)


def order_rules(
    cost_ns: Mapping[str, float], failures: Sequence[tuple[set[str], int]]
) -> list[CascadeStep]:
    """Greedily order rules by rejection rate per unit cost, given a document count for each set of failed rules.

    Rules overlap, so each rejection rate is computed on the documents that pass the preceding rules.
    On ties the cheaper rule goes first.
    """
    steps, remaining_rules = [], list(cost_ns)
    while remaining_rules:
        n_documents = max(1, sum(count for _, count in failures))
        candidates = (
            CascadeStep(
                rule,
                cost_ns[rule],
                sum(count for failed, count in failures if rule in failed)
                / n_documents,
            )
            for rule in remaining_rules
        )
        best = min(
            candidates,
            key=lambda step: (
                -step.rejected_share / max(step.nanoseconds, 1),
                step.nanoseconds,
            ),
        )
        steps.append(best)
        remaining_rules.remove(best.rule)
        failures = [
            (failed, count) for failed, count in failures if best.rule not in failed
        ]
    return steps


def first_failure(
    text: Column,
    steps: Sequence[CascadeStep],
    rules: Mapping[str, Rule] = STANDARD_RULES,
) -> Column:
    """Return the name of the first rule that rejects a text, or null. Later rules are not evaluated."""
    log.info("cascade: %s", steps)
    return coalesce(*(when(let(text, rules[step.rule]), step.rule) for step in steps))


def evaluate_quality(
    documents: DataFrame,
    rules: Mapping[str, Rule] = STANDARD_RULES,
    sample_rows: int = 2000,
) -> DataFrame:
    """Return each row's ``doc_id``, a ``kept`` flag, and the rule that it was ``rejected_by``, if any.

    Sampling only affects the rule order, and therefore which rule is reported when a text fails
    several; ``kept`` never depends on it. Null and empty texts count as having too few words. Rows are
    evaluated independently, so null and duplicate ids pass through unchanged.
    """
    failed_rule = first_failure(
        col("text"), plan_cascade(documents, rules, sample_rows), rules
    )
    evaluated = select_id_and_text(documents).select(
        "doc_id", failed_rule.alias("rejected_by")
    )
    return evaluated.select(
        "doc_id", col("rejected_by").isNull().alias("kept"), "rejected_by"
    )


def quality_report(
    documents: DataFrame,
    rules: Mapping[str, Rule] = STYLE_RULES,
    sample_rows: int = 2000,
) -> DataFrame:
    """Like ``evaluate_quality``, but reports five base metrics per text, all 0 for a null or empty text.

    ``base_failed`` is true if a text has too few words, or more than half of them are in repeated trigrams.
    Only the remaining texts go through the cascade of ``rules``, so no metric is computed twice.
    """
    text, words = col("text"), col("words")
    metrics = {
        "n_words": size(words),
        "word_chars": count_word_characters(words),
        "n_symbols": count_symbols(text),
        "n_dup_lines": count_duplicate_lines(text),
        "n_repeat_words": count_repeated_words(words),
    }
    failed_rule = first_failure(
        text, plan_cascade(documents, rules, sample_rows), rules
    )
    return (
        select_id_and_text(documents)
        .withColumn("words", extract_words(text))
        .withColumns({name: metric.cast("long") for name, metric in metrics.items()})
        .withColumn(
            "base_failed",
            expr(f"n_words < {_MIN_WORDS} OR 2 * n_repeat_words > n_words"),
        )
        .withColumn(
            "kept", when(col("base_failed"), False).otherwise(failed_rule.isNull())
        )
        .drop("text", "words")
    )
