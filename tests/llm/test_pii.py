"""Test PII detection with regex patterns, the BiLSTM-CRF and both combined. All addresses and numbers are synthetic."""

import itertools
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import lstm_crf
from shelfrank.llm.pii import Tagger, detect_pii, sample_labelled_examples
from shelfrank.llm.pii_examples import label_excerpts
from shelfrank.llm.pii_patterns import find_pattern_spans
from shelfrank.llm.ragged import Ragged, lengths_to_offsets
from shelfrank.llm.viterbi import viterbi
from shelfrank.queries.catalog import table
from shelfrank.sources.tables import small_table
from tests.llm.brute_force import find_pii_spans
from tests.llm.corpora import make_documents, random_text, with_edge_case_rows

PIECES = [
    "a",
    "_",
    "@",
    ".",
    "b.c",
    " ",
    "-",
    "+",
    "(",
    "1",
    "0",
    "255.",
    "256",
    "1.2.",
    "4111 1111",
    "1111",
    "é",
]


@pytest.fixture(scope="module")
def tagger(spark, small_dir):
    return Tagger.train(
        label_excerpts(table(spark, small_dir, "documents").where("doc_id % 4 != 0"))
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(PIECES), min_size=5, max_size=30).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert sorted(find_pattern_spans(text)) == sorted(find_pii_spans(text))


def test_patterns_match_known_examples():
    text = "a@b.c_d@e.f 1.2.3.4.5, 1.2.3.256 é+4111 1111 1111 1111, 4111111111111112; +1 (017) 555-7713."
    actual = {(kind, text[start:end]) for kind, start, end in find_pattern_spans(text)}
    emails = {("email", "a@b.c"), ("email", "_d@e.f")}
    card = ("card", "4111 1111 1111 1111")
    assert actual == {*emails, ("ip", "1.2.3.4"), card, ("phone", "+1 (017) 555-7713")}


def test_patterns_run_in_linear_time_on_adversarial_input():
    start_time = time.process_time()
    for text in (
        "a" * 10**6 + "@",
        "1" * 10**6 + ".1.1.1",
        "@a.b " * 10**5,
        "+1" + " " * 10**6,
    ):
        assert find_pattern_spans(text) == []
    assert time.process_time() - start_time < 10


def test_gradient_agrees_with_finite_differences():
    rng = np.random.default_rng(0)
    template = lstm_crf.Network.random(n_symbols=6, n_tags=3, hidden=4, embedded=2)
    network = lstm_crf.Network(*(rng.normal(0, 0.5, param.shape) for param in template))
    symbols = rng.integers(6, size=(7, 2))
    tags = rng.integers(3, size=(7, 2))
    loss, gradient = lstm_crf.loss_and_gradient(network, symbols, tags)
    for name, param, param_grad in zip(network._fields, network, gradient):
        delta = 1e-7 * rng.normal(size=param.shape)
        perturbed_loss, _ = lstm_crf.loss_and_gradient(
            network._replace(**{name: param + delta}), symbols, tags
        )
        assert perturbed_loss - loss == pytest.approx(
            (param_grad * delta).sum(), rel=1e-3
        ), name


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 6, 1, 6])
    emissions, transitions, initial, final = (
        rng.normal(size=shape) for shape in [(16, 3), (3, 3), 3, 3]
    )
    actual = viterbi(emissions, lengths, transitions, initial, final)
    for start, end in itertools.pairwise(np.unique(lengths_to_offsets(lengths))):
        paths = np.array(list(itertools.product(range(3), repeat=end - start)))
        scores = emissions[np.arange(start, end), paths].sum(axis=1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(axis=1)
        assert list(actual[start:end]) == list(
            paths[(scores + initial[paths[:, 0]] + final[paths[:, -1]]).argmax()]
        )


def test_windowed_decoding_matches_full_text_viterbi():
    rng = np.random.default_rng(2)
    lengths = np.array([9000, 0, 1, 700])
    transitions = rng.uniform(-0.1, 0.1, (3, 3)).astype(np.float32)
    network = lstm_crf.Network.random(9, 3)._replace(
        transitions=transitions, tag_bias=np.float32([[0.2], [0], [0]])
    )
    texts = Ragged(rng.integers(9, size=lengths.sum()), lengths_to_offsets(lengths))
    scores = np.hstack(
        [
            blended[:, positions >= 0]
            for positions, blended in lstm_crf.blended_scores(network, texts, 16, 4)
        ]
    ).T
    actual = np.zeros(lengths.sum(), int)
    for row, start, end, tag in zip(*lstm_crf.decode(network, texts, 16, 4)):
        actual[texts.offsets[row] :][start:end] = tag
    assert actual.any() and list(actual) == list(
        viterbi(scores, lengths, transitions, transitions[0], transitions[:, 0])
    )


def test_precision_and_recall_on_held_out_spans(spark, small_dir, tagger):
    examples = label_excerpts(
        table(spark, small_dir, "documents").where("doc_id % 4 = 0"), 500, seed=9
    )
    predicted_spans = tagger.tag(pa.array([text for text, _ in examples]))
    expected = {
        (row, span) for row, (_, spans) in enumerate(examples) for span in spans
    }
    actual = {
        (row, span) for row, spans in enumerate(predicted_spans) for span in spans
    }
    assert len(actual & expected) >= 0.9 * max(len(actual), len(expected))


def test_detects_pii_across_window_boundaries(tagger):
    prefix = random_text(100, 1)
    predicted_spans = tagger.tag(
        pa.array(
            [
                f"{prefix[:n]} (202) 555-0147 {random_text(9, 2)}"
                for n in range(100, 400)
            ]
        )
    )
    assert predicted_spans == [[("phone", n + 1, n + 15)] for n in range(100, 400)]


def test_tagger_supplements_patterns_without_flagging_clean_rows(spark, tagger):
    long_text = random_text(150_000, "long")
    rows = with_edge_case_rows(
        {
            1: random_text(300, 3),
            2: "é jo@example.org or 202-555-0147 in 2024",
            3: f"{long_text} 10.0.0.1",
        }
    )
    actual = detect_pii(make_documents(spark, rows), tagger).collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert {
        row.doc_id: (row.spans, row.redacted)
        for row in actual
        if row.spans or row.redacted
    } == {
        2: (
            [("email", 2, 16, True), ("phone", 20, 32, False)],
            "é [EMAIL] or [PHONE] in 2024",
        ),
        3: (
            [("ip", len(long_text) + 1, len(long_text) + 9, True)],
            f"{long_text} [IP]",
        ),
    }


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [(f"call 555-01{n:02}", [("phone", 5, 13)]) for n in range(50)] + [
        (None, []),
        ("x", None),
    ]
    labelled_df = small_table(
        spark,
        rows,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )
    sample = sample_labelled_examples(labelled_df, max_examples=10)
    assert len(sample) == 10 and sample == sample_labelled_examples(
        labelled_df.repartition(3), max_examples=10
    )


def test_empty_table(spark):
    empty_df = make_documents(spark, [])
    assert (
        detect_pii(
            empty_df, Tagger.train(label_excerpts(empty_df, 10), steps=1)
        ).collect()
        == []
    )
