"""Test hyperdimensional language profiles against a reference implementation and for held-out accuracy."""

import re

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm.language_id import (
    NgramEncoder,
    identify_languages,
    fit_language_model,
)
from shelfrank.queries.catalog import table
from tests.llm.corpora import make_documents, random_text

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def reference_profile(encoder, text):
    def encode_letter(letter, shift):
        bits = np.unpackbits(
            encoder.letter_bits(np.array([ord(letter)])).view(np.uint8)
        )
        return np.roll(1 - 2 * bits.astype(int), 64 * shift)

    letters = "\0\0" + re.sub(r"[\W\d_]+", "\0", text.lower()).lstrip("\0")
    trigrams = (
        encode_letter(a, 2) * encode_letter(b, 1) * encode_letter(c, 0)
        for a, b, c in zip(letters, letters[1:], letters[2:])
    )
    return sum(trigrams, np.zeros(encoder.dimensions))


def test_profiles_are_sums_of_bound_letter_vectors():
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E00 + 1500)))
    texts = ["Ab, 12 cÉ", "", "a", " ?! ", "…abc abc!", random_text(60, 1), cjk_text]
    encoder = NgramEncoder()
    actual = encoder.bundle(pa.array(texts), np.arange(len(texts)), len(texts))
    np.testing.assert_array_equal(
        actual, [reference_profile(encoder, text) for text in texts]
    )


def test_accuracy_on_held_out_documents(spark, small_dir):
    corpus_df = table(spark, small_dir, "documents")
    held_out_df = corpus_df.where("doc_id % 3 = 0")
    predictions_df = identify_languages(
        held_out_df.drop("lang"), fit_language_model(corpus_df.where("doc_id % 3 != 0"))
    )
    assert (
        predictions_df.join(held_out_df, "doc_id")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        >= 0.98
    )


def test_handles_edge_case_rows_ties_and_long_texts(spark):
    latin = "the cat sat on the mat"
    greek = "η γάτα κάθεται στο χαλί"
    labelled_rows = [
        (1, latin, "tie"),
        (1, latin, "en"),
        (None, greek, "el"),
        (3, None, "el"),
        (4, "zzz", None),
    ]
    model = fit_language_model(make_documents(spark, labelled_rows, LABELLED_SCHEMA))
    rows = [
        (1, latin),
        (1, latin),
        (None, f"{latin} " * 10 + f"{greek} " * 50_000),
        (2, None),
        (3, ""),
        (4, "12 ?"),
    ]
    actual = identify_languages(make_documents(spark, rows), model).collect()
    assert model.languages == ("el", "en", "tie")
    assert [row.lang_pred for row in actual] == ["en", "en", "el", "und", "und", "und"]
    assert [row.score for row in actual] == [1, 1, pytest.approx(0.9, abs=0.1), 0, 0, 0]


def test_empty_tables(spark):
    model = fit_language_model(make_documents(spark, [], LABELLED_SCHEMA))
    assert identify_languages(
        make_documents(spark, [(1, "words")]), model
    ).collect() == [(1, "und", 0)]
    assert identify_languages(make_documents(spark, []), model).collect() == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(
            make_documents(
                spark, [(n, "a", str(n)) for n in range(3)], LABELLED_SCHEMA
            ),
            max_languages=2,
        )
