"""Test the built-in corpus queries against brute-force references, and the pipeline on synthetic cases."""

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfrank.llm import queries
from shelfrank.llm.decontamination import find_overlaps
from shelfrank.llm.language_id import identify_languages, fit_language_model
from shelfrank.llm.packing import split_into_pieces
from shelfrank.llm.pii import Tagger, detect_pii
from shelfrank.llm.pii_examples import label_excerpts
from shelfrank.llm.substring_dedup import remove_repeated_passages
from shelfrank.llm.tokenization import read_tokenizer
from shelfrank.llm.transcripts import parse_transcripts
from shelfrank.queries.catalog import table
from shelfrank.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, make_documents, random_text, replace_words
from tests.support import store

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def digest(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, tiny_dir):
    return dict(table(spark, tiny_dir, "documents").select("doc_id", "text").collect())


def test_personal_data(spark, tiny_dir, texts):
    actual = collect_by_id(queries.personal_data(spark, tiny_dir))
    for doc_id, text in texts.items():
        spans, row = brute_force.find_pii_spans(text), actual[doc_id]
        span_strings = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [
            sum(span[0] == kind for span in spans) for kind in brute_force.PII_KINDS
        ]
        assert row[1:6] == (*counts, digest(",".join(span_strings).encode()))
        assert set(span_strings) <= set(row.spans.split(",")) and row.spans.count(
            ":"
        ) == 2 * (len(spans) + row.n_added)


def test_document_quality(spark, tiny_dir, texts):
    actual = collect_by_id(queries.document_quality(spark, tiny_dir))
    assert [actual[doc_id][1:6] for doc_id in texts] == list(
        map(brute_force.text_measures, texts.values())
    )
    for label in table(spark, tiny_dir, "labels").collect():
        assert actual[label.doc_id].kept == (
            label.quality == 1 and not actual[label.doc_id].base_failed
        )


def test_repeated_bytes(spark, tiny_dir, texts):
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    actual = collect_by_id(queries.repeated_bytes(spark, tiny_dir))
    for doc_id, removed in brute_force.find_duplicate_positions(encoded, 50).items():
        deduped_bytes = bytes(
            byte for i, byte in enumerate(encoded[doc_id]) if i not in removed
        )
        assert actual[doc_id][1:] == (
            len(encoded[doc_id]),
            len(removed),
            sum(i - 1 not in removed for i in removed),
            digest(deduped_bytes),
        )


def test_repeated_passages(spark, tiny_dir, texts):
    words = {
        doc_id: tuple(brute_force.split_words(text)) for doc_id, text in texts.items()
    }
    actual = collect_by_id(queries.repeated_passages(spark, tiny_dir))
    for doc_id, removed in brute_force.find_duplicate_positions(words, 50).items():
        deduped_text = " ".join(
            word for i, word in enumerate(words[doc_id]) if i not in removed
        )
        assert actual[doc_id][1:] == (
            len(words[doc_id]),
            len(removed),
            digest(deduped_text.encode()),
        )


def test_near_duplicates(spark, tiny_dir, texts):
    actual = {
        doc_id: row.fingerprint
        for doc_id, row in collect_by_id(
            queries.near_duplicates(spark, tiny_dir)
        ).items()
    }
    assert actual == {
        doc_id: f"{brute_force.simhash(text):016x}" for doc_id, text in texts.items()
    }


def test_document_languages(spark, tiny_dir):
    labels = table(spark, tiny_dir, "documents").select("doc_id", "lang").collect()
    actual = collect_by_id(queries.document_languages(spark, tiny_dir))
    assert all(
        actual[doc_id].held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, _ in labels
    )
    assert (
        np.mean(
            [
                actual[doc_id].lang_pred == lang
                for doc_id, lang in labels
                if actual[doc_id].held_out
            ]
        )
        >= 0.95
    )


def test_packed_pieces(spark, tiny_dir, texts):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    pieces = queries.packed_pieces(spark, tiny_dir).collect()
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in texts.items()
    }
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    assert all(
        piece.ids_crc32
        == zlib.crc32(token_ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )


def test_operators_handle_invalid_utf8(spark):
    # The text is synthetic, with a deliberately invalid 0xFF byte.
    invalid_df = spark.range(2).selectExpr(
        "id AS doc_id", "string(X'6162FF2063') AS text", "'xx' AS lang", "id AS item_id"
    )
    tagger = Tagger.train(label_excerpts(invalid_df, 2), steps=1)
    assert (
        detect_pii(invalid_df, tagger).count()
        == split_into_pieces(invalid_df).count()
        == 2
    )
    assert (
        identify_languages(invalid_df, fit_language_model(invalid_df)).first().lang_pred
        == "xx"
    )
    assert parse_transcripts(invalid_df).first().turns == [("user", "ab\ufffd c")]
    assert sorted(
        row.text for row in remove_repeated_passages(invalid_df, 2).collect()
    ) == ["", "ab\ufffd c"]
    assert find_overlaps(invalid_df, invalid_df).isEmpty()


def test_each_stage_drops_expected_documents(spark, tmp_path):
    benchmark_text = random_text(30, "item")
    original = random_text(300, "original")
    shared = random_text(20, "shared")
    texts = {
        1: f"{original}\n{shared}",
        2: f"{random_text(90, 2)}\n{shared}!",
        3: random_text(20_000, 3),
        4: None,
        5: "12 345 !",
        6: "совсем другой язык без метки",
        7: random_text(20_000, 3),
        8: f"{original} {shared}".replace(" ", "\t"),
        9: f"{random_text(50, 9)} {replace_words(benchmark_text, 10, 20)}",
    }
    rows = [
        (doc_id, text, "xx" if doc_id % 2 else None, None, None)
        for doc_id, text in texts.items()
    ]
    store(
        spark,
        tmp_path / "benchmark.parquet",
        [(1, benchmark_text)],
        "item_id long, text string",
    )
    docs_df = make_documents(
        spark,
        [*rows, rows[0], (None, random_text(60, 0), "xx", "web", 0)],
        DOCUMENTS_SCHEMA,
    )
    ids_per_stage = []
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs_df, str(tmp_path)))
        ids_per_stage.append(sorted({row.doc_id for row in result_df.collect()}))
        if name != "best_fit_packing":
            assert result_df.dtypes == docs_df.dtypes
            docs_df = result_df
    assert ids_per_stage == [
        [1, 2, 3, 7, 8, 9],
        [1, 2, 3, 8, 9],
        [1, 2, 3, 9],
        [1, 2, 3],
        [1, 2, 3],
    ]
    assert collect_by_id(docs_df)[2][:6] == (
        2,
        random_text(90, 2),
        None,
        None,
        len(random_text(90, 2)),
        "clash",
    )


def test_pipeline_on_empty_tables(spark, tmp_path):
    store(spark, tmp_path / "documents.parquet", [], DOCUMENTS_SCHEMA)
    store(spark, tmp_path / "benchmark.parquet", [], "item_id long, text string")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        packed_df.columns
        == ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
        and packed_df.isEmpty()
    )
