"""Predefined corpus queries over a directory of Parquet tables, using the standard settings.

Each query reports on every document. Digests replace full texts where they are enough to compare runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from shelfrank.llm.decontamination import flag_contaminated
from shelfrank.llm.language_id import identify_languages, fit_language_model
from shelfrank.llm.line_dedup import remove_repeated_lines
from shelfrank.llm.packing import split_into_pieces, pack_pieces
from shelfrank.llm.pii import Tagger, detect_pii
from shelfrank.llm.pii_examples import label_excerpts
from shelfrank.llm.pii_patterns import KINDS
from shelfrank.llm.quality import quality_report
from shelfrank.llm.simhash import find_near_duplicate_groups
from shelfrank.llm.substring_dedup import remove_repeated_passages
from shelfrank.llm.suffix_dedup import remove_repeated_bytes
from shelfrank.queries.catalog import table


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern matches, plus all detected spans."""
    documents = table(spark, data_dir, "documents")
    detections = detect_pii(documents, Tagger.train(label_excerpts(documents)))
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detections.select(
        "doc_id",
        *map(count_matches, KINDS),
        sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        (size(detections["spans"]) - size(pattern_spans)).cast("long").alias("n_added"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic quality metrics and whether it passes those checks and the style rule cascade."""
    return quality_report(table(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removal statistics for 50-byte substrings that occur in an earlier document."""
    cleaned = remove_repeated_bytes(table(spark, data_dir, "documents"), length=50)
    n_spans = size("removed").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removal statistics for 50-word passages that occur in an earlier document."""
    cleaned = remove_repeated_passages(table(spark, data_dir, "documents"), window=50)
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are exact or near duplicates of an earlier line in the corpus."""
    return remove_repeated_lines(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. ``held_out`` flags the quarter of documents excluded from training."""
    documents = table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(
        documents, fit_language_model(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document overlaps a benchmark item, along with its longest overlap."""
    return flag_contaminated(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return each piece's placement."""
    pieces = split_into_pieces(table(spark, data_dir, "documents"), capacity=2048)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity=2048
    )
