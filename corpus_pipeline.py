"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages but
the last preserve the input columns. Each stage first drops rows with a null ``doc_id`` and
deduplicates on ``doc_id``. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_PATH
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from shelfrank.llm.decontamination import find_overlaps
from shelfrank.llm.documents import deduplicate_by_doc_id, exclude_documents
from shelfrank.llm.expressions import HAS_WORD
from shelfrank.llm.language_id import identify_languages, fit_language_model
from shelfrank.llm.line_dedup import remove_repeated_lines
from shelfrank.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from shelfrank.llm.simhash import find_near_duplicate_groups
from shelfrank.queries.catalog import table
from shelfrank.sources.scratch import materialize_scoped

# Three standard deviations of the cosine similarity between unrelated language profiles.
MIN_LANGUAGE_SCORE = 0.066


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages, such as null text or text without letters.

    A document does not need its own label. If no document is labelled, the language filter is skipped.
    """
    docs = deduplicate_by_doc_id(docs)
    model = fit_language_model(docs)
    if not model.prototypes.any():
        return docs
    return exclude_documents(
        docs, identify_languages(docs, model).where(col("score") < MIN_LANGUAGE_SCORE)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, drop documents left without words and recompute ``n_chars``."""
    docs = deduplicate_by_doc_id(docs)
    cleaned = (
        remove_repeated_lines(docs)
        .select("doc_id", "text")
        .where(col("text").rlike(HAS_WORD))
    )
    updated_docs = (
        docs.drop("text")
        .join(cleaned, "doc_id")
        .withColumn("n_chars", length("text").cast("long"))
    )
    return updated_docs.select(*(col(f"`{name}`") for name in docs.columns))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group. Texts without words form one group."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_documents(
        docs,
        find_near_duplicate_groups(docs, shingle_words=4, max_distance=4).where(
            "doc_id != component_id"
        ),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table. Null and empty texts never match."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_documents(
        docs, find_overlaps(docs, table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and its position in a 2048-token sequence."""
    return pack_pieces(split_into_pieces(docs, capacity=2048), capacity=2048)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    df = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize_scoped(spark, lambda: stage(spark, df, sf_dir))
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and store it as packed token sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_path", help="where to store the sequences; must not exist yet"
    )
    options = parser.parse_args()
    assemble_sequences(
        run(SparkSession.builder.getOrCreate(), options.data_dir)
    ).write.parquet(options.output_path)
