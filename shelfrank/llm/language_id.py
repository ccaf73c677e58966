"""Identify languages with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random +1/-1 vector derived from its code point. An n-gram vector *binds* its
letter vectors by rotating each by its position and multiplying them. A text profile *bundles* (sums)
all of its n-gram vectors, and a language prototype bundles the profiles of that language's texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from shelfrank.functions.arrays import from_matrix
from shelfrank.llm.documents import select_id_and_valid_text, map_chunks
from shelfrank.llm.hashing import mix64
from shelfrank.llm.ragged import Ragged, code_points
from shelfrank.schema import filter_not_null, require_positive

UNDETERMINED = "und"

_SPACE = 0
_LETTER_BITS = 21
_CELLS_PER_BATCH = 2**21
_PROFILE_CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class NgramEncoder:
    """Encodes texts as profile vectors of length ``dimensions``, using n-grams of up to three letters."""

    dimensions: int = 2048
    ngram: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        require_positive(dimensions=self.dimensions, ngram=self.ngram)
        if self.dimensions % 256 or self.ngram * _LETTER_BITS > 64:
            raise ValueError(
                f"dimensions must be a multiple of 256 and ngram at most 3, not as in {self}"
            )

    def letter_bits(self, letters: np.ndarray) -> np.ndarray:
        """Return each code point's vector, packed 64 components per word. A set bit represents -1."""
        n_words = self.dimensions // 64
        return mix64(
            mix64(letters.astype(np.uint64) + (self.seed << 32))[:, None]
            + np.arange(n_words, dtype=np.uint64)
        )

    def bundle(
        self, texts: pa.Array, group_ids: np.ndarray, n_groups: int
    ) -> np.ndarray:
        """Sum the text profiles within each group.

        Each distinct n-gram is bound once and weighted by its count, which makes the sum a matrix product.
        """
        ngrams = self._ngrams(_extract_letters(texts))
        ngram_ids, unique_ngrams = pd.factorize(ngrams.values)
        flat_idx, counts = np.unique(
            ngram_ids * n_groups + np.repeat(group_ids, ngrams.lengths),
            return_counts=True,
        )
        sums = np.zeros((n_groups, self.dimensions), np.float32)
        batch_size = max(1, _CELLS_PER_BATCH // max(n_groups, self.dimensions))
        for start in range(0, len(unique_ngrams), batch_size):
            vectors = self._bind(unique_ngrams[start : start + batch_size])
            batch_slice = slice(
                *np.searchsorted(
                    flat_idx, [start * n_groups, (start + batch_size) * n_groups]
                )
            )
            weights = np.zeros(len(vectors) * n_groups, np.float32)
            weights[flat_idx[batch_slice] - start * n_groups] = counts[batch_slice]
            sums += weights.reshape(-1, n_groups).T @ vectors
        return sums

    def _ngrams(self, letters: Ragged) -> Ragged:
        """Return the n-gram ending at each letter, packed into one integer. Texts are left-padded with spaces."""
        ngrams = letters.values.astype(np.uint64)
        shifted = letters.values.astype(np.uint64)
        for pos in range(1, self.ngram):
            shifted = np.roll(shifted, 1)
            shifted[letters.offsets[:-1][letters.lengths > 0]] = _SPACE
            ngrams |= shifted << pos * _LETTER_BITS
        return Ragged(ngrams, letters.offsets)

    def _bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Bind each n-gram's letter vectors, using XOR to multiply signs and a one-word rotation to permute."""
        bits = 0
        for pos in range(self.ngram):
            letters, inverse_idx = np.unique(
                ngrams >> pos * _LETTER_BITS & 2**_LETTER_BITS - 1, return_inverse=True
            )
            bits = bits ^ np.roll(self.letter_bits(letters), pos, axis=1)[inverse_idx]
        return (
            1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8)
        ).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model with one row of ``prototypes`` per entry in ``languages``, sorted alphabetically."""

    encoder: NgramEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_language_model(
    documents: DataFrame,
    encoder: NgramEncoder = NgramEncoder(),
    max_languages: int = 1000,
) -> LanguageModel:
    """Fit one prototype per language by summing the full-text profiles of rows with a non-null ``lang``.

    Only the prototypes are collected. To bound their size, more than ``max_languages`` labels raises ``ValueError``.
    """
    labelled = filter_not_null(
        select_id_and_valid_text(documents, "lang"), "lang"
    ).select("text", col("lang").cast("string"))

    def compute_partial_sums(chunk: pa.RecordBatch) -> list:
        labels = chunk["lang"].dictionary_encode()
        sums = encoder.bundle(
            chunk["text"], np.asarray(labels.indices), len(labels.dictionary)
        )
        return [labels.dictionary, from_matrix(sums.astype(np.int64))]

    partial_sums = map_chunks(
        labelled, compute_partial_sums, "lang string, sums array<long>"
    ).select("lang", posexplode("sums"))
    max_rows = max_languages * encoder.dimensions
    totals = (
        partial_sums.groupBy("lang", "pos")
        .agg(F.sum("col").alias("sum"))
        .limit(max_rows + 1)
        .toArrow()
    )
    if len(totals) > max_rows:
        raise ValueError(f"lang has more than {max_languages} values")
    totals = totals.sort_by([("lang", "ascending"), ("pos", "ascending")])
    prototypes = np.asarray(totals["sum"], dtype=np.float64).reshape(
        -1, encoder.dimensions
    )
    return LanguageModel(
        encoder, tuple(totals["lang"].unique().to_pylist()), prototypes
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language by nearest prototype, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the cosine similarity, clipped at 0; unrelated texts score about 1 / sqrt(dimensions).
    Ties go to the first language. The result is 'und' and 0 if the text is null or has no letters, or if
    the model has no languages. Rows are scored independently, so null and duplicate ids are preserved.
    """
    prototypes_bc = documents.sparkSession.sparkContext.broadcast(
        _normalize_rows(model.prototypes)
    )
    encoder = model.encoder
    labels = np.array([*model.languages, UNDETERMINED], dtype=object)

    def predict_chunk(chunk: pa.RecordBatch) -> list:
        profiles = encoder.bundle(chunk["text"], np.arange(len(chunk)), len(chunk))
        similarities = np.column_stack(
            [
                _normalize_rows(profiles) @ prototypes_bc.value.T,
                np.full(len(chunk), -np.inf),
            ]
        )
        best_idx = np.where(profiles.any(axis=1), similarities.argmax(axis=1), -1)
        return [
            chunk["doc_id"],
            labels[best_idx],
            similarities.max(axis=1).clip(0, 1).round(6),
        ]

    schema = "doc_id long, lang_pred string, score double"
    return map_chunks(
        select_id_and_valid_text(documents), predict_chunk, schema, _PROFILE_CHUNK_BYTES
    )


def _extract_letters(texts: pa.Array) -> Ragged:
    """Extract each text's lowercased letters, collapsing each run of non-letters after a letter to one space."""
    characters = code_points(texts)
    counts = np.bincount(characters.values)
    unique_code_points = np.flatnonzero(counts)
    lowercase_map = np.full(len(counts), _SPACE, np.uint32)
    lowercase_map[unique_code_points] = [
        ord(char.lower()[0]) if char.isalpha() else _SPACE
        for char in map(chr, unique_code_points)
    ]
    letters = lowercase_map.take(characters.values)
    follows_letter = np.roll(letters, 1) != _SPACE
    follows_letter[characters.offsets[:-1][characters.lengths > 0]] = False
    return Ragged(letters, characters.offsets).where(
        follows_letter | (letters != _SPACE)
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=1)
