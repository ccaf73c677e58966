"""Deduplicate passages across documents using Rabin-Karp hashes of word windows."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.llm.documents import (
    select_id_and_valid_text,
    map_chunks,
    deduplicate_by_doc_id,
)
from shelfrank.llm.hashing import hash_slices, mix64, rabin_karp
from shelfrank.llm.occurrences import (
    Occurrences,
    count_occurrences,
    decode_position_masks,
    collect_position_masks,
)
from shelfrank.llm.ragged import (
    Ragged,
    coverage_mask,
    find_words,
    concat_ranges,
    row_numbers,
    utf8_bytes,
)
from shelfrank.llm.spans import SPANS_TYPE, Spans
from shelfrank.operators.skew import lookup
from shelfrank.schema import require_positive
from shelfrank.sources.scratch import materialize, releasing_shuffles

# Two unrelated odd bases give two independent hashes per window.
_BASES = 0xD1342543DE82EF95, 0xAF251AF3B0F025B5


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Returns one row per document with ``doc_id``, the remaining ``text``, the original ``n_words``,
    ``n_removed`` and the merged ``removed`` spans as word offsets. A passage is removed together
    with its trailing whitespace.

    Words are compared without normalization, and windows are matched against the original input.
    Repeats within a single document are preserved, as are null, empty and short texts. Input is
    deduplicated with ``deduplicate_by_doc_id``.

    Two windows are treated as equal if one hash assigns them to the same shuffle partition and a
    second matches in all 64 bits, so a window's false positive probability is its partition size / 2^64.
    """
    require_positive(window=window)
    documents = deduplicate_by_doc_id(select_id_and_valid_text(documents))
    with releasing_shuffles(documents.sparkSession):
        duplicates = count_occurrences(documents, partial(_hash_windows, window)).where(
            "is_repeat"
        )
        position_masks = materialize(collect_position_masks(duplicates))
    schema = (
        f"doc_id long, text string, n_words long, n_removed long, removed {SPANS_TYPE}"
    )
    return map_chunks(
        lookup(documents, position_masks, "doc_id", "left"),
        partial(_remove_windows, window),
        schema,
    )


def _hash_windows(window: int, texts: Ragged) -> Occurrences:
    words = find_words(texts)
    word_hashes = hash_slices(texts.values, words.starts, words.ends)
    n_windows = np.maximum(np.diff(words.offsets) - window + 1, 0)
    window_starts = concat_ranges(words.offsets[:-1], n_windows)
    match_hash, partition_hash = (
        rabin_karp(word_hashes, window, base)[window_starts] for base in _BASES
    )
    return Occurrences(
        row_numbers(n_windows),
        concat_ranges(0, n_windows),
        match_hash,
        mix64(partition_hash),
    )


def _remove_windows(window: int, chunk: pa.RecordBatch) -> list:
    texts = utf8_bytes(chunk["text"])
    words = find_words(texts)
    rows, window_starts = decode_position_masks(chunk["marks"])
    removed = Spans(rows, window_starts, window_starts + window).merged()

    word_starts = np.append(words.starts, len(texts.values))
    row_offset = words.offsets[removed.row]
    byte_ends = np.minimum(
        word_starts[row_offset + removed.end], texts.offsets[removed.row + 1]
    )
    cleaned = texts.where(
        ~coverage_mask(
            len(texts.values), word_starts[row_offset + removed.start], byte_ends
        )
    )
    counts = np.diff(words.offsets), removed.total_lengths(len(chunk))
    return [chunk["doc_id"], cleaned.to_binary(), *counts, removed.to_lists(len(chunk))]
