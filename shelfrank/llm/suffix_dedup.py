"""Exact byte-level substring deduplication across documents using suffix arrays.

A single suffix array over the corpus would shuffle many bytes per byte of text. Instead, suffixes
are partitioned first so that equal substrings are co-located:

1. A substring's *anchor* is its minimizer: the minimum hash among its n-grams of about half its
   length. Equal substrings share an anchor, and adjacent ones usually do too; such a run is a *fragment*.
2. Spark counts the anchors, including only one copy of identical documents. A fragment whose anchor
   occurs in no other document can't contain a duplicate, so it is not shuffled.
3. The remaining fragments are shuffled by anchor. To avoid skew, substrings with a hot anchor are
   shuffled individually, keyed by a hash of all their bytes.
4. Each task sorts the suffixes of one bounded shard of fragments at a time and compares adjacent ones.

Anchors only determine partitioning. Substring equality is always checked on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, struct

from shelfrank.llm.documents import (
    iter_chunks,
    flat_map_chunks,
    select_id_and_text,
    map_chunks,
    deduplicate_by_doc_id,
    exclude_documents,
)
from shelfrank.llm.expressions import aggregate_by_key
from shelfrank.llm.hashing import (
    GOLDEN_GAMMA,
    sliding_64bit_words,
    hash_slices,
    mix64,
    sliding_minimum,
)
from shelfrank.llm.occurrences import (
    Occurrences,
    count_occurrences,
    decode_position_masks,
    collect_position_masks,
)
from shelfrank.llm.ragged import (
    Ragged,
    run_start_mask,
    coverage_mask,
    lengths_to_offsets,
    concat_ranges,
    row_numbers,
    rows_at,
    utf8_bytes,
)
from shelfrank.llm.spans import SPANS_TYPE, Spans
from shelfrank.llm.suffix_array import SuffixSorter
from shelfrank.operators.skew import lookup
from shelfrank.schema import require_positive
from shelfrank.sources.scratch import (
    materialize,
    materialize_scoped,
    releasing_shuffles,
)

_FRAGMENT_SCHEMA = "route long, doc_id long, start long, size long, content binary"
_HASH_BATCH_SIZE = 2**15
_SUFFIXES_PER_BUCKET = 2**15
# A periodic text forms one arbitrarily long fragment, so fragments are split across rows for the shuffle.
_MAX_STRINGS_PER_ROW = 128
_ROWS_PER_BATCH = 2**13


class _Fragments(NamedTuple):
    """Runs of ``n_strings`` substrings sharing an ``anchor`` in text ``row``, at byte offset ``start`` of the chunk."""

    row: np.ndarray
    start: np.ndarray
    n_strings: np.ndarray
    anchor: np.ndarray


def remove_repeated_bytes(
    documents: DataFrame,
    length: int = 50,
    shard_bytes: int = 2**20,
    crowded: int = 2**14,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns one row per document with ``doc_id``, the ``kept`` bytes, the original ``n_bytes``,
    ``n_removed`` and the merged ``removed`` spans. ``kept`` is binary because a span boundary may
    split a multibyte character.

    Substrings never cross document boundaries and are matched against the original input. Repeats
    within a single document are preserved, as are null, empty and short texts. Input is deduplicated
    with ``deduplicate_by_doc_id``. ``shard_bytes`` and ``crowded``, the count above which an anchor
    is treated as a hot key, bound task memory and don't affect the result.
    """
    require_positive(length=length, shard_bytes=shard_bytes, crowded=crowded)
    spark = documents.sparkSession
    documents = deduplicate_by_doc_id(select_id_and_text(documents))

    def find_duplicate_spans() -> DataFrame:
        exact_duplicates = materialize(_find_exact_duplicate_spans(documents, length))
        position_masks = materialize_scoped(
            spark,
            lambda: _mark_shared_fragments(
                exclude_documents(documents, exact_duplicates), length, crowded
            ),
        )
        fragments = flat_map_chunks(
            documents.join(position_masks, "doc_id"),
            partial(_extract_fragments, length),
            _FRAGMENT_SCHEMA,
        )
        ordered = fragments.repartition("route").sortWithinPartitions("route", "doc_id")
        spans = ordered.mapInArrow(
            partial(_search_shards, length, shard_bytes),
            "doc_id long, start long, end long",
        )
        spans_by_doc = (
            spans.unionByName(exact_duplicates).repartition("doc_id").groupBy("doc_id")
        )
        return spans_by_doc.agg(collect_list(struct("start", "end")).alias("spans"))

    with releasing_shuffles(spark):
        duplicate_spans = materialize_scoped(spark, find_duplicate_spans)
    schema = (
        f"doc_id long, kept binary, n_bytes long, n_removed long, removed {SPANS_TYPE}"
    )
    return map_chunks(
        documents.join(duplicate_spans, "doc_id", "left"), _remove_spans, schema
    )


def _find_exact_duplicate_spans(documents: DataFrame, length: int) -> DataFrame:
    """Return a full-text span for each document of at least ``length`` bytes whose SHA-256 matches an earlier one."""
    digests = documents.selectExpr(
        "doc_id",
        "unhex(sha2(text, 256)) AS digest",
        "bigint(octet_length(text)) AS end",
    )
    digests = materialize(digests.where(col("end") >= length))
    with_first_id = digests.join(
        aggregate_by_key(digests, "digest", F.min("doc_id").alias("first")), "digest"
    )
    return with_first_id.where("doc_id > first").selectExpr(
        "doc_id", "0L AS start", "end"
    )


def _mark_shared_fragments(
    documents: DataFrame, length: int, crowded: int
) -> DataFrame:
    """Mark the fragments whose anchor occurs in more than one document."""
    shared = materialize(
        count_occurrences(documents, partial(_find_anchor_occurrences, length)).drop(
            "is_repeat"
        )
    )
    hot_anchors = materialize(
        shared.where(col("total") > crowded)
        .select("hash", lit(1).alias("crowded"))
        .distinct()
    )
    # Encode each position as twice the fragment's index within its text, plus one if its anchor is hot.
    positions = lookup(shared, hot_anchors, "hash", "left").selectExpr(
        "doc_id", "2L * position + nvl(crowded, 0) AS position"
    )
    return collect_position_masks(positions)


def _compute_anchor_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the anchor of every substring of ``length`` bytes."""
    n_words = max(1, length // 16)
    gram_size = min(length, 8 * n_words)
    word_hashes = mix64(sliding_64bit_words(data) << 8 * max(0, 8 - gram_size))
    n_grams = len(data) - gram_size + 1
    hashes = word_hashes[:n_grams]
    for offset in range(8, gram_size, 8):
        hashes = hashes * GOLDEN_GAMMA + word_hashes[offset : offset + n_grams]
    return sliding_minimum(hashes, length - gram_size + 1)


def _find_fragments(texts: Ragged, length: int) -> _Fragments:
    """Group each text's substrings into fragments. Fragment boundaries depend only on that text."""
    n_positions = max(0, len(texts.values) - length + 1)
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for offset in range(0, n_positions, _HASH_BATCH_SIZE):
        hashes = _compute_anchor_hashes(
            texts.values[offset : offset + _HASH_BATCH_SIZE + length - 1], length
        )
        is_start = run_start_mask(hashes)
        is_start[
            texts.offsets[
                slice(*np.searchsorted(texts.offsets, [offset, offset + len(hashes)]))
            ]
            - offset
        ] = True
        starts.append(offset + np.flatnonzero(is_start))
        anchors.append(hashes[starts[-1] - offset])
    start, anchor = np.concatenate(starts), np.concatenate(anchors)
    row = rows_at(texts.offsets, start)
    is_new_fragment = run_start_mask(anchor) | run_start_mask(row)
    row, start, anchor = (
        row[is_new_fragment],
        start[is_new_fragment],
        anchor[is_new_fragment],
    )
    n_strings = np.minimum(
        np.diff(start, append=n_positions), texts.offsets[row + 1] - length + 1 - start
    )
    return _Fragments(
        *(column[n_strings > 0] for column in (row, start, n_strings, mix64(anchor)))
    )


def _find_anchor_occurrences(length: int, texts: Ragged) -> Occurrences:
    fragments = _find_fragments(texts, length)
    return Occurrences(
        fragments.row,
        concat_ranges(0, np.bincount(fragments.row)),
        fragments.anchor,
        fragments.anchor,
    )


def _extract_fragments(length: int, chunk: pa.RecordBatch) -> Iterator[list]:
    """Yield marked fragments and their shuffle keys. Copies of an earlier document's get salted keys and no content."""
    texts = utf8_bytes(chunk["text"])
    for parts, is_hot in _split_marked_fragments(
        _find_fragments(texts, length), chunk["marks"]
    ):
        start = parts.start
        size = parts.n_strings + length - 1
        shuffle_key = parts.anchor
        shuffle_key[is_hot] = hash_slices(
            texts.values, start[is_hot], start[is_hot] + length
        )
        doc_id = np.asarray(chunk["doc_id"])[parts.row]
        content = Ragged(
            texts.values[concat_ranges(start, size)], lengths_to_offsets(size)
        ).to_binary()
        is_duplicate = doc_id > _min_per_group(
            np.asarray(content.dictionary_encode().indices), doc_id
        )
        shuffle_key[is_duplicate] += mix64(doc_id[is_duplicate].view(np.uint64))
        content = pc.if_else(is_duplicate, pa.scalar(b"", content.type), content)
        yield [
            shuffle_key.view(np.int64),
            doc_id,
            start - texts.offsets[parts.row],
            size,
            content,
        ]


def _split_marked_fragments(
    fragments: _Fragments, position_masks: pa.Array
) -> Iterator[tuple[_Fragments, np.ndarray]]:
    """Split marked fragments into parts, one per shuffle row, and yield them in batches with a hot-anchor mask."""
    row, encoded_positions = decode_position_masks(position_masks)
    marked_indices = np.searchsorted(fragments.row, row) + encoded_positions // 2
    anchor_order = np.argsort(fragments.anchor[marked_indices])
    marked_indices, is_hot = (
        marked_indices[anchor_order],
        encoded_positions[anchor_order] % 2 == 1,
    )
    strings_per_part = np.where(is_hot, 1, _MAX_STRINGS_PER_ROW)
    part_offsets = lengths_to_offsets(
        -(-fragments.n_strings[marked_indices] // strings_per_part)
    )
    for batch_start in range(0, part_offsets[-1], _ROWS_PER_BATCH):
        part_ids = np.arange(
            batch_start, min(batch_start + _ROWS_PER_BATCH, part_offsets[-1])
        )
        parent_ids = rows_at(part_offsets, part_ids)
        parents = _Fragments(
            *(column[marked_indices[parent_ids]] for column in fragments)
        )
        relative_starts = (part_ids - part_offsets[parent_ids]) * strings_per_part[
            parent_ids
        ]
        n_strings = np.minimum(
            parents.n_strings - relative_starts, strings_per_part[parent_ids]
        )
        yield parents._replace(
            start=parents.start + relative_starts, n_strings=n_strings
        ), is_hot[parent_ids]


def _min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    group_min = np.full(len(values) + 1, np.iinfo(np.int64).max)
    np.minimum.at(group_min, group_ids, values)
    return group_min[group_ids]


def _search_shards(
    length: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find duplicate spans in fragments sorted by ``route`` and ``doc_id``, one shard at a time.

    A shard's last ``route`` may continue in the next shard, so its distinct fragments are carried over.
    """
    carryover = []
    for chunk in iter_chunks(batches, shard_bytes, "content", row_bytes=0):
        shard = pa.concat_batches([*carryover, chunk])
        yield _search_shard(shard, length)
        last_group = shard.filter(pc.equal(shard["route"], shard["route"][-1]))
        carryover = [
            last_group.take(
                np.unique(
                    last_group["content"].dictionary_encode().indices, return_index=True
                )[1]
            )
        ]


def _search_shard(shard: pa.RecordBatch, length: int) -> pa.RecordBatch:
    text = utf8_bytes(shard["content"])
    doc_id = np.asarray(shard["doc_id"])
    fragment_ids = row_numbers(text.lengths)
    sorter = SuffixSorter(text.values)
    substring_starts = concat_ranges(
        text.offsets[:-1], np.maximum(text.lengths - length + 1, 0)
    )
    is_duplicate = np.zeros(len(text.values), dtype=bool)
    for suffixes in sorter.sorted_buckets(
        substring_starts, _SUFFIXES_PER_BUCKET, length
    ):
        run_ids = np.cumsum(
            np.append(False, ~sorter.agree(suffixes[:-1], suffixes[1:], length))
        )
        suffix_doc_ids = doc_id[fragment_ids[suffixes]]
        is_duplicate[suffixes] = suffix_doc_ids > _min_per_group(
            run_ids, suffix_doc_ids
        )

    duplicate_starts = np.flatnonzero(is_duplicate)
    relative_starts = duplicate_starts - text.offsets[fragment_ids[duplicate_starts]]
    matched_spans = Spans(
        fragment_ids[duplicate_starts], relative_starts, relative_starts + length
    ).merged()
    duplicate_rows = np.flatnonzero(text.lengths == 0)
    full_spans = Spans(
        duplicate_rows,
        np.zeros_like(duplicate_rows),
        np.asarray(shard["size"])[duplicate_rows],
    )
    fragment, start, end = map(np.concatenate, zip(matched_spans, full_spans))
    offset = np.asarray(shard["start"])[fragment]
    return pa.record_batch(
        [doc_id[fragment], offset + start, offset + end], ["doc_id", "start", "end"]
    )


def _remove_spans(chunk: pa.RecordBatch) -> list:
    texts = utf8_bytes(chunk["text"])
    spans = chunk["spans"]
    removed = Spans(
        *map(np.asarray, (pc.list_parent_indices(spans), *spans.flatten().flatten()))
    ).merged()
    row_offset = texts.offsets[removed.row]
    cleaned = texts.where(
        ~coverage_mask(
            len(texts.values), row_offset + removed.start, row_offset + removed.end
        )
    )
    counts = texts.lengths, removed.total_lengths(len(chunk))
    return [chunk["doc_id"], cleaned.to_binary(), *counts, removed.to_lists(len(chunk))]
