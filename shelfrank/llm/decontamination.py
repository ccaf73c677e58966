"""Detect benchmark contamination in training documents using spaced seeds, tolerating word substitutions.

A seed is a hash of the words at the 1 positions of a mask (Ma, Tromp and Li, 2002). Benchmark items
and documents are joined on their seeds, and each hit is verified by comparing the surrounding words.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bit_count,
    broadcast,
    col,
    count,
    expr,
    when,
)

from shelfrank.functions.arrays import from_matrix
from shelfrank.llm.documents import (
    select_id_and_text,
    select_id_and_valid_text,
    map_chunks,
    deduplicate_by_doc_id,
)
from shelfrank.llm.expressions import projection_barrier
from shelfrank.llm.hashing import GOLDEN_GAMMA, hash_slices, mix64
from shelfrank.llm.ragged import Ragged, find_words, rows_at, utf8_bytes
from shelfrank.operators.skew import fits_broadcast
from shelfrank.schema import require_columns
from shelfrank.sources.scratch import materialize

_IS_WORD_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
# No-break space, guillemets, and the Unicode block of typographic spaces, dashes and quotes.
_TYPOGRAPHY = r"[\x{A0}«»\x{2000}-\x{206F}]"
_TYPOGRAPHY_LEAD_BYTES = np.array([0xC2, 0xE2], np.uint8)
_SEED_SCHEMA = "doc_id long, position long, seed long, context array<long>"
_FILTER_BITS_PER_SEED = 128
_MAX_FILTER_BITS = 2**28


@dataclass(frozen=True)
class MatchConfig:
    """Defines an overlap as ``window`` words that match a benchmark item with at most ``substitutions`` mismatches.

    The ``masks`` must be lossless: for any placement of the substitutions, some mask must avoid them all.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11101011", "110100111")

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                f"the window must have at most 32 words and more than are substituted: {self}"
            )
        if not all(
            mask.startswith("1") and mask.endswith("1") and set(mask) <= {"0", "1"}
            for mask in self.masks
        ):
            raise ValueError(
                f"a mask is made of 0 and 1, and starts and ends with 1: {self}"
            )
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for positions in combinations(range(self.window), self.substitutions):
            if all(
                shifted_mask & sum(1 << pos for pos in positions)
                for shifted_mask in shifted_masks
            ):
                raise ValueError(f"the masks of {self} would miss some overlaps")

    @property
    def reach(self) -> int:
        """Maximum number of words a window can start before its seed."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return every alignment of a document and a ``benchmark`` item (``item_id``, ``text``) that has an overlap.

    Each row has ``doc_id``, ``item_id``, the ``start`` and ``end`` word offsets of the overlap in the
    document, and ``item_start``. Matching ignores case and punctuation. Positions outside either
    text count as substitutions, so null, empty and too-short texts never match.
    """
    items = require_columns(benchmark, ["item_id", "text"]).selectExpr(
        "item_id AS doc_id", "text"
    )
    item_seeds = map_chunks(
        select_id_and_valid_text(items),
        partial(_extract_seeds, matching, None),
        _SEED_SCHEMA,
    )
    item_seeds = materialize(
        item_seeds.toDF("item_id", "item_position", "seed", "item_context")
    )
    # Almost no corpus seeds have a match, so a size-capped Bloom filter prunes them before the join.
    bloom_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )
    doc_seeds = map_chunks(
        select_id_and_valid_text(documents),
        lambda chunk: _extract_seeds(matching, bloom_filter.value, chunk),
        _SEED_SCHEMA,
    )
    hits = doc_seeds.join(
        broadcast(item_seeds) if fits_broadcast(item_seeds) else item_seeds, "seed"
    )
    return (
        _verify_hits(hits, matching)
        .groupBy(
            "doc_id",
            "item_id",
            (col("position") - col("item_position")).alias("diagonal"),
        )
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .selectExpr(
            "doc_id", "item_id", "start", "end", "start - diagonal AS item_start"
        )
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each ``doc_id`` with a ``contaminated`` flag that is true if ``find_overlaps`` finds a match.

    ``n_overlaps`` is the number of alignments. ``n_words`` and ``item_id`` describe the longest (lowest
    id on ties), and are 0 and null for clean documents. Input is deduplicated with ``deduplicate_by_doc_id``.
    """
    documents = deduplicate_by_doc_id(select_id_and_text(documents))
    longest = expr("min(struct(start - end AS shortfall, item_id))").alias("longest")
    overlap_stats = (
        find_overlaps(documents, benchmark, matching)
        .groupBy("doc_id")
        .agg(count("*").alias("n"), longest)
    )
    return documents.join(overlap_stats, "doc_id", "left").selectExpr(
        "doc_id",
        "n IS NOT NULL AS contaminated",
        "nvl(n, 0) AS n_overlaps",
        "nvl(-longest.shortfall, 0) AS n_words",
        "longest.item_id",
    )


def _hash_words(texts: pa.Array) -> Ragged:
    if np.isin(utf8_bytes(texts).values, _TYPOGRAPHY_LEAD_BYTES, kind="sort").any():
        texts = pc.replace_substring_regex(texts, _TYPOGRAPHY, " ")
    lowercased = utf8_bytes(pc.utf8_lower(texts))
    words = find_words(lowercased, _IS_WORD_BYTE)
    return Ragged(
        hash_slices(lowercased.values, words.starts, words.ends), words.offsets
    )


def _extract_seeds(
    matching: MatchConfig, sieve: np.ndarray | None, chunk: pa.RecordBatch
) -> list:
    """Extract seeds that pass the optional Bloom filter ``sieve``, with context words (null outside the text)."""
    words, parts = _hash_words(chunk["text"]), []
    for mask_idx, mask in enumerate(matching.masks):
        hashes = np.full(max(0, len(words.values) - len(mask) + 1), mask_idx, np.uint64)
        for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
            hashes *= GOLDEN_GAMMA
            hashes += words.values[offset : offset + len(hashes)]
        hashes = mix64(hashes)
        starts = (
            np.arange(len(hashes))
            if sieve is None
            else _probe_bloom_filter(hashes, sieve)
        )
        starts = starts[
            starts + len(mask) <= words.offsets[rows_at(words.offsets, starts) + 1]
        ]
        parts.append((starts, hashes[starts].view(np.int64)))

    starts, seeds = map(np.concatenate, zip(*parts))
    row_idx = rows_at(words.offsets, starts)
    context_idx = starts[:, None] + np.arange(-matching.reach, matching.window)
    out_of_bounds = (context_idx < words.offsets[row_idx, None]) | (
        context_idx >= words.offsets[row_idx + 1, None]
    )
    context = np.ma.masked_array(
        words.values.take(context_idx, mode="clip").view(np.int64), out_of_bounds
    )
    return [
        chunk["doc_id"].take(row_idx),
        starts - words.offsets[row_idx],
        seeds,
        from_matrix(context),
    ]


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of at most 32 MB with one bit per seed half. Saturation costs time but loses no matches."""
    n_bits = min(_MAX_FILTER_BITS, _FILTER_BITS_PER_SEED << seeds.count().bit_length())
    bits = seeds.selectExpr(
        f"explode(array(seed & {n_bits - 1}, shiftright(seed, 32) & {n_bits - 1})) AS bit"
    )
    words = (
        bits.groupBy(expr("bit DIV 64"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_bits // 64, np.int64)
    bloom_filter[np.asarray(words[0])] = words[1]
    return bloom_filter.view(np.uint64)


def _probe_bloom_filter(hashes: np.ndarray, sieve: np.ndarray) -> np.ndarray:
    def is_set(bits: np.ndarray) -> np.ndarray:
        return (
            sieve.take((bits >> 6).view(np.int64) & len(sieve) - 1) >> (bits & 63) & 1
        ).astype(bool)

    candidate_idx = np.flatnonzero(is_set(hashes))
    return candidate_idx[is_set(hashes[candidate_idx] >> 32)]


def _verify_hits(hits: DataFrame, matching: MatchConfig) -> DataFrame:
    """Keep the seed hits that are part of an overlap, and add the ``start`` and ``end`` of the matching words."""
    positions = range(matching.reach + matching.window)
    match_mask = reduce(
        operator.add,
        (
            expr(f"if(context[{n}] = item_context[{n}], {1 << n}L, 0L)")
            for n in positions
        ),
    )
    windows = (
        col("agreeing").bitwiseAND((2**matching.window - 1) << shift)
        for shift in range(matching.reach + 1)
    )
    min_matches = matching.window - matching.substitutions
    accepted = (
        when(bit_count(window) >= min_matches, window).otherwise(0)
        for window in windows
    )
    match_offsets = expr(
        f"filter(sequence(0, {positions[-1]}), place -> getbit(accepted, place) = 1)"
    )
    context_start = col("position") - matching.reach
    return (
        hits.withColumn("agreeing", projection_barrier(match_mask))
        .withColumn("accepted", reduce(lambda a, b: a.bitwiseOR(b), accepted))
        .where("accepted != 0")
        .withColumns(
            {
                "start": context_start + array_min(match_offsets),
                "end": context_start + array_max(match_offsets) + 1,
            }
        )
    )
