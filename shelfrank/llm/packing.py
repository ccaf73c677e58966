"""Pack documents into training sequences with best-fit bin packing (Ding et al., 2024).

The plan is computed from a length histogram (Krell et al., 2021), so its cost and size depend on the
sequence capacity and not on the corpus size. Pieces are then assigned to slots with a join.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
)

from shelfrank.llm.documents import (
    iter_chunks,
    select_id_and_valid_text,
    deduplicate_by_doc_id,
)
from shelfrank.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, row_numbers
from shelfrank.llm.tokenization import TextEncoder, read_tokenizer
from shelfrank.operators.numbering import number_rows
from shelfrank.operators.skew import lookup
from shelfrank.schema import require_columns, require_positive
from shelfrank.sources.scratch import materialize, materialize_scoped
from shelfrank.sources.tables import small_table

_TOKENIZE_CHUNK_BYTES = 2**22
_PIECE_KEY = ("doc_id", "piece")


class Slots(NamedTuple):
    """A block of slots for pieces of one ``length``, starting at the piece ranked ``first_rank``.

    Each of ``n_sequences`` consecutive sequences holds ``per_sequence`` pieces, starting at ``offset``.
    """

    length: int
    first_rank: int
    first_sequence: int
    n_sequences: int
    per_sequence: int
    offset: int


def split_into_pieces(
    documents: DataFrame,
    capacity: int = 2048,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it only if it is longer than ``capacity``.

    Returns ``doc_id``, a zero-based ``piece`` index, its ``start`` in the document, its ``length`` and its
    token ``ids`` as little-endian 32-bit integers. Only the first piece may be shorter than ``capacity``.
    A null or empty text yields one piece containing only ``eos_id``. Documents are deduplicated with
    ``deduplicate_by_doc_id``.
    """
    require_positive(capacity=capacity)
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in iter_chunks(batches, _TOKENIZE_CHUNK_BYTES):
            encoder = encoder or TextEncoder(tokenizer.value)
            yield _build_piece_batch(
                chunk["doc_id"], encoder.encode(chunk["text"]), capacity, eos_id
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return deduplicate_by_doc_id(select_id_and_valid_text(documents)).mapInArrow(
        tokenize_and_split, schema
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Run best-fit decreasing on a length histogram, placing each piece where it leaves the least free space.

    Consecutive sequences with the same layout are processed as one run. The best-fit sequence for a
    piece is also the best fit for the next piece of that length, so it is assigned as many as will fit.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be between 1 and {capacity}")
    plan, n_allocated = [], 0
    open_runs: list[tuple[int, int, int]] = []
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < count:
            best_fit_idx = bisect_left(open_runs, (length,))
            if best_fit_idx < len(open_runs):
                free_space, first_seq, n_open = open_runs.pop(best_fit_idx)
            else:
                free_space = capacity
                first_seq = n_allocated
                n_open = -((n_placed - count) // (capacity // length))
                n_allocated += n_open
            per_seq = min(free_space // length, count - n_placed)
            n_used = min(n_open, (count - n_placed) // per_seq)
            plan.append(
                Slots(
                    length, n_placed, first_seq, n_used, per_seq, capacity - free_space
                )
            )
            n_placed += n_used * per_seq
            for run in (free_space - per_seq * length, first_seq, n_used), (
                free_space,
                first_seq + n_used,
                n_open - n_used,
            ):
                if run[0] and run[2]:
                    insort(open_runs, run)
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, replacing columns of those names.

    ``pieces`` has one row per ``doc_id`` and ``piece``, with a ``length``. Sequences have no gaps.
    Pieces of equal length are assigned in key order, so the result doesn't depend on partitioning.
    """
    spark = pieces.sparkSession
    pieces = materialize(
        require_columns(pieces, [*_PIECE_KEY, "length"]).drop("sequence_id", "offset")
    )
    plan = sorted(
        plan_slots(dict(pieces.groupBy("length").count().collect()), capacity)
    )

    def assign_slots() -> DataFrame:
        # Ranking globally across all lengths takes one range sort, which splits skewed lengths across partitions.
        ranked = number_rows(
            pieces.select(*_PIECE_KEY, "length"), "rank", ["length", *_PIECE_KEY]
        )
        first_ranks = accumulate(
            (slots.n_sequences * slots.per_sequence for slots in plan), initial=0
        )
        rows = [
            slots._replace(first_rank=first_rank)
            for slots, first_rank in zip(plan, first_ranks)
        ]
        slots = small_table(
            spark, rows, ", ".join(f"{name} long" for name in Slots._fields)
        )
        return (
            ranked.join(broadcast(slots), "length")
            .withColumn("slot", col("rank") - col("first_rank"))
            .where("slot >= 0 AND slot < n_sequences * per_sequence")
            .selectExpr(
                *_PIECE_KEY,
                "first_sequence + slot DIV per_sequence AS sequence_id",
                "offset + slot % per_sequence * length AS offset",
            )
        )

    return lookup(pieces, materialize_scoped(spark, assign_slots), _PIECE_KEY)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its token ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part)).alias(
        "ids"
    )
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        ids,
        expr("parts.doc_id AS doc_ids"),
        expr("parts.offset AS offsets"),
    )


def _build_piece_batch(
    doc_ids: pa.Array, tokens: Ragged, capacity: int, eos_id: int
) -> pa.RecordBatch:
    ids = np.insert(tokens.values, tokens.offsets[1:], eos_id)
    n_pieces = tokens.lengths // capacity + 1
    row = row_numbers(n_pieces)
    piece = concat_ranges(0, n_pieces)
    first_length = tokens.lengths[row] % capacity + 1
    length = np.where(piece == 0, first_length, capacity)
    start = first_length + piece * capacity - length
    serialized_ids = (
        Ragged(ids, lengths_to_offsets(length)).to_binary().cast(pa.binary())
    )
    columns = [doc_ids.take(row), piece.astype(np.int32), start, length, serialized_ids]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
