"""Exact item-item co-occurrence, computed directly from the ratings.

A user with n liked items produces n^2 item pairs, too many to materialize as rows. Instead, items are
partitioned into blocks of a few million likes, and each block is shuffled as one compressed value.
Each pair of blocks forms a tile. A task counts only the item pairs that occur in its tile, in bounded
batches, and keeps the top k per item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, greatest, least, lit, sequence

from shelfrank.functions.arrays import from_bytes, serialize_table, to_lists
from shelfrank.operators.activity import count_rows_per_id
from shelfrank.operators.numbering import number_rows
from shelfrank.operators.skew import lookup, lookup_each
from shelfrank.schema import BOOKS, Roles, filter_not_null, require_positive
from shelfrank.sources.scratch import (
    materialize,
    materialize_scoped,
    releasing_shuffles,
)

_LIKES_PER_BLOCK = 2**22
_FEWEST_LIKES_PER_BLOCK = 2**15
_TILES_PER_CORE = 3
_PAIRS_AT_ONCE = 2**17
_MOST_SKIPPED_USERS = 8
_PACKS = "block int, pack binary"
_NEIGHBOURS = "number long, place int, other long, n_shared long, similarity double"


def find_cooccurring_items(
    likes: DataFrame,
    k: int = 10,
    min_shared: int = 2,
    block_size: int | None = None,
    roles: Roles = BOOKS,
) -> DataFrame:
    """Return each item's ``k`` most similar items among those with at least ``min_shared`` users in common.

    ``similarity`` is the Jaccard index: ``n_shared`` divided by the number of users who like either item.
    Ties go to the lower id. Likes are deduplicated, and every user counts, however many items they like.
    Blocks are sized by like count and top-k output size, and hold at most ``block_size`` items if set.
    """
    require_positive(
        k=k, min_shared=min_shared, block_size=1 if block_size is None else block_size
    )
    spark = likes.sparkSession
    n_cores = likes.sparkSession.sparkContext.defaultParallelism

    def compute_neighbours() -> DataFrame:
        pairs = materialize(
            filter_not_null(likes, *roles.pair)
            .select(*roles.pair)
            .toDF("user", "item")
            .distinct()
        )
        items = number_rows(
            count_rows_per_id(pairs, "item").where(col("n_rows") >= min_shared),
            "number",
            ["item"],
        )
        n_items, n_likes = items.selectExpr(
            "count(*)", "nvl(sum(n_rows), 0)"
        ).collect()[0]
        n_blocks = max(
            1 + n_likes // _LIKES_PER_BLOCK,
            math.ceil(n_items / (block_size or math.ceil(_LIKES_PER_BLOCK / k))),
            min(
                math.isqrt(2 * _TILES_PER_CORE * n_cores),
                n_likes // _FEWEST_LIKES_PER_BLOCK,
            ),
        )
        heavy_users = (
            count_rows_per_id(pairs, "user")
            .orderBy(desc("n_rows"))
            .take(min(min_shared - 1, _MOST_SKIPPED_USERS))
        )

        assigned = lookup(pairs, items.drop("n_rows"), "item").selectExpr(
            "user",
            f"int(number % {n_blocks}) AS block",
            f"int(number DIV {n_blocks}) AS slot",
        )
        packs = (
            assigned.repartitionById(n_blocks, "block")
            .groupBy("block")
            .applyInArrow(_pack_likes, _PACKS)
        )
        tiles = _packs_by_tile(materialize(packs, wide_rows=True), n_blocks).groupBy(
            "tile"
        )

        def score_tile(blocks: pa.Table) -> pa.Table:
            return _top_k_per_tile(
                blocks, [row.user for row in heavy_users], n_blocks, k, min_shared
            )

        def merge_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _merge_block_top_k(batches, n_blocks, k)

        candidates = tiles.applyInArrow(score_tile, _PACKS).repartitionById(
            n_blocks, "block"
        )
        top_k = candidates.groupBy("block").applyInArrow(merge_block, _NEIGHBOURS)
        id_lookups = {
            "number": items.select("number", "item"),
            "other": items.select("number", "item").toDF("other", "id"),
        }
        neighbours = lookup_each(materialize(top_k), id_lookups).select(
            "item", "place", "id", "n_shared", "similarity"
        )
        return neighbours.withColumnsRenamed(
            {"item": roles.item, "id": f"other_{roles.item}"}
        )

    with releasing_shuffles(spark):
        return materialize_scoped(spark, compute_neighbours)


def _pack_likes(likes: pa.Table) -> pa.Table:
    """Serialize a block's likes into one compressed value, with a list of item ``slots`` per user."""
    sorted_likes = (
        likes.select(["user", "slot"])
        .sort_by([("user", "ascending"), ("slot", "ascending")])
        .combine_chunks()
    )
    users, sizes = pc.value_counts(sorted_likes["user"]).flatten()
    slots_by_user = pa.table(
        {
            "user": users,
            "slots": to_lists(sorted_likes["slot"].chunk(0), np.asarray(sizes)),
        }
    )
    return pa.table(
        {"block": likes["block"][:1], "pack": [serialize_table(slots_by_user, "zstd")]}
    )


def _packs_by_tile(packs: DataFrame, n_blocks: int) -> DataFrame:
    """Replicate each block to every ``tile`` it belongs to, with one partition per tile."""
    replicated = packs.withColumn("other", explode(sequence(lit(0), lit(n_blocks - 1))))
    replicated = replicated.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )
    tiles = replicated.selectExpr(
        "int(high * (high + 1L) DIV 2 + low) AS tile", "block", "pack"
    )
    return tiles.repartitionById(math.comb(n_blocks + 1, 2), "tile")


class _Block:
    """The likes of one block, grouped by user.

    Fewer than ``min_shared`` users can't make two items neighbours on their own, so pairs are never
    enumerated for that many ``skipped`` users. Instead, each sets a bit in the ``marks`` bitmask of the
    items they like, and is added to the counts of pairs generated by other users.
    """

    def __init__(self, number: int, pack: pa.Table, skipped: Sequence):
        slot_lists = pack["slots"].combine_chunks()
        self.number = number
        self.users = pack["user"].combine_chunks()
        self.slots = np.asarray(slot_lists.values)
        self.starts = np.asarray(slot_lists.offsets)
        self.sizes, self.fans = np.diff(self.starts), np.bincount(self.slots).astype(
            np.int32
        )
        self.marks = np.zeros(len(self.fans), np.uint8)
        self.is_listed = np.ones(len(pack), bool)
        for bit, user in enumerate(skipped):
            if (user_idx := self.users.index(user).as_py()) >= 0:
                self.marks[
                    self.slots[self.starts[user_idx] : self.starts[user_idx + 1]]
                ] |= (1 << bit)
                self.is_listed[user_idx] = False

    def shared_with(
        self, other: _Block, min_shared: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sorted (slot, other slot, count) arrays for pairs with at least ``min_shared`` users, batched by slot."""
        other_user_idx = np.asarray(pc.index_in(self.users, other.users).fill_null(-1))
        other_user_idx = np.repeat(
            np.where(self.is_listed, other_user_idx, -1), self.sizes
        )
        rows = self.slots[other_user_idx >= 0]
        other_user_idx = other_user_idx[other_user_idx >= 0]
        order = np.argsort(rows)
        rows = rows[order]
        other_user_idx = other_user_idx[order]

        # Each pair is encoded as a 32-bit key, which also limits how many of this block's slots a batch can span.
        column_bits = len(other.fans).bit_length()
        pair_counts = np.bincount(rows, other.sizes[other_user_idx])
        batch_ids = (np.cumsum(pair_counts) - pair_counts) // _PAIRS_AT_ONCE + (
            np.arange(len(pair_counts)) >> (31 - column_bits)
        )
        batch_starts = np.searchsorted(
            rows, np.flatnonzero(np.diff(batch_ids, prepend=-1))
        )
        for start, end in pairwise(np.unique([*batch_starts, len(rows)])):
            offsets = other.starts[other_user_idx[start:end]]
            sizes = other.sizes[other_user_idx[start:end]]
            pair_keys = other.slots[
                np.arange(sizes.sum())
                + np.repeat(offsets - np.cumsum(sizes) + sizes, sizes)
            ]
            pair_keys |= np.repeat(
                (rows[start:end] - rows[start]) << column_bits, sizes
            )
            pair_keys.sort()
            run_bounds = np.flatnonzero(
                np.concatenate([[True], pair_keys[1:] != pair_keys[:-1], [True]])
            )
            pair_keys = pair_keys[run_bounds[:-1]]
            row = (pair_keys >> column_bits) + rows[start]
            column = pair_keys & (2**column_bits - 1)
            n_shared = np.diff(run_bounds) + np.bitwise_count(
                self.marks.take(row) & other.marks.take(column)
            )
            valid_idx = np.flatnonzero(
                (n_shared >= min_shared) & ((row != column) | (other is not self))
            )
            yield row[valid_idx], column[valid_idx], n_shared[valid_idx].astype(
                np.int32
            )


def _top_k_per_tile(
    packs: pa.Table, skipped: Sequence, n_blocks: int, k: int, min_shared: int
) -> pa.Table:
    """For each block in a tile, serialize its items' top ``k`` neighbours from the other block."""
    blocks = [
        _Block(block.as_py(), from_bytes(pack), skipped)
        for block, pack in zip(packs["block"], packs["pack"])
    ]
    results = []
    for source, other in zip(blocks, blocks[::-1]):
        top_k_tables = []
        for row, column, n_shared in source.shared_with(other, min_shared):
            n_union = source.fans.take(row) - n_shared + other.fans.take(column)
            top_idx, _ = _top_k_per_row(row, column, n_shared / n_union, k)
            columns = [
                row[top_idx],
                column[top_idx].astype(np.int64) * n_blocks + other.number,
                n_shared[top_idx],
                n_union[top_idx],
            ]
            top_k_tables.append(
                pa.table(columns, ["slot", "other", "shared", "either"])
            )
        if top_k_tables:
            results.append(
                {
                    "block": source.number,
                    "pack": serialize_table(
                        pa.concat_tables(top_k_tables).combine_chunks(), "zstd"
                    ),
                }
            )
    return pa.Table.from_pylist(
        results, pa.schema({"block": pa.int32(), "pack": pa.binary()})
    )


def _merge_block_top_k(
    batches: Iterator[pa.RecordBatch], n_blocks: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Merge a block's partial top-k results, one tile at a time."""
    running_top_k = []
    for batch in batches:
        for pack in batch["pack"]:
            candidates = pa.concat_tables([*running_top_k, from_bytes(pack)])
            order = np.argsort(candidates["slot"], kind="stable")
            slot, other, n_shared, n_union = (
                np.asarray(column)[order] for column in candidates.columns
            )
            top_idx, ranks = _top_k_per_row(slot, other, n_shared / n_union, k)
            running_top_k = [candidates.take(order[top_idx])]
    item_idx = slot[top_idx].astype(np.int64) * n_blocks + batch["block"][0].as_py()
    n_shared = n_shared[top_idx].astype(np.int64)
    columns = [
        item_idx,
        ranks.astype(np.int32),
        other[top_idx],
        n_shared,
        n_shared / n_union[top_idx],
    ]
    yield from pa.table(
        columns, ["number", "place", "other", "n_shared", "similarity"]
    ).to_batches(_PAIRS_AT_ONCE)


def _top_k_per_row(
    row: np.ndarray, other: np.ndarray, similarity: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` indices and ranks, given entries sorted by ``row``. Ties go to the lower ``other``."""
    row_starts = np.flatnonzero(np.diff(row, prepend=np.int32(-1)))
    sizes = np.diff(row_starts, append=len(row))
    # The smallest of a row's k segment maxima is a lower bound on its k-th best score, so most entries skip the sort.
    lower_bounds = np.zeros(len(row_starts))
    if len(row) > 2 * k * len(row_starts):
        segment_starts = row_starts[:, None] + sizes[:, None] * np.arange(k) // k
        lower_bounds = (
            np.maximum.reduceat(similarity, segment_starts.ravel())
            .reshape(-1, k)
            .min(axis=1)
        )
    idx = np.flatnonzero(similarity >= np.repeat(lower_bounds, sizes))
    idx = idx[np.lexsort([other[idx], -similarity[idx], row[idx]])]
    ranks = np.arange(1, len(idx) + 1) - np.searchsorted(row[idx], row[idx])
    return idx[ranks <= k], ranks[ranks <= k]
