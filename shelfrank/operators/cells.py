"""An index that partitions item vectors into cells of bounded size, so a query can prune most of them."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, shiftrightunsigned, xxhash64

from shelfrank.functions.arrays import serialize_table, to_matrix
from shelfrank.functions.boxes import BoundingBoxes, PartitionTree, normalize_with_norms
from shelfrank.operators.numbering import number_rows, number_rows_within_group
from shelfrank.operators.skew import broadcast_value
from shelfrank.sources.scratch import materialize

_SAMPLED_VALUES = 2**22
_SAMPLED_PER_LEAF = 64
_VALUES_PER_PAGE = 2**21
_BOUNDS_AT_ONCE = 2**16


class Page(NamedTuple):
    """A page of the index directory: block or cell ids (``blocks``, ascending) and their bounding ``boxes``."""

    blocks: np.ndarray
    boxes: BoundingBoxes

    def visits(
        self, queries: pa.RecordBatch, probe_range: slice, stretch: float
    ) -> Iterator[pa.RecordBatch]:
        """Pair each query with every ``block`` ranked within ``probe_range`` whose upper bound is at least its ``floor``.

        Blocks are ranked per query by descending bound. The ranking ignores the floor, so a later round can resume it.
        """
        batch_size = max(1, _BOUNDS_AT_ONCE // len(self.blocks))
        for offset in range(0, len(queries), batch_size):
            batch = queries.slice(offset, batch_size)
            bounds = self.boxes.bounds(to_matrix(batch["features"]), stretch)
            candidates = np.argsort(-bounds, axis=1, kind="stable")[:, probe_range]
            query_idx, probe_idx = np.nonzero(
                np.take_along_axis(bounds, candidates, axis=1)
                >= np.asarray(batch["floor"])[:, None]
            )
            yield batch.take(query_idx).append_column(
                "block", pa.array(self.blocks[candidates[query_idx, probe_idx]])
            )


class CellIndex:
    """A vector index whose ``members`` table assigns each item to a ``cell`` of at most ``cell_size`` items.

    Up to ``cells_per_block`` neighbouring cells form a ``block``, which is searched by a single task.
    The task reads them from ``packs``, which holds one serialized value per cell.

    A partition tree is fitted to a sample of at most 2^22 values, and every item is assigned to a leaf.
    Oversized leaves are split by vector norm, so the number of cells grows with the data. The sample
    affects how much a search can prune, but never the results of an exact search.
    """

    def __init__(
        self,
        items: DataFrame,
        n_items: int,
        rank: int,
        cell_size: int,
        cells_per_block: int = 1,
    ):
        n_leaves = 2 * math.ceil(n_items / cell_size)
        sample_size = max(2, min(n_leaves * _SAMPLED_PER_LEAF, _SAMPLED_VALUES // rank))
        sample = to_matrix(
            bounded_sample(items, n_items, sample_size).toArrow()["features"]
        )
        tree = PartitionTree.fit(sample, min(n_leaves, len(sample)).bit_length() - 1)

        with broadcast_value(items.sparkSession, tree) as broadcast_tree:

            def assign_leaves(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    vectors = to_matrix(batch["features"])
                    new_cols = [
                        broadcast_tree.value.leaves(vectors),
                        np.linalg.norm(vectors, axis=1),
                    ]
                    yield pa.record_batch(
                        [*batch.columns, *new_cols],
                        [*batch.column_names, "leaf", "length"],
                    )

            assigned = materialize(
                items.mapInArrow(
                    assign_leaves, f"{items.schema.toDDL()}, leaf long, length double"
                )
            )

        ranked = number_rows_within_group(
            assigned, "place", "leaf", [desc("length"), "item"]
        )
        # Leaves in the same block have a common ancestor, and each contributes up to two cells.
        cells_per_leaf = min(2, cells_per_block)
        ancestor_levels = (cells_per_block // cells_per_leaf).bit_length() - 1
        cell_expr = f"shiftleft(leaf, 32) + (place - 1) DIV {cell_size} AS cell"
        block_expr = f"shiftleft(shiftright(leaf, {ancestor_levels}), 32) + (place - 1) DIV {cells_per_leaf * cell_size} AS block"
        self.members = materialize(
            ranked.selectExpr(block_expr, cell_expr, "item", "features")
        )
        packs = self.members.groupBy("cell").applyInArrow(
            _pack_cell, "block long, pack binary"
        )
        self.packs = materialize(packs, wide_rows=True)
        self._directories: dict[str, DataFrame] = {}
        self._cells_per_page = max(1, _VALUES_PER_PAGE // rank)

    def pages(self, granularity: str = "block") -> Iterator[Page]:
        """Yield the ``block`` or ``cell`` directory in pages that are small enough to broadcast."""
        if granularity not in self._directories:
            schema = "block long, low array<double>, high array<double>, shortest double, longest double"
            grouped = self.members.select(
                col(granularity).alias("block"), "features"
            ).groupBy("block")
            self._directories[granularity] = number_rows(
                grouped.applyInArrow(_compute_bounding_box, schema), "number"
            )
        directory = self._directories[granularity]
        for offset in range(0, directory.count(), self._cells_per_page):
            in_page = col("number").between(offset, offset + self._cells_per_page - 1)
            entries = directory.where(in_page).toArrow().sort_by("block")
            norm_bounds = (
                np.asarray(entries[name]) for name in ("shortest", "longest")
            )
            yield Page(
                np.asarray(entries["block"]),
                BoundingBoxes(
                    to_matrix(entries["low"]), to_matrix(entries["high"]), *norm_bounds
                ),
            )


def bounded_sample(rows: DataFrame, n_rows: int, size: int) -> DataFrame:
    """Sample about ``size`` rows by lowest hash of the first column. Most rows are filtered out map-side."""
    row_hash = shiftrightunsigned(xxhash64(rows[0]), 1)
    return (
        rows.where(row_hash <= 2.0**64 * (size + 32) / max(1, n_rows))
        .orderBy(row_hash)
        .limit(size)
    )


def _pack_cell(cell: pa.Table) -> pa.Table:
    pack = serialize_table(cell.drop_columns("block").combine_chunks(), "zstd")
    return pa.table({"block": cell["block"][:1], "pack": [pack]})


def _compute_bounding_box(cell: pa.Table) -> pa.Table:
    unit_vectors, norms = normalize_with_norms(to_matrix(cell["features"]))
    corners = {"low": [unit_vectors.min(axis=0)], "high": [unit_vectors.max(axis=0)]}
    return pa.table(
        {
            "block": cell["block"][:1],
            **corners,
            "shortest": [norms.min()],
            "longest": [norms.max()],
        }
    )
