"""Batch top-k maximum inner product search without a cross join.

This module uses fixed column names. Items have ``item`` and ``features``; queries have ``query``
and ``features``; an exclusions table lists the ``query`` and ``item`` pairs that must not be returned.
Search results (``answers``) have a ``query`` and its ranked ``items`` and ``scores`` arrays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    bit_or,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    get,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from shelfrank.functions.arrays import from_bytes, to_matrix
from shelfrank.functions.boxes import normalize_with_norms
from shelfrank.functions.cell_products import CellBlock
from shelfrank.functions.numbers import l2_norm
from shelfrank.functions.top_products import BOUND_TOLERANCE, ItemBlock
from shelfrank.operators.cells import CellIndex, Page, bounded_sample
from shelfrank.operators.numbering import number_rows
from shelfrank.operators.skew import (
    broadcast_value,
    lookup,
    lookup_each,
    repartition_by_keys,
)
from shelfrank.operators.topk import first_k
from shelfrank.schema import require_positive
from shelfrank.sources.scratch import (
    RollingTable,
    materialize,
    materialize_scoped,
    releasing_shuffles,
)
from shelfrank.sources.tables import small_table

# Broadcast the whole catalogue if it has at most about 4 MB of vectors.
_BROADCAST_VALUES = 2**19
_ITEMS_PER_CELL = 2048
_VALUES_PER_BLOCK = 2**24
_MOST_CELLS_PER_BLOCK = 512
_QUERY_VALUES_PER_TASK = 2**22
_MOST_QUERIES_PER_TASK = 2**17
_FEWEST_QUERIES_PER_TASK = 2**10
_WAVE_GROWTH = 8
_MOST_BLOCKS_PER_WAVE = 256
_PANEL_QUERIES = 512
_WORD_BITS = 64
# If a query's target can't reach the top k, its result is a single infinite sentinel score that survives every merge.
_IS_BEATEN = "scores[0] = double('inf')"


def search(
    queries: DataFrame,
    items: DataFrame,
    rank: int,
    k: int,
    exclusions: DataFrame,
    cell_size: int | None = None,
    recall: float = 1,
) -> DataFrame:
    """Return the top ``k`` items for each query, breaking ties by ascending item id.

    A catalogue that is too large to broadcast is partitioned into cells by direction and norm, and
    neighbouring cells are grouped into blocks. Each query probes blocks best-first, in rounds, until
    none can beat its k-th score. A query is shuffled once per probed block, and that block's task
    prunes cells in the same way. If ``cell_size`` is set, each task searches one cell of at most that
    many items.

    With ``recall`` below 1, cells are also pruned heuristically. A sample of queries is searched
    exactly to calibrate the most aggressive pruning that achieves this recall. Results are still
    full length and scores are still exact.

    Queries may have a ``target`` column with the highest score among the items the caller is looking
    for. Once ``k`` items are known to outscore it, the query may terminate early with no result row.
    """
    require_positive(k=k, cell_size=1 if cell_size is None else cell_size)
    if not 0 < recall <= 1:
        raise ValueError(f"recall must be above 0 and at most 1, not {recall!r}")
    n_items = items.count()
    if n_items <= (cell_size or _BROADCAST_VALUES // rank):
        return _broadcast_search(queries, items, k, exclusions)

    def search_with_index() -> DataFrame:
        cells_per_block = min(
            _MOST_CELLS_PER_BLOCK, math.ceil(_VALUES_PER_BLOCK / rank / _ITEMS_PER_CELL)
        )
        index = CellIndex(
            items,
            n_items,
            rank,
            cell_size or _ITEMS_PER_CELL,
            1 if cell_size else cells_per_block,
        )
        searcher = _CellSearch(index, rank, k, exclusions)
        nonzero_queries = queries.where(l2_norm("features", rank) > 0)
        zero_queries = queries.where(l2_norm("features", rank) == 0).select("query")
        answers = searcher.answer(
            nonzero_queries,
            1 if recall == 1 else searcher.boldest_stretch(nonzero_queries, recall),
        )
        return (
            answers
            if zero_queries.isEmpty()
            else answers.unionByName(
                _search_zero_vectors(zero_queries, items, k, exclusions)
            )
        )

    with releasing_shuffles(queries.sparkSession):
        return materialize_scoped(queries.sparkSession, search_with_index)


class _CellSearch:
    """Top-k search over a single cell index."""

    def __init__(self, index: CellIndex, rank: int, k: int, exclusions: DataFrame):
        self._spark = exclusions.sparkSession
        self._index = index
        self._rank = rank
        self._k = k
        exclusions_by_block = lookup(
            exclusions, index.members.select("item", "block"), "item"
        ).groupBy("query", "block")
        self._excluded = materialize(
            exclusions_by_block.agg(collect_set("item").alias("excluded"))
        )

    def answer(self, queries: DataFrame, stretch: float) -> DataFrame:
        """Return the top k for non-zero queries, scaling cell distance bounds by ``stretch`` (1 is exact)."""
        answers = small_table(
            self._spark, [], _result_schema(queries, self._index.members)
        )
        with RollingTable(self._spark) as result_store, RollingTable(
            self._spark
        ) as request_store:
            for page in self._index.pages():
                probe_range = slice(0, 1)
                while probe_range.start < len(page.blocks):
                    requests = self._requests(
                        queries, answers, page, probe_range, stretch, request_store
                    )
                    if requests.isEmpty():
                        break
                    answers = result_store.advance(
                        partial(self._improve, answers, requests, stretch)
                    )
                    probe_range = slice(
                        probe_range.stop,
                        min(
                            _WAVE_GROWTH * probe_range.stop,
                            probe_range.stop + _MOST_BLOCKS_PER_WAVE,
                        ),
                    )
            return materialize(answers.where(f"NOT {_IS_BEATEN}"))

    def boldest_stretch(self, queries: DataFrame, recall: float) -> float:
        """Return the largest ``stretch`` factor that achieves ``recall`` on a sample of the queries."""
        query_sample = materialize(
            bounded_sample(queries, queries.count(), _PANEL_QUERIES)
        )
        exact_results = self.answer(query_sample, 1).selectExpr(
            "query", "explode(items) AS item", "array_min(scores) AS floor"
        )
        required_cells = exact_results.join(
            self._index.members.select("item", "cell"), "item"
        ).groupBy("query", "floor")
        required_cells = (
            required_cells.agg(collect_list("cell").alias("cells"))
            .join(query_sample, "query")
            .toArrow()
        )
        if not len(required_cells):
            return 1
        directions, norms = normalize_with_norms(to_matrix(required_cells["features"]))
        thresholds = np.asarray(required_cells["floor"]) / norms
        stretch_limits = []
        for cell_ids, boxes in self._index.pages("cell"):
            for direction, threshold, required_ids in zip(
                directions, thresholds, required_cells["cells"].to_numpy()
            ):
                cell_indices = np.searchsorted(
                    cell_ids, required_ids[np.isin(required_ids, cell_ids)]
                )
                slack = 1 - max(threshold, 0) / np.maximum(
                    boxes.longest[cell_indices], BOUND_TOLERANCE
                )
                stretch_limits.append(
                    slack
                    / np.maximum(
                        boxes.gaps(direction[None])[0, cell_indices], BOUND_TOLERANCE
                    )
                )
        return max(
            1, np.quantile(np.concatenate(stretch_limits), 1 - recall, method="lower")
        )

    def _requests(
        self,
        queries: DataFrame,
        answers: DataFrame,
        page: Page,
        probe_range: slice,
        stretch: float,
        request_store: RollingTable,
    ) -> DataFrame:
        """Materialize one request per query and block in ``probe_range`` that could improve the query's top k."""
        threshold = coalesce(get("scores", self._k - 1), lit(float("-inf"))).alias(
            "floor"
        )
        active_queries = (
            repartition_by_keys(queries, "query")
            .join(answers, "query", "left")
            .where(f"({_IS_BEATEN}) IS NOT TRUE")
        )
        query_thresholds = active_queries.select(
            "query", "features", threshold, *_get_target_columns(queries)
        )
        with broadcast_value(self._spark, page) as broadcast_page:

            def generate_requests(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    yield from broadcast_page.value.visits(batch, probe_range, stretch)

            return request_store.store(
                query_thresholds.mapInArrow(
                    generate_requests, f"{query_thresholds.schema.toDDL()}, block long"
                )
            )

    def _improve(
        self, answers: DataFrame, requests: DataFrame, stretch: float
    ) -> DataFrame:
        block_results = search_blocks(
            requests, self._excluded, self._index, self._rank, self._k, stretch
        )
        return merge_search_results(answers.unionByName(block_results), self._k)


def _broadcast_search(
    queries: DataFrame, items: DataFrame, k: int, exclusions: DataFrame
) -> DataFrame:
    spark = queries.sparkSession
    item_table = items.select("item", "features").toArrow()
    if not len(item_table):
        return small_table(spark, [], _result_schema(queries, items))
    # The semi join bounds each query's exclusion set by the catalogue size.
    excluded = (
        lookup(exclusions, items.select("item"), "item", "semi")
        .groupBy("query")
        .agg(collect_set("item"))
    )
    requests = repartition_by_keys(queries, "query").join(
        excluded.toDF("query", "excluded"), "query", "left"
    )
    requests = _build_search_requests(
        requests.withColumn("floor", lit(float("-inf"))), items
    )
    with broadcast_value(spark, item_table) as broadcast_items:

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            searcher = ItemBlock(broadcast_items.value)
            for batch in batches:
                yield from searcher.answer(pa.Table.from_batches([batch]), k)

        return materialize(
            requests.mapInArrow(search_batches, _result_schema(queries, items))
        )


def search_blocks(
    requests: DataFrame,
    excluded: DataFrame,
    index: CellIndex,
    rank: int,
    k: int,
    stretch: float = 1,
) -> DataFrame:
    """Search the ``block`` of each materialized request, skipping its ``excluded`` items.

    Requests for a hot block are sharded across tasks, and the block is replicated to each shard.
    """
    requests_per_core = max(
        _FEWEST_QUERIES_PER_TASK,
        1 + requests.count() // requests.sparkSession.sparkContext.defaultParallelism,
    )
    requests_per_task = min(
        requests_per_core,
        _MOST_QUERIES_PER_TASK,
        math.ceil(_QUERY_VALUES_PER_TASK / (rank + k)),
    )
    n_shards = ceil(count("*") / requests_per_task).alias("shards")
    shard_counts = materialize(requests.groupBy("block").agg(n_shards))
    sharded_requests = lookup(requests, shard_counts, "block").withColumn(
        "shard", pmod(xxhash64("query"), "shards")
    )
    sharded_requests = sharded_requests.join(excluded, ["query", "block"], "left")
    replicated_blocks = index.packs.join(shard_counts, "block")
    replicated_blocks = replicated_blocks.selectExpr(
        "block", "explode(sequence(0L, shards - 1)) AS shard", "pack"
    )
    target_cols = _get_target_columns(requests)

    def search_shard(shard_requests: pa.Table, cells: pa.Table) -> pa.Table:
        if not len(shard_requests) or not len(cells):
            return pa.table({})
        block = pa.concat_tables(map(from_bytes, cells["pack"]))
        searcher = CellBlock(block, stretch) if len(cells) > 1 else ItemBlock(block)
        results = pa.Table.from_batches(searcher.answer(shard_requests, k))
        return (
            results.append_column("target", shard_requests["target"])
            if target_cols
            else results
        )

    def group_by_shard(df: DataFrame) -> GroupedData:
        return repartition_by_keys(df, "block", "shard").groupBy("block", "shard")

    cogrouped = group_by_shard(
        _build_search_requests(
            sharded_requests, index.members, "block", "shard", *target_cols
        )
    ).cogroup(group_by_shard(replicated_blocks))
    schema = _result_schema(requests, index.members) + (
        ", target double" if target_cols else ""
    )
    results = cogrouped.applyInArrow(search_shard, schema).where("size(items) > 0")
    if not target_cols:
        return results
    exceeds_target = f"get(scores, {k - 1}) > target + abs(target) * {BOUND_TOLERANCE}"
    result_exprs = (
        f"if({exceeds_target}, slice(items, 1, 1), items) AS items",
        f"if({exceeds_target}, array(double('inf')), scores) AS scores",
    )
    return results.selectExpr("query", *result_exprs)


def _get_target_columns(queries: DataFrame) -> list[str]:
    return ["target"] if "target" in queries.columns else []


def places(answers: DataFrame) -> DataFrame:
    """Explode search results into rows of ``query``, 1-based ``place``, ``item`` and ``score``."""
    exploded = answers.select("query", "scores", posexplode("items"))
    return exploded.selectExpr(
        "query", "pos + 1 AS place", "col AS item", "scores[pos] AS score"
    )


def merge_search_results(answers: DataFrame, k: int) -> DataFrame:
    """Merge each query's per-block results into one row with its overall top ``k`` items."""
    entries_sql = "zip_with(flatten(parts.scores), flatten(parts.items), (score, item) -> (-score AS cost, item, score))"
    return (
        answers.groupBy("query")
        .agg(collect_list(struct("items", "scores")).alias("parts"))
        .withColumn(
            "best",
            expr(
                f"CASE WHEN size(parts) > 1 THEN slice(sort_array({entries_sql}), 1, {k}) END"
            ),
        )
        .selectExpr(
            "query",
            "coalesce(best.item, parts[0].items)",
            "coalesce(best.score, parts[0].scores)",
        )
        .toDF("query", "items", "scores")
    )


def _search_zero_vectors(
    queries: DataFrame, items: DataFrame, k: int, exclusions: DataFrame
) -> DataFrame:
    """Return the lowest eligible item ids for zero-vector queries, where all items tie and none can be pruned."""
    exclusions = materialize(get_query_exclusions(materialize(queries), exclusions))
    lowest_ids = first_k_eligible_items(
        exclusions, number_rows(items.select("item"), "position", ["item"]), k
    )
    results = lowest_ids.groupBy("query").agg(
        sort_array(collect_list("item")).alias("items")
    )
    return results.withColumn("scores", array_repeat(lit(0.0), size("items")))


def first_k_eligible_items(
    exclusions: DataFrame, ordered: DataFrame, k: int
) -> DataFrame:
    """Return each query's first ``k`` non-excluded items from a global ranking.

    Queries are taken from ``exclusions``, so a query with no exclusions needs a row with a null item.
    ``ordered`` is a materialized item table with a 0-based ``position``; its other columns are returned
    with ``query`` and ``place``. A query with n exclusions needs only the first n + k positions,
    which are processed as 64-bit masks.
    """
    require_positive(k=k)
    depth = least(count("item") + k, lit(ordered.count())).alias("depth")
    depths = materialize(exclusions.groupBy("query").agg(depth))
    empty_masks = depths.selectExpr(
        "query", f"explode(sequence(0L, depth DIV {_WORD_BITS})) AS word", "0L AS taken"
    )
    excluded_bits = lookup_each(
        exclusions, {"item": ordered.select("item", "position"), "query": depths}
    )
    excluded_bits = excluded_bits.where("position < depth").selectExpr(
        "query",
        f"position DIV {_WORD_BITS} AS word",
        f"shiftleft(1L, int(position % {_WORD_BITS})) AS taken",
    )
    masks = (
        empty_masks.unionByName(excluded_bits)
        .groupBy("query", "word")
        .agg(bitwise_not(bit_or("taken")).alias("free"))
    )

    cumulative_eligible = F.sum(bit_count("free")).over(
        Window.partitionBy("query").orderBy("word")
    )
    eligible_bits_sql = (
        f"filter(sequence(0, {_WORD_BITS - 1}), bit -> getbit(free, bit) = 1)"
    )
    selected_positions = (
        first_k(masks.where("free != 0"), ["query"], ["word"], k)
        .withColumn("before", (cumulative_eligible - bit_count("free")).cast("int"))
        .where(col("before") < k)
        .selectExpr(
            "query",
            "word",
            "before",
            f"posexplode(slice({eligible_bits_sql}, 1, {k} - before)) AS (at, bit)",
        )
        .selectExpr(
            "query",
            "before + at + 1 AS place",
            f"word * {_WORD_BITS} + bit AS position",
        )
    )
    return lookup(materialize(selected_positions), ordered, "position").drop("position")


def get_query_exclusions(queries: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Filter ``exclusions`` to the materialized ``queries`` and add a null-item placeholder row per query."""
    return lookup(exclusions, queries, "query", "semi").unionByName(
        queries, allowMissingColumns=True
    )


def _build_search_requests(
    queries: DataFrame, items: DataFrame, *passthrough_cols: str
) -> DataFrame:
    excluded = col("excluded").cast(ArrayType(items.schema["item"].dataType))
    return queries.select(*passthrough_cols, "query", "features", excluded, "floor")


def _result_schema(queries: DataFrame, items: DataFrame) -> str:
    query_type = queries.schema["query"].dataType
    item_type = items.schema["item"].dataType
    return f"query {query_type.simpleString()}, items array<{item_type.simpleString()}>, scores array<double>"
