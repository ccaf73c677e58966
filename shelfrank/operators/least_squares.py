"""Solve exactly for one side of a factor model with the other side fixed, for one or more models per pass."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import cached_property, partial
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    count,
    expr,
    lit,
    pmod,
    transform,
    xxhash64,
)

from shelfrank.functions.arrays import (
    from_bytes,
    from_matrix,
    downcast_to_int,
    coalesce_batches,
    serialize_table,
    to_lists,
    to_matrix,
)
from shelfrank.functions.regression import fit_nonnegative, sum_moments
from shelfrank.operators.activity import count_rows_per_id
from shelfrank.operators.merging import union_tables
from shelfrank.operators.skew import (
    broadcast_limit,
    broadcast_value,
    lookup,
    row_size_sql,
)
from shelfrank.schema import BOOKS, Roles, filter_complete_ratings
from shelfrank.sources.scratch import (
    RollingTable,
    materialize,
    releasing_shuffles,
    session_setting,
)
from shelfrank.sources.tables import small_table

PARTNERS_PER_SHARD = 50_000

# Bounds on the feature values needed by a block's pairs. Smaller blocks aren't worth the task overhead.
_MOST_VALUES_PER_BLOCK = 2**24
_FEWEST_VALUES_PER_BLOCK = 2**18
_MOST_PAIRS_PER_BLOCK = 2**19
# Blocks in a bundle share one shuffled copy of the vectors they need, which is read by a few tasks.
_MOST_VALUES_PER_BUNDLE = 2**26
_MOST_TASKS_PER_BUNDLE = 6
_MOST_BLOCKS_PER_TASK = 96
_VALUES_PER_PARCEL = 2**19
# Maximum tasks scanning the same stored vectors. Above this, shuffling only the required vectors is cheaper.
_MOST_SCANNING_TASKS = 32
_SCANNED_AT_ONCE = "8m"
_MOMENTS_AT_ONCE = 2**18
_VALUES_AT_ONCE = 2**19
# Broadcast vectors are copied into every Python worker, so they get only a fraction of an executor's limit.
_WORKERS_PER_EXECUTOR = 8
_SUMS = ("n", "stars", "squares")
_FIGURES = ("features", "squared_error", "penalty", "moments")


class PackedVectors(NamedTuple):
    """A materialized table where each row holds a list of ``ids`` and their compressed vectors in ``parcel``."""

    rows: DataFrame


# Ids with ``features``: a materialized DataFrame, packed vectors, or an Arrow table known to be small.
Vectors = DataFrame | PackedVectors | pa.Table


class Problem(NamedTuple):
    """One model's ``rank`` and ``reg_param``, and the rating splits (``parts``) it is trained on.

    ``rule`` computes features and squared errors from the moments and ridge terms of a batch of ids.
    """

    rank: int
    reg_param: float
    parts: Collection[int] = (0,)
    rule: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]] = (
        fit_nonnegative
    )


class _OutputFormat(NamedTuple):
    """A task's output ``schema`` and ``convert`` function. A separate conversion step would need an extra worker."""

    schema: str
    convert: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter


class _Moments(NamedTuple):
    """A batch of ``ids``, with one column of rating ``counts`` and one array of moment ``matrices`` per problem."""

    ids: pa.Array
    counts: np.ndarray
    matrices: list[np.ndarray]


def rating_terms(
    ratings: DataFrame,
    roles: Roles = BOOKS,
    part_col: str | None = None,
    stored: bool = False,
) -> DataFrame:
    """Materialize the user, item, split index (``part``) and least-squares terms of each rating.

    Set ``stored`` if the ratings are already materialized, to avoid copying them.
    """
    terms = filter_complete_ratings(ratings, roles).select(
        *roles.pair, *_term_columns(roles, part_col)
    )
    return terms if stored else materialize(terms)


def pair_sums(
    ratings: DataFrame, roles: Roles = BOOKS, part_col: str | None = None
) -> DataFrame:
    """Materialize the least-squares sufficient statistics per user, item and split index (``part``)."""
    pairs = (
        filter_complete_ratings(ratings, roles)
        .select(*roles.pair, *_term_columns(roles, part_col))
        .groupBy(*roles.pair, "part")
    )
    return materialize(pairs.agg(*(F.sum(name).alias(name) for name in _SUMS)))


def _term_columns(roles: Roles, part_col: str | None) -> list[Column]:
    rating = col(roles.rating).cast("double")
    terms = col(part_col) if part_col else lit(0), lit(1), rating, rating**2
    return [term.alias(name) for term, name in zip(terms, ("part", *_SUMS))]


class SideSolver:
    """Solves for the optimal non-negative features of each ``key``, with the ``partner`` features fixed.

    The output of ``rating_terms`` or ``pair_sums`` is aggregated per pair and grouped by id once, into
    blocks sized for vectors of length ``width``, and stored as compressed Arrow tables (packs). An id
    with more than ``partners_per_shard`` rows is split into shards, whose moments are summed. Partner
    vectors are broadcast if small enough. Otherwise they are stored once as compressed batches (parcels),
    which each task scans for the vectors its blocks need, so a solve shuffles neither ratings nor vectors.

    If those vectors don't fit in a task, or there are too many tasks, blocks are grouped into as few bundles
    as the core count and task memory allow, and each vector is shuffled once per bundle that needs it. Several
    tasks read that copy, each for a subset of the bundle's blocks. The strategy doesn't affect the solution.
    """

    def __init__(
        self,
        pairs: DataFrame,
        key: str,
        partner: str,
        width: int,
        partners_per_shard: int = PARTNERS_PER_SHARD,
    ):
        self._spark = pairs.sparkSession
        self._key = key
        self._partner = partner
        self.width = width
        self._pairs = pairs = pairs.select(key, partner, "part", *_SUMS).toDF(
            "id", "partner", "part", *_SUMS
        )
        self._cached: ExitStack | None = None
        row_counts = materialize(count_rows_per_id(pairs, "id"))
        stats = row_counts.selectExpr(
            "count(*)", f"sum({row_size_sql(row_counts)})", "sum(n_rows)", "max(n_rows)"
        ).collect()[0]
        self._n_ids, self._id_bytes, n_pairs, max_rows_per_id = (
            stat or 0 for stat in stats
        )
        self._n_pairs = n_pairs
        self._any_cut = max_rows_per_id > partners_per_shard
        self.ids = row_counts.select(col("id").alias(key))

        shard = lit(None).cast("long")
        if self._any_cut:
            pairs = lookup(
                pairs,
                row_counts.where(col("n_rows") > partners_per_shard),
                "id",
                "left",
            )
            shard = pmod(xxhash64("partner"), ceil(col("n_rows") / partners_per_shard))
        n_cores = self._spark.sparkContext.defaultParallelism
        n_values = n_pairs * width
        min_blocks = 1 + max(
            n_values // _MOST_VALUES_PER_BLOCK, n_pairs // _MOST_PAIRS_PER_BLOCK
        )
        self._n_blocks = max(
            min_blocks,
            min(
                n_cores * math.ceil(min_blocks / n_cores),
                n_values // _FEWEST_VALUES_PER_BLOCK,
            ),
        )
        block = pmod(xxhash64("id", shard), self._n_blocks).cast("int")
        blocked_pairs = pairs.withColumns(
            {"block": block, "cut": shard.isNotNull()}
        ).drop("n_rows")
        pieces = blocked_pairs.mapInArrow(
            _preaggregate_pairs, "block int, cut boolean, piece binary"
        )
        n_files = self._n_tasks(_MOST_BLOCKS_PER_TASK // 8)
        blocks = pieces.repartitionById(n_files, "block").groupBy("block", "cut")
        packs = blocks.applyInArrow(
            _pack_block, "block int, cut boolean, n_partners long, pack binary"
        )
        # Assign each file to a single reader so that the other scan tasks can skip it.
        reader = col("block") % n_files % self._n_tasks(_MOST_BLOCKS_PER_TASK)
        self._packs = materialize(packs.withColumn("reader", reader), wide_rows=True)

    def is_small(self, width: int) -> bool:
        """Return whether this side's vectors of length ``width`` would be small enough to broadcast."""
        return self._id_bytes + 8 * width * self._n_ids <= self._broadcast_limit()

    def can_scan(self, n_partners: int, width: int) -> bool:
        """Return whether to use the scan strategy for ``n_partners`` vectors of length ``width``."""
        too_many_tasks = self._n_tasks(_MOST_BLOCKS_PER_TASK) > _MOST_SCANNING_TASKS
        if (
            self._broadcast_limit() < 0
            or too_many_tasks
            or not 0 < n_partners <= self._n_pairs
        ):
            return False
        return (
            min(n_partners, max(task.n_partners for task in self._readers)) * width
            <= _MOST_VALUES_PER_BUNDLE
        )

    @contextmanager
    def iterating(self) -> Iterator[None]:
        """Cache the bundles on the executors across solves in this context, so that only vectors are shuffled."""
        if self._cached:
            yield
            return
        with ExitStack() as self._cached:
            try:
                yield
            finally:
                self._cached = None

    def solve(self, partner_factors: DataFrame, reg_param: float) -> DataFrame:
        """Minimise each id's ``squared_error`` plus its L2 ``penalty``, ``reg_param * n_ratings * ||features||^2``.

        Ratings whose partner has no features are dropped, as are ids with no remaining ratings.
        """
        solutions = self.solve_all(partner_factors, [Problem(self.width, reg_param)])
        n_ratings, error, penalty = (
            col(name)[0].alias(name)
            for name in ("n_ratings", "squared_error", "penalty")
        )
        return solutions.select(self._key, n_ratings, "features", error, penalty)

    def solve_all(
        self,
        partners: Vectors,
        problems: Sequence[Problem],
        materialize_fn: Callable[[DataFrame], Vectors] = materialize,
    ) -> Vectors:
        """Solve several problems in one pass and apply ``materialize_fn`` to the result.

        ``features`` holds the problems' concatenated vectors. ``n_ratings``, ``squared_error`` and ``penalty``
        are arrays with one value per problem. An id gets a zero vector for any problem where it has no ratings.
        """
        return self._solve_as(self._as_rows, partners, problems, materialize_fn)

    def pass_on(
        self,
        partners: Vectors,
        problems: Sequence[Problem],
        next_solver: SideSolver,
        table: RollingTable,
        encode_id: Callable[[Column], Column] = lambda key: key,
    ) -> Vectors:
        """Solve and return only the vectors, in the best format for ``next_solver``, with ids mapped by ``encode_id``."""
        width = sum(problem.rank for problem in problems)

        def select_vectors(df: DataFrame) -> DataFrame:
            return df.select(encode_id(col(self._key)).alias(self._key), "features")

        def store_parcels(parcels: DataFrame) -> PackedVectors:
            return PackedVectors(
                table.store(
                    parcels.withColumn("ids", transform("ids", encode_id)),
                    wide_rows=True,
                )
            )

        if self.is_small(width):
            return self.solve_all(
                partners, problems, lambda df: select_vectors(df).toArrow()
            )
        if next_solver.can_scan(self._n_ids, width):
            return self._solve_as(
                self._as_parcels("id", width), partners, problems, store_parcels
            )
        return self.solve_all(
            partners, problems, lambda df: table.store(select_vectors(df))
        )

    @cached_property
    def _as_rows(self) -> _OutputFormat:
        array_fields = ", ".join(f"{name} array<double>" for name in _FIGURES)
        return _OutputFormat(
            f"id {self._type_of('id')}, n_ratings array<long>, {array_fields}"
        )

    def _as_parcels(self, side: str, width: int) -> _OutputFormat:
        n_rows = math.ceil(_VALUES_PER_PARCEL / width)
        return _OutputFormat(
            f"ids array<{self._type_of(side)}>, parcel binary",
            partial(_compress_vectors, n_rows),
        )

    def _type_of(self, side: str) -> str:
        return self._pairs.schema[side].dataType.simpleString()

    def _solve_as(
        self,
        form: _OutputFormat,
        partners: Vectors,
        problems: Sequence[Problem],
        materialize_fn: Callable[[DataFrame], Vectors],
    ) -> Vectors:
        if not all(
            problem.reg_param > 0
            for problem in problems
            if problem.rule is fit_nonnegative
        ):
            raise ValueError(f"reg_param must be positive, not as in {problems}")
        formats = {False: form, True: self._as_rows}
        if isinstance(partners, PackedVectors):
            # Spark would otherwise run a union of single partitions in one task.
            parallel_union = session_setting(
                self._spark, "spark.sql.unionOutputPartitioning", "false"
            )
            with parallel_union, session_setting(
                self._spark,
                "spark.sql.execution.arrow.maxBytesPerBatch",
                _SCANNED_AT_ONCE,
            ):
                return materialize_fn(
                    self._solutions(
                        *self._by_scan(partners, problems, formats), problems, form
                    )
                )
        if isinstance(partners, DataFrame):
            partners = partners.select(self._partner, "features")
            limit = self._broadcast_limit()
            stats = partners.selectExpr(
                "count(*)", f"nvl(sum({row_size_sql(partners)}), 0)"
            )
            n_partners, size_bytes = stats.collect()[0] if limit >= 0 else (0, 0)
            width = sum(problem.rank for problem in problems)
            if size_bytes > limit and self.can_scan(n_partners, width):
                with RollingTable(self._spark) as table:
                    return self._solve_as(
                        form,
                        self._parcelled(partners, width, table),
                        problems,
                        materialize_fn,
                    )
            if size_bytes > limit:
                unsharded, sharded = self._by_bundle(
                    partners.toDF("partner", "features"), problems, formats
                )
                with releasing_shuffles(self._spark):
                    return materialize_fn(
                        self._solutions(unsharded, sharded, problems, form)
                    )
            partners = partners.toArrow()

        with broadcast_value(
            self._spark, partners.rename_columns(["partner", "features"])
        ) as broadcast_partners:

            def solve_partition(
                fmt: _OutputFormat, packs: Iterator[pa.RecordBatch]
            ) -> Iterator[pa.RecordBatch]:
                return fmt.convert(
                    _solve_packs(packs, broadcast_partners.value, problems)
                )

            branches = (
                (self._packs.where(col("cut") == is_sharded), fmt)
                for is_sharded, fmt in formats.items()
            )
            unsharded, sharded = (
                packs.mapInArrow(partial(solve_partition, fmt), fmt.schema)
                for packs, fmt in branches
            )
            return materialize_fn(self._solutions(unsharded, sharded, problems, form))

    def _solutions(
        self,
        solutions: DataFrame,
        shards: DataFrame,
        problems: Sequence[Problem],
        form: _OutputFormat,
    ) -> DataFrame:
        def solve_sharded_id(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from form.convert(
                [_solve(problems, _sum_shard_moments(batches, problems))]
            )

        if self._any_cut:
            solutions = solutions.unionByName(
                shards.groupBy("id").applyInArrow(solve_sharded_id, solutions.schema)
            )
        return solutions.drop("moments").withColumnRenamed("id", self._key)

    def _parcelled(
        self, partners: DataFrame, width: int, table: RollingTable
    ) -> PackedVectors:
        partner = col(self._partner).try_cast(self._type_of("partner"))
        form = self._as_parcels("partner", width)
        vectors = partners.select(partner.alias("id"), "features").where(
            "id IS NOT NULL"
        )
        return PackedVectors(
            table.store(vectors.mapInArrow(form.convert, form.schema), wide_rows=True)
        )

    def _by_scan(
        self,
        parcels: PackedVectors,
        problems: Sequence[Problem],
        formats: dict[bool, _OutputFormat],
    ) -> list[DataFrame]:
        """Return solutions for unsharded ids and moments for sharded ids, with one partition per pack reader."""

        def build_scan(is_sharded: bool, reader: int, n_packs: int) -> DataFrame:
            packs = self._packs.where(
                f"cut = {is_sharded} AND reader = {reader}"
            ).select("cut", "pack")
            scan_input = packs.unionByName(
                parcels.rows, allowMissingColumns=True
            ).coalesce(1)
            return scan_input.mapInArrow(
                partial(_scan, n_packs, problems, formats[is_sharded]),
                formats[is_sharded].schema,
            )

        branches = {
            is_sharded: [
                build_scan(*task[:3])
                for task in self._readers
                if task.cut == is_sharded
            ]
            for is_sharded in formats
        }
        return [
            union_tables(
                scans or [small_table(self._spark, [], formats[is_sharded].schema)]
            )
            for is_sharded, scans in branches.items()
        ]

    def _by_bundle(
        self,
        partners: DataFrame,
        problems: Sequence[Problem],
        formats: dict[bool, _OutputFormat],
    ) -> list[DataFrame]:
        """Return solutions for unsharded ids and moments for sharded ids. Both read the same shuffled vectors."""

        def solve_bundles(
            is_sharded: bool, form: _OutputFormat, grouped_parcels: GroupedData
        ) -> DataFrame:
            def solve_bundle(packs: pa.Table, parcels: pa.Table) -> pa.Table:
                if not len(packs) or not len(parcels):
                    return pa.table({})
                vectors = pa.concat_tables(map(from_bytes, parcels["parcel"]))
                batches = list(
                    form.convert(_solve_packs(packs.to_batches(), vectors, problems))
                )
                return pa.Table.from_batches(batches) if batches else pa.table({})

            subsets = self._shares(self._bundles.where(col("cut") == is_sharded))
            return union_tables(
                subset.cogroup(grouped_parcels).applyInArrow(solve_bundle, form.schema)
                for subset in subsets
            )

        if self._cached and not self._bundles.is_cached:
            self._cached.callback(self._bundles.persist().unpersist)
            self._bundles.count()
        n_rows = math.ceil(
            _VALUES_PER_PARCEL / sum(problem.rank for problem in problems)
        )
        routed_vectors = partners.join(self._routes, "partner")
        parcels = routed_vectors.mapInArrow(
            partial(_pack_vectors_by_bundle, n_rows), "bundle int, parcel binary"
        )
        parcels = parcels.repartitionById(self._n_bundles, "bundle").groupBy("bundle")
        return [
            solve_bundles(is_sharded, form, parcels)
            for is_sharded, form in formats.items()
        ]

    def _broadcast_limit(self) -> int:
        return broadcast_limit(self._spark) // _WORKERS_PER_EXECUTOR

    def _n_tasks(self, max_blocks: int) -> int:
        """Return the task count for up to ``max_blocks`` blocks each, rounded up to load all cores evenly."""
        n_cores = self._spark.sparkContext.defaultParallelism
        return min(
            self._n_blocks, n_cores * math.ceil(self._n_blocks / max_blocks / n_cores)
        )

    @cached_property
    def _readers(self) -> list[Row]:
        """One row per scan task, with ``cut``, ``reader``, ``n_packs`` and an upper bound on ``n_partners``."""
        aggregates = count("*").alias("n_packs"), F.sum("n_partners").alias(
            "n_partners"
        )
        return sorted(self._packs.groupBy("cut", "reader").agg(*aggregates).collect())

    @cached_property
    def _n_bundles(self) -> int:
        max_vectors = _MOST_VALUES_PER_BUNDLE // self.width
        max_block_partners = (
            self._packs.groupBy("block")
            .agg(F.sum("n_partners").alias("n"))
            .agg(F.max("n"))
            .collect()[0][0]
        )
        worst_case_bundles = math.ceil(
            self._n_blocks / max(1, max_vectors // (max_block_partners or 1))
        )
        n_tasks = self._n_tasks(_MOST_BLOCKS_PER_TASK)
        # With a single bundle, Spark would run all of its subsets in one task.
        min_bundles = min(n_tasks, max(2, math.ceil(n_tasks / _MOST_TASKS_PER_BUNDLE)))
        if (
            worst_case_bundles > min_bundles
            and self._pairs.agg(approx_count_distinct("partner")).collect()[0][0]
            > max_vectors
        ):
            return worst_case_bundles
        return min_bundles

    @cached_property
    def _bundles(self) -> DataFrame:
        """The packs, repartitioned to one partition per bundle."""
        bundled = self._packs.select(
            (col("block") % self._n_bundles).alias("bundle"), "block", "cut", "pack"
        )
        return bundled.repartitionById(self._n_bundles, "bundle")

    def _shares(self, packs: DataFrame) -> list[GroupedData]:
        """Split each bundle's ``packs`` into enough subsets to use all cores."""
        n_subsets = math.ceil(self._n_tasks(_MOST_BLOCKS_PER_TASK) / self._n_bundles)
        subset_id = expr(f"block DIV {self._n_bundles} % {n_subsets}")
        return [packs.where(subset_id == i).groupBy("bundle") for i in range(n_subsets)]

    @cached_property
    def _routes(self) -> DataFrame:
        """The bundles that need each partner, as a bitmask (``bits``) over the 64 bundles starting at ``first``."""
        schema = f"bundle int, partner {self._pairs.schema['partner'].dataType.simpleString()}"
        bundle_partners = union_tables(
            subset.applyInArrow(_needed_partners, schema)
            for subset in self._shares(self._bundles)
        )
        mask_groups = bundle_partners.groupBy(
            "partner", expr("bundle - bundle % 64 AS first")
        )
        return materialize(
            mask_groups.agg(expr("bit_or(shiftleft(1L, bundle % 64)) AS bits"))
        )


def _sum_by_pair(pairs: pa.Table) -> pa.Table:
    """Aggregate to one row per pair and part, keeping each id's rows contiguous."""
    id_codes, partner_codes, part_codes = (
        np.asarray(_dictionary_encode(pairs[name]).indices)
        for name in ("id", "partner", "part")
    )
    key = (id_codes.astype(np.int64) * (partner_codes.max() + 1) + partner_codes) * (
        part_codes.max() + 1
    ) + part_codes
    order = np.argsort(key)
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    summed = pairs.drop_columns(list(_SUMS)).take(order[starts])
    for name in _SUMS:
        summed = summed.append_column(
            name,
            [
                downcast_to_int(
                    np.add.reduceat(np.asarray(pairs[name], float)[order], starts)
                )
            ],
        )
    return summed


def _dictionary_encode(values: pa.ChunkedArray) -> pa.DictionaryArray:
    return values.combine_chunks().dictionary_encode()


def _preaggregate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate rows in bounded chunks, emitting one compressed payload per chunk and target pack."""
    for chunk in coalesce_batches(batches, _MOST_PAIRS_PER_BLOCK):
        pairs = _sum_by_pair(chunk)
        pack_ids = downcast_to_int(
            2 * np.asarray(pairs["block"], np.int64) + np.asarray(pairs["cut"])
        )
        order = np.argsort(pack_ids, kind="stable")
        starts = np.flatnonzero(np.diff(pack_ids[order], prepend=-1))
        payload = pairs.drop_columns(["block", "cut"]).take(order)
        pieces = [
            serialize_table(payload[start:end], "zstd")
            for start, end in pairwise([*starts, len(order)])
        ]
        yield from pairs.select(["block", "cut"]).take(order[starts]).append_column(
            "piece", [pieces]
        ).to_batches()


def _pack_block(pieces: pa.Table) -> pa.Table:
    """Pack a block's pairs, grouped by id in ascending order of pair count, with both id columns dictionary-encoded."""
    pairs = _sum_by_pair(
        pa.concat_tables(
            map(from_bytes, pieces["piece"]), promote_options="permissive"
        ).combine_chunks()
    )
    pair_counts = np.bincount(_dictionary_encode(pairs["id"]).indices)
    sorted_pairs = pairs.take(
        np.argsort(np.repeat(downcast_to_int(pair_counts), pair_counts), kind="stable")
    ).combine_chunks()
    encoded = {
        name: _dictionary_encode(sorted_pairs[name]) for name in ("id", "partner")
    }
    pack = pa.table(
        encoded
        | {
            name: downcast_to_int(np.asarray(sorted_pairs[name]))
            for name in ("part", *_SUMS)
        }
    )
    columns = {
        "n_partners": [len(encoded["partner"].dictionary)],
        "pack": [serialize_table(pack, "zstd")],
    }
    return pa.table({"block": pieces["block"][:1], "cut": pieces["cut"][:1], **columns})


def _distinct_partners(packs: pa.Table) -> pa.Array:
    seen = []
    for pack in packs["pack"]:
        seen.append(from_bytes(pack)["partner"].chunk(0).dictionary)
        if sum(map(len, seen)) > 2 * len(seen[0]):
            seen = [pa.chunked_array(seen).unique()]
    return pa.chunked_array(seen).unique()


def _needed_partners(packs: pa.Table) -> pa.Table:
    partners = _distinct_partners(packs)
    return pa.table(
        {"bundle": pa.repeat(packs["bundle"][0], len(partners)), "partner": partners}
    )


def _pack_vectors_by_bundle(
    n_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each chunk of about ``n_rows`` partners, emit one parcel per bundle with the vectors it needs."""
    for chunk in coalesce_batches(batches, n_rows):
        vectors = chunk.select(["partner", "features"]).combine_chunks()
        bundle_offsets = np.asarray(chunk["first"])
        for offset in np.unique(bundle_offsets):
            indices = np.flatnonzero(bundle_offsets == offset)
            masks = np.asarray(chunk["bits"])[indices]
            for bit in np.flatnonzero(np.bitwise_or.reduce(masks) >> np.arange(64) & 1):
                parcel = serialize_table(vectors.take(indices[masks >> bit & 1 == 1]))
                yield pa.record_batch(
                    {"bundle": pa.array([offset + bit], pa.int32()), "parcel": [parcel]}
                )


def _compress_vectors(
    n_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compress each chunk of about ``n_rows`` vectors into one row, sorted by id for fast lookup."""
    for chunk in coalesce_batches(
        (batch.select(["id", "features"]) for batch in batches), n_rows
    ):
        chunk = chunk.sort_by("id").combine_chunks()
        ids = to_lists(chunk["id"].chunk(0), [len(chunk)])
        yield pa.record_batch(
            {
                "ids": ids,
                "parcel": [serialize_table(chunk.select(["features"]), "zstd")],
            }
        )


def _scan(
    n_packs: int,
    problems: Sequence[Problem],
    form: _OutputFormat,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Solve ``n_packs`` packs, filtering each parcel to the vectors they need. Rows may arrive in any order."""
    batches, packs, buffered_parcels = iter(batches), [], []
    while sum(map(len, packs)) < n_packs:
        batch = next(batches)
        packs.append(batch.select(["cut", "pack"]).drop_null())
        buffered_parcels.append(batch.select(["ids", "parcel"]).drop_null())
    required_ids = np.sort(np.asarray(_distinct_partners(pa.Table.from_batches(packs))))

    def filter_parcel(partner_ids: pa.ListScalar, parcel: pa.BinaryScalar) -> pa.Table:
        vectors = from_bytes(parcel).append_column("partner", partner_ids.values)
        ids = np.asarray(partner_ids.values)
        return vectors.filter(
            required_ids.take(np.searchsorted(required_ids, ids), mode="clip") == ids
        )

    if filtered := [
        filter_parcel(*row)
        for batch in chain(buffered_parcels, batches)
        for row in zip(batch["ids"], batch["parcel"])
    ]:
        yield from form.convert(
            _solve_packs(packs, pa.concat_tables(filtered), problems)
        )
    # The Python worker is reused and would otherwise hold this memory while idle.
    del filtered, packs
    pa.default_memory_pool().release_unused()


def _solve_packs(
    packs: Iterable[pa.RecordBatch], partners: pa.Table, problems: Sequence[Problem]
) -> Iterator[pa.RecordBatch]:
    """Yield solutions for unsharded ids and partial moments for sharded ids."""
    for batch in packs:
        for is_sharded, pack in zip(batch["cut"].to_pylist(), batch["pack"]):
            process_moments = _moment_rows if is_sharded else partial(_solve, problems)
            yield from map(
                process_moments, _compute_moments(from_bytes(pack), partners, problems)
            )


def _lookup_vectors(
    partner_ids: pa.Array, partners: pa.Table, ranks: Sequence[int]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each problem's vectors for ``partner_ids``, and a mask of the ids that were found."""
    vectors = [np.zeros((len(partner_ids), rank)) for rank in ranks]
    found_mask = np.zeros(len(partner_ids), bool)
    for batch in partners.append_column(
        "at", pc.index_in(partners["partner"], partner_ids).fill_null(-1)
    ).to_batches():
        indices = np.asarray(batch["at"])
        if len(matched_rows := np.flatnonzero(indices >= 0)):
            indices = indices[matched_rows]
            features = to_matrix(batch["features"]).take(matched_rows, axis=0)
            found_mask[indices] = True
            for matrix, (start, end) in zip(
                vectors, pairwise(accumulate(ranks, initial=0))
            ):
                matrix[indices] = features[:, start:end]
    return vectors, found_mask


def _compute_moments(
    pairs: pa.Table, partners: pa.Table, problems: Sequence[Problem]
) -> Iterator[_Moments]:
    """Sum the moments of a pack's ids over the partners that have vectors, in bounded chunks of ids and pairs."""
    ranks = [problem.rank for problem in problems]
    ids = pairs["id"].chunk(0)
    partner_ids = pairs["partner"].chunk(0)
    vectors, found_mask = _lookup_vectors(partner_ids.dictionary, partners, ranks)
    partner_codes = np.asarray(partner_ids.indices)
    part = np.asarray(pairs["part"])
    sums = (
        np.array([pairs[name] for name in _SUMS], dtype=np.float64)
        * found_mask[partner_codes]
    )
    offsets = np.append(0, np.cumsum(np.bincount(ids.indices)))
    id_chunks = np.arange(len(ids.dictionary)) // max(
        1, _MOMENTS_AT_ONCE // (max(ranks) + 1) ** 2
    )
    starts = np.flatnonzero(
        np.diff(id_chunks + offsets[:-1] * max(ranks) // _VALUES_AT_ONCE, prepend=-1)
    )
    for start, end in pairwise([*starts, len(ids.dictionary)]):
        tiles = [
            (partner_codes[idx], part[idx], sums.take(idx, 1) * mask)
            for idx, mask in _iter_tiles(offsets[start : end + 1])
        ]
        counts, matrices = zip(
            *(
                _sum_tiles(tiles, matrix, problem.parts)
                for matrix, problem in zip(vectors, problems)
            )
        )
        yield _Moments(
            ids.dictionary[start:end], np.column_stack(counts), list(matrices)
        )


def _iter_tiles(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run of ids with similar pair counts, yield padded pair indices (one row per id) and a validity mask."""
    pair_counts = np.diff(offsets)
    starts = np.flatnonzero(np.diff(np.floor(2 * np.log2(pair_counts)), prepend=-1))
    for start, end in pairwise([*starts, len(pair_counts)]):
        indices = offsets[start:end, None] + np.arange(pair_counts[end - 1])
        yield indices, indices < offsets[start + 1 : end + 1, None]


def _sum_tiles(
    tiles: list[tuple], vectors: np.ndarray, parts: Collection[int]
) -> tuple[np.ndarray, np.ndarray]:
    counts, moments = [], []
    for partner_codes, part, sums in tiles:
        sums = sums * np.isin(part, list(parts), kind="sort")
        counts.append(sums[0].sum(axis=1).astype(np.int64))
        moments.append(sum_moments(vectors.take(partner_codes, axis=0), *sums))
    return np.concatenate(counts), np.concatenate(moments)


def _solve(problems: Sequence[Problem], moments: _Moments) -> pa.RecordBatch:
    ridge_terms = np.maximum(moments.counts, 1) * [
        problem.reg_param for problem in problems
    ]
    features, errors = zip(
        *(
            problem.rule(*args)
            for problem, *args in zip(problems, moments.matrices, ridge_terms.T)
        )
    )
    penalties = ridge_terms * np.column_stack(
        [(vectors**2).sum(axis=1) for vectors in features]
    )
    solutions = _rows(
        moments,
        features=np.hstack(features),
        squared_error=np.column_stack(errors),
        penalty=penalties,
    )
    return solutions.filter(moments.counts.any(axis=1))


def _moment_rows(moments: _Moments) -> pa.RecordBatch:
    return _rows(
        moments,
        moments=np.hstack(
            [matrices.reshape(len(matrices), -1) for matrices in moments.matrices]
        ),
    )


def _rows(stats: _Moments, **columns: np.ndarray) -> pa.RecordBatch:
    """Build a batch with one row per id, using empty arrays for any output columns not provided."""
    arrays = (
        from_matrix(columns.get(name, np.zeros((len(stats.ids), 0))))
        for name in _FIGURES
    )
    return pa.record_batch(
        [stats.ids, from_matrix(stats.counts), *arrays], ["id", "n_ratings", *_FIGURES]
    )


def _sum_shard_moments(
    batches: Iterable[pa.RecordBatch], problems: Sequence[Problem]
) -> _Moments:
    counts = flat_moments = 0
    for batch in batches:
        counts += to_matrix(batch["n_ratings"]).sum(axis=0)
        flat_moments += to_matrix(batch["moments"]).sum(axis=0)
    dims = [problem.rank + 1 for problem in problems]
    matrices = [
        values.reshape(1, dim, dim)
        for values, dim in zip(np.split(flat_moments, np.cumsum(np.square(dims))), dims)
    ]
    return _Moments(batch["id"][:1], counts[None].astype(np.int64), matrices)
