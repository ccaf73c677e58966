"""Skew-aware joins and splits for tables dominated by one user, book or duplicated row."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    least,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from shelfrank.sources.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.shelfrank.broadcastBytes"
HOT_KEY_ROWS_SETTING = "spark.shelfrank.hotKeyRows"

# A join key is a column name, or a tuple of names for a composite key.
Key = str | tuple[str, ...]

_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_DEFAULT_HOT_KEY_ROWS = 50_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
# A key with fewer rows than 1 / _SLICES_PER_PARTITION of an average partition causes negligible skew.
_SLICES_PER_PARTITION = 32
_SHARES_PER_PARTITION = 8
_ROW_OVERHEAD_BYTES = 16
_KEYS_PER_FILTER_WORD = 8


class Facts:
    """A large fact table, joined on each of its ``keys`` to a lookup table with one row per key.

    Hot values are detected lazily for all join keys in a single pass over a sample. The sample
    affects only partitioning, never the join result.
    """

    def __init__(self, rows: DataFrame, *keys: Key):
        self._rows = rows
        self._keys = [_columns(key) for key in keys]

    def lookup(self, tables: Mapping[Key, DataFrame], how: str = "inner") -> DataFrame:
        """Join each lookup table on its key (inner, left, semi or anti), keeping the fact columns first.

        A lookup table may be read twice, so it should be stored or materialized. Small tables are
        broadcast to avoid shuffling the fact table. Otherwise both sides are shuffled and hot keys
        are salted. Shuffle joins run first, so columns from broadcast joins are never shuffled.
        A sort-merge join is used only if the lookup table's size per partition exceeds the broadcast limit.
        """
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"unsupported join type {how!r}")
        spark, joined = self._rows.sparkSession, self._rows
        limit = broadcast_limit(spark)
        sizes = {key: _broadcast_size_bytes(table) for key, table in tables.items()}
        for join_key in sorted(tables, key=lambda join_key: sizes[join_key] <= limit):
            key_cols, table = _columns(join_key), tables[join_key]
            join_hint = (
                "shuffle_hash"
                if sizes[join_key] <= limit * shuffle_partitions(spark)
                else "merge"
            )
            if sizes[join_key] <= limit:
                joined = joined.join(broadcast(table), key_cols, how)
            elif self._keys.index(key_cols) in self._hot:
                joined = self._salted_join(joined, table, key_cols, how, join_hint)
            else:
                joined = joined.join(table.hint(join_hint), key_cols, how)
        output_cols = dict.fromkeys(
            name for table in (self._rows, *tables.values()) for name in table.columns
        )
        return joined.select(*(name for name in output_cols if name in joined.columns))

    def split_hot(self, key: Key) -> tuple[DataFrame, DataFrame | None]:
        """Split into non-hot and hot-key rows. The second result is None if no hot keys were detected."""
        if self._keys.index(_columns(key)) not in self._hot:
            return self._rows, None
        rows = self._with_shares(self._rows, _columns(key))
        return rows.where("_shares IS NULL").drop("_shares"), rows.where(
            "_shares IS NOT NULL"
        ).drop("_shares")

    @cached_property
    def _hot(self) -> dict[int, DataFrame]:
        """Map each join key's index to a table of hot value hashes (``_hash``) and salt bucket counts (``_shares``).

        A hot value fills at least 1/32 of a partition, so each table has at most 32 rows per shuffle partition.
        """
        spark = self._rows.sparkSession
        hot_key_threshold = int(
            spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
        )
        sample_threshold = min(hot_key_threshold, _SAMPLED_ROWS_PER_HOT_KEY)
        n_partitions = shuffle_partitions(spark)
        sample = self._rows.select(
            *{name for key in self._keys for name in key}
        ).sample(sample_threshold / hot_key_threshold, 0)
        hashes = sample.select(
            posexplode(array(*(xxhash64(*key) for key in self._keys))).alias(
                "key", "_hash"
            )
        )
        candidates = materialize(
            hashes.groupBy("key", "_hash")
            .count()
            .where(col("count") >= sample_threshold)
        )
        n_salt_buckets = _SHARES_PER_PARTITION * least(
            floor(col("count") / sample_threshold), lit(n_partitions)
        )
        return {
            key_index: candidates.where(
                f"key = {key_index} AND count * {_SLICES_PER_PARTITION * n_partitions} >= {total}"
            ).select("_hash", n_salt_buckets.alias("_shares"))
            for key_index, total in candidates.groupBy("key").sum("count").collect()
        }

    def _with_shares(self, rows: DataFrame, key: list[str]) -> DataFrame:
        hot_keys = broadcast(self._hot[self._keys.index(key)])
        return (
            rows.withColumn("_hash", xxhash64(*key))
            .join(hot_keys, "_hash", "left")
            .drop("_hash")
        )

    def _salted_join(
        self, rows: DataFrame, table: DataFrame, key: list[str], how: str, method: str
    ) -> DataFrame:
        schema = self._rows.schema
        salt_cols = [
            field.name
            for field in schema
            if isinstance(field.dataType, NumericType | StringType)
        ]
        # Hash the input partition id too, to spread duplicate rows. Unlike a random salt, it is
        # stable across task retries.
        salt = coalesce(
            pmod(xxhash64(spark_partition_id(), *salt_cols), "_shares"), lit(0)
        )
        # Equal keys produce the same hash only if their types match.
        table = table.withColumns(
            {name: col(name).try_cast(schema[name].dataType) for name in key}
        )
        salted_df = self._with_shares(rows, key).withColumn("_salt", salt)
        replicated_df = self._with_shares(table, key).withColumn(
            "_salt", expr("explode(sequence(0, nvl(_shares, 1) - 1))")
        )
        return (
            salted_df.drop("_shares")
            .join(replicated_df.drop("_shares").hint(method), [*key, "_salt"], how)
            .drop("_salt")
        )


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a single materialized lookup table with one row per key. See ``Facts.lookup``."""
    return lookup_each(rows, {tuple(_columns(on)): table}, how)


def lookup_each(
    rows: DataFrame, tables: Mapping[Key, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to one materialized table per key. Chaining ``lookup`` would recompute the earlier joins."""
    return Facts(rows, *tables).lookup(tables, how)


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join ``rows`` against a materialized table of ``keys``, optimized for a low match rate.

    If the keys are too large to broadcast, a Bloom filter within the broadcast limit is sent instead.
    Only possible matches are then shuffled for the exact anti join.
    """
    key_cols = keys.columns
    max_words = broadcast_limit(rows.sparkSession) // (_ROW_OVERHEAD_BYTES + 16)
    # Equal keys produce the same hash only if their types match.
    if (
        max_words < 1
        or rows.select(key_cols).dtypes != keys.dtypes
        or fits_broadcast(keys)
    ):
        return lookup(rows, keys, key_cols, "anti")
    key_hash = xxhash64(*key_cols)
    word_index = shiftrightunsigned(key_hash, 18) % min(
        max_words, 1 + keys.count() // _KEYS_PER_FILTER_WORD
    )
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))" for shift in (0, 6, 12)
    )
    hash_cols = {"_digest": key_hash, "_word": word_index}
    bloom_filter = materialize(
        keys.withColumns(hash_cols)
        .groupBy("_word")
        .agg(expr(f"bit_or({mask}) AS _bits"))
    )
    probed_df = rows.withColumns(hash_cols).join(
        broadcast(bloom_filter), "_word", "left"
    )
    may_match = expr(f"({mask}) & ~nvl(_bits, 0) = 0")
    unmatched_df, candidate_df = (
        probed_df.where(condition).drop("_bits", *hash_cols)
        for condition in (~may_match, may_match)
    )
    return unmatched_df.unionByName(lookup(candidate_df, keys, key_cols, "anti"))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions, for compute-heavy work on small inputs."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in uncompressed bytes, or -1 if broadcasting is disabled."""
    if _auto_broadcast_threshold(spark) < 0:
        return -1
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast.

    True if its file size is within the session's auto-broadcast threshold, or its uncompressed size
    is at most ``spark.shelfrank.broadcastBytes``. Always false if broadcasting is disabled.
    """
    return _broadcast_size_bytes(table) <= broadcast_limit(table.sparkSession)


def _broadcast_size_bytes(table: DataFrame) -> float:
    """Return the uncompressed size, 0 if Spark would auto-broadcast the table, or infinity if broadcasting is disabled."""
    spark = table.sparkSession
    if broadcast_limit(spark) < 0:
        return float("inf")
    if (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _auto_broadcast_threshold(spark)
    ):
        return 0
    return table.selectExpr(f"coalesce(sum({row_size_sql(table)}), 0)").collect()[0][0]


def row_size_sql(table: DataFrame) -> str:
    """Return a SQL expression that estimates a row's uncompressed size in bytes."""
    return " + ".join([str(_ROW_OVERHEAD_BYTES), *map(_field_size_sql, table.schema)])


@contextmanager
def broadcast_value(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value and destroy the broadcast on exit. The caller must check the value's size."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def _columns(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _auto_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _field_size_sql(field: StructField) -> str:
    name = f"`{field.name}`"
    data_type = field.dataType
    if isinstance(data_type, StringType | BinaryType):
        return f"8 + coalesce(octet_length({name}), 0)"
    if isinstance(data_type, AtomicType):
        return "8"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"8 + 8 * coalesce(array_size({name}), 0)"
    return f"8 + coalesce(octet_length(to_json({name})), 0)"
