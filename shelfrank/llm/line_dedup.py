"""Remove exact and near-duplicate lines using built-in DataFrame functions only.

1. Deduplicate exact copies. Each distinct line is identified by its first occurrence, ``(doc_id, line_no)``.
2. Split MinHash signatures over character shingles into LSH bands; lines with an equal band share a bucket.
3. Verify every bucket member against the bucket's most frequent line, its pivot. This
   connects a group of near-duplicates with one comparison per line.
4. Verify each line not yet connected to its pivot against the bucket members in other
   components. The result is therefore equivalent to verifying all pairs in each bucket.
5. Keep the first line of each connected component.
"""

from __future__ import annotations

import operator
import random
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    array_except,
    array_join,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    encode,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    getbit,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    xxhash64,
)

from shelfrank.llm.components import find_component_roots
from shelfrank.llm.documents import select_id_and_text, deduplicate_by_doc_id
from shelfrank.llm.expressions import (
    projection_barrier,
    has_word,
    let,
    pushdown_barrier,
    aggregate_by_key,
)
from shelfrank.operators.merging import union_with_label
from shelfrank.operators.skew import Facts, lookup, shuffle_partitions
from shelfrank.schema import require_positive
from shelfrank.sources.scratch import (
    materialize,
    materialize_scoped,
    releasing_shuffles,
    session_setting,
)

_BYTES_PER_CHARACTER = 2
_BANDS_PER_PART = 2
# Keeping this many of a long line's smallest shingle hashes per bin leaves about one bin in a thousand empty.
_CANDIDATES_PER_BIN = 7
# A task has several groups per line, and aggregation slows sharply once they exceed this hash map's capacity.
_AGG_HASH_MAP_CAPACITY_CONF = (
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit",
    "19",
)
_BUCKETS_PER_LIST = 2**18
# Keep input partitions small, because a task holds the buckets of every signature it reads in memory.
_SIGNATURE_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes", "16m"
_SORT_FALLBACK_THRESHOLD_KEY = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)
_SKETCH_WORDS = 16
_MEMBERS_PER_TILE = 256


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH parameters for near-duplicate line detection.

    Lines match if the Jaccard similarity of their shingle sets (``shingle`` UTF-16 characters per shingle) is at
    least ``threshold``. A pair with similarity s is detected with probability about 1 - (1 - s^rows)^bands: by
    default 99.5% at 0.8, 99.94% at 0.85 and 99.998% at 0.9.
    """

    shingle: int = 9
    threshold: float = 0.8
    bands: int = 10
    rows: int = 4

    def __post_init__(self) -> None:
        require_positive(shingle=self.shingle, bands=self.bands, rows=self.rows)
        if (
            not 0 < self.threshold <= 1
            or self.bands % _BANDS_PER_PART
            or self.bands > 64
        ):
            raise ValueError(
                f"threshold must be in (0, 1] and bands an even number up to 64, not as in {self}"
            )


def remove_repeated_lines(
    documents: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Keep only the first line of each connected group of matching lines, ordered by document id and line number.

    Returns one row per document with ``doc_id``, the remaining ``text``, the original ``n_lines`` and ``n_removed``.
    Text is split on line feeds. Duplicates within a document are also removed. Blank lines are always kept, and
    lines shorter than a shingle match only exact copies. A null or empty text counts as one blank line.
    Input is deduplicated with ``deduplicate_by_doc_id``.
    """
    spark = documents.sparkSession
    documents = deduplicate_by_doc_id(select_id_and_text(documents))

    def compute_keep_masks() -> DataFrame:
        signatures = _materialize_signatures(documents, similarity)
        star_edges = materialize_scoped(
            spark, lambda: _build_star_edges(signatures, similarity.bands)
        )
        texts = materialize(
            _lookup_line_texts(
                star_edges.select(inline(array("pivot", "node"))), documents
            )
        )
        return _build_keep_masks(
            signatures,
            _find_duplicate_lines(star_edges, texts, similarity).select("node.*"),
        )

    with releasing_shuffles(spark):
        keep_masks = materialize_scoped(spark, compute_keep_masks)
    return _rebuild_texts(lookup(documents, keep_masks, "doc_id", "left"))


def _get_distinct_lines(documents: DataFrame) -> DataFrame:
    """Return the distinct non-blank lines, keyed by a 128-bit digest, with their first occurrence and count."""
    lines = documents.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    digest = xxhash64("line").alias("high"), xxhash64(lit(1), "line").alias("low")
    first_occurrence = F.min(struct("doc_id", "line_no")).alias("first")
    return (
        lines.where(has_word(col("line")))
        .groupBy(*digest)
        .agg(
            first_occurrence,
            any_value("line").alias("line"),
            count("*").alias("copies"),
        )
        .select("high", "low", "first.*", "line", "copies")
    )


def _encode_fixed_width(line_col: str) -> Column:
    """Encode a line at a fixed width per character, so shingles can be sliced without scanning the line."""
    return encode(line_col, "UTF-16BE")


def _shingle_starts(encoded_line: Column, shingle_size: int) -> Column:
    last_start = greatest(
        length(encoded_line) - _BYTES_PER_CHARACTER * shingle_size + 1, lit(1)
    )
    return sequence(lit(1), last_start, lit(_BYTES_PER_CHARACTER))


def _shingle_hash(encoded_line: Column, start: Column, shingle_size: int) -> Column:
    return xxhash64(substring(encoded_line, start, _BYTES_PER_CHARACTER * shingle_size))


def _materialize_signatures(
    documents: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Materialize one row per distinct line with its first occurrence, ``copies`` and ``buckets`` (one per band).

    The few signatures not fully determined by the smallest shingle hashes are recomputed from all
    shingles, so a signature depends only on the line's shingle set.
    """
    with session_setting(documents.sparkSession, *_AGG_HASH_MAP_CAPACITY_CONF):
        signatures = materialize(
            _compute_signatures(
                _get_distinct_lines(documents), similarity, _CANDIDATES_PER_BIN
            ),
            hashes=True,
        )
    incomplete = signatures.where("NOT is_settled").select(
        "high", "low", "doc_id", "line_no", "copies"
    )
    lines = (
        _lookup_line_texts(incomplete, documents)
        .select("node.*", "line")
        .join(incomplete, ["doc_id", "line_no"])
    )
    signatures = signatures.where("is_settled").unionByName(
        materialize(_compute_signatures(lines, similarity))
    )
    buckets = array(*(f"bucket{band}" for band in range(similarity.bands)))
    return signatures.select("doc_id", "line_no", "copies", buckets.alias("buckets"))


def _compute_signatures(
    lines: DataFrame, similarity: LineSimilarity, candidates_per_bin: int | None = None
) -> DataFrame:
    """Replace each line's text with one LSH bucket per band. Buckets are null in a signature ``part`` with no shingles.

    Uses one-permutation MinHash (Li, Owen and Zhang, 2012): a shingle's hash also assigns it to a single
    bin (one row of a band). An empty bin falls back to the minimum over its part under a bin-specific
    permutation. The digest stays in the grouping key, so the shingles are never shuffled.

    With ``candidates_per_bin``, a long line uses only its smallest shingle hashes, about that many per bin. If every
    bin gets one, the signature is exact and ``is_settled`` is true. Otherwise the line's buckets are invalid.
    """
    n_parts = similarity.bands // _BANDS_PER_PART
    n_bins = _BANDS_PER_PART * similarity.rows
    passthrough_cols = ["doc_id", "line_no", "copies"]
    encoded_line = col("characters")
    lines = lines.select(
        "high",
        "low",
        *passthrough_cols,
        projection_barrier(_encode_fixed_width("line")).alias("characters"),
    )
    cutoff = lit(2**32)
    if candidates_per_bin:
        cutoff = floor(
            cutoff
            * candidates_per_bin
            * n_parts
            * n_bins
            * _BYTES_PER_CHARACTER
            / length(encoded_line)
        )
    shingles = (
        lines.withColumn("cutoff", projection_barrier(cutoff))
        .withColumn("is_whole", col("cutoff") >= 2**32)
        .withColumn("start", explode(_shingle_starts(encoded_line, similarity.shingle)))
        .withColumn(
            "hash",
            pushdown_barrier(
                _shingle_hash(encoded_line, col("start"), similarity.shingle)
            ),
        )
        .withColumn("value", shiftrightunsigned("hash", 32))
        # Always keep the first shingle so that no line is dropped entirely.
        .where("is_whole OR start = 1 OR value < cutoff")
        .withColumn("part", expr(f"int(shiftright((hash & 65535) * {n_parts}, 16))"))
        .withColumn(
            "bin", expr(f"shiftright((shiftright(hash, 16) & 65535) * {n_bins}, 16)")
        )
    )
    # Multiplying by an odd number permutes the 32-bit values.
    rng = random.Random(0)
    fallbacks = (
        f"value * {rng.getrandbits(31) | 1} & {2**32 - 1} | {2**32}"
        for _ in range(n_bins)
    )
    min_hashes = [
        expr(
            f"min(if(bin = {n}, value, {fallback})) FILTER (WHERE is_whole OR bin = {n} AND value < cutoff)"
        )
        for n, fallback in enumerate(fallbacks)
    ]
    bands = [
        min_hashes[start : start + similarity.rows]
        for start in range(0, n_bins, similarity.rows)
    ]
    parts = shingles.groupBy("high", "low", "part").agg(
        *(
            expr(f"max({name}) FILTER (WHERE start = 1) AS {name}")
            for name in [*passthrough_cols, "is_whole"]
        ),
        *(
            xxhash64("part", lit(band_idx), *band).alias(f"band{band_idx}")
            for band_idx, band in enumerate(bands)
        ),
        reduce(operator.and_, map(isnotnull, min_hashes)).alias("is_full"),
    )
    buckets = (
        expr(
            f"max(band{band % _BANDS_PER_PART}) FILTER (WHERE part = {band // _BANDS_PER_PART}) AS bucket{band}"
        )
        for band in range(similarity.bands)
    )
    is_complete = expr(f"max(is_whole) OR count_if(is_full) = {n_parts} AS is_settled")
    return parts.groupBy("high", "low").agg(
        *(F.max(name).alias(name) for name in passthrough_cols), *buckets, is_complete
    )


def _find_shared_buckets(
    spark: SparkSession, entries: Facts, n_entries: int
) -> DataFrame:
    """Materialize each ``bucket`` that occurs more than once in ``entries``, which has about ``n_entries`` rows.

    Most buckets are unique, so counting would shuffle one row each. Instead they are shuffled in size-bounded lists,
    then sorted to make duplicates adjacent. Hot buckets would inflate their lists, so they are counted separately.
    """
    regular_entries, hot_entries = entries.split_hot("bucket")
    n_lists = max(shuffle_partitions(spark), n_entries // _BUCKETS_PER_LIST)
    bucket_lists = regular_entries.groupBy(pmod("bucket", n_lists)).agg(
        sort_array(collect_list("bucket")).alias("ordered")
    )
    exploded = bucket_lists.select(
        "ordered", posexplode("ordered").alias("at", "bucket")
    )
    shared_buckets = exploded.where(
        "bucket = get(ordered, at + 1) AND NOT bucket <=> get(ordered, at - 1)"
    ).select("bucket")
    if hot_entries is not None:
        shared_buckets = shared_buckets.union(
            hot_entries.groupBy("bucket").count().where("count > 1").select("bucket")
        )
    with session_setting(spark, *_SIGNATURE_PARTITION_BYTES_CONF), session_setting(
        spark, _SORT_FALLBACK_THRESHOLD_KEY, str(n_lists + 1)
    ):
        return materialize(shared_buckets, hashes=True)


def _build_star_edges(signatures: DataFrame, n_bands: int) -> DataFrame:
    """Build an edge from each ``pivot`` to every other ``node`` in its buckets, with a bitmask of those ``bands``."""
    entries = signatures.select(
        "*", posexplode("buckets").alias("band", "bucket")
    ).where("bucket IS NOT NULL")
    entries = Facts(entries, "bucket")
    shared_buckets = _find_shared_buckets(
        signatures.sparkSession, entries, signatures.count() * n_bands
    )
    members = entries.lookup({"bucket": shared_buckets}, "semi").withColumn(
        "node", struct("doc_id", "line_no")
    )
    members = materialize(
        members.selectExpr("bucket", "node", "copies", "shiftleft(1L, band) AS band")
    )
    pivots = aggregate_by_key(
        members, "bucket", expr("min(struct(-copies, node)).node").alias("pivot")
    )
    pairs = members.join(pivots, "bucket").where("node != pivot")
    return pairs.groupBy("pivot", "node").agg(bit_or("band").alias("bands"))


def _lookup_line_texts(line_ids: DataFrame, documents: DataFrame) -> DataFrame:
    """Look up the text of each distinct ``(doc_id, line_no)`` in ``line_ids``, returning ``node`` and ``line``."""
    line_numbers = materialize(
        line_ids.groupBy("doc_id").agg(collect_set("line_no").alias("wanted"))
    )
    doc_lines = lookup(documents, line_numbers, "doc_id").select(
        "doc_id", "wanted", split("text", "\n").alias("lines")
    )
    selected_lines = doc_lines.selectExpr(
        "doc_id", "inline(transform(wanted, at -> (at AS line_no, lines[at] AS line)))"
    )
    return selected_lines.selectExpr("struct(doc_id, line_no) AS node", "line")


def _hash_shingles(line_col: str, shingle_size: int) -> Column:
    """Return an array with the 64-bit hash of every shingle in a line."""

    def compute_hashes(encoded_line: Column) -> Column:
        return transform(
            _shingle_starts(encoded_line, shingle_size),
            lambda start: _shingle_hash(encoded_line, start, shingle_size),
        )

    return let(_encode_fixed_width(line_col), compute_hashes)


def _with_shingle_set(texts: DataFrame, line_col: str, shingle_size: int) -> DataFrame:
    """Replace the text in ``line_col`` with its distinct shingle hashes."""
    shingled = texts.withColumn(
        line_col, projection_barrier(_hash_shingles(line_col, shingle_size))
    )
    return shingled.withColumn(line_col, projection_barrier(array_distinct(line_col)))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Filter materialized node pairs by exact Jaccard similarity. Each left shingle set is built only once."""
    pairs = pairs.toDF("a", "b")
    left_lines = texts.toDF("a", "left").join(pairs.select("a").distinct(), "a")
    # Regenerating the join key forces a separate shuffle of the sets, so Spark can split a hot pivot's pairs.
    left_lines = _with_shingle_set(left_lines, "left", similarity.shingle).withColumn(
        "a", projection_barrier(col("a"))
    )
    joined = pairs.join(texts.toDF("b", "right"), "b").join(left_lines, "a")
    # Prefilter by length: a line cannot have more shingles than bytes.
    joined = joined.where(
        expr("octet_length(right) / size(left)") >= similarity.threshold
    )
    joined = joined.withColumn(
        "right", projection_barrier(_hash_shingles("right", similarity.shingle))
    )
    joined = joined.withColumn(
        "missing", projection_barrier(size(array_except("left", "right")))
    )
    # The right set's size lies between the intersection size and its raw shingle count. These bounds decide most pairs.
    may_match, must_match, matches = (
        expr(f"(size(left) - missing) / ({n_right} + missing)") >= similarity.threshold
        for n_right in (
            "size(left) - missing",
            "size(right)",
            "size(array_distinct(right))",
        )
    )
    return joined.where(may_match & (must_match | matches)).select("a", "b")


def _find_duplicate_lines(
    star_edges: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the ``node`` of every line in the same connected component as an earlier line."""
    roots = find_component_roots(
        _verify_pairs(star_edges.select("pivot", "node"), texts, similarity)
    )

    def with_root(df: DataFrame, node_col: str, root_col: str) -> DataFrame:
        return df.join(roots.toDF(node_col, root_col), node_col, "left").withColumn(
            root_col, coalesce(root_col, node_col)
        )

    members = with_root(with_root(star_edges, "pivot", "pivot_root"), "node", "root")
    members = materialize(
        members.withColumn("is_apart", expr("root != pivot_root")).drop("pivot_root")
    )
    cross_edges = _verify_pairs(
        materialize(_find_candidate_pairs(members, texts, similarity)),
        texts,
        similarity,
    )
    merged_roots = find_component_roots(
        with_root(with_root(cross_edges, "a", "a_root"), "b", "b_root").select(
            "a_root", "b_root"
        )
    )
    return roots.unionByName(merged_roots).select("node")


def _find_candidate_pairs(
    members: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Find potentially similar pairs that share a bucket but belong to different components.

    Each pivot's members are salted into tiles to spread large groups across tasks. Sketches prune pairs
    with no false negatives: each differing bit implies a shingle that only one of the lines contains.
    """
    group_sizes = aggregate_by_key(
        members, "pivot", count("*").alias("n"), expr("any(is_apart)").alias("is_open")
    )
    group_sizes = group_sizes.where("is_open AND n > 1").select(
        "pivot", ceil(col("n") / _MEMBERS_PER_TILE).alias("n_tiles")
    )
    members = members.join(group_sizes, "pivot")
    sketches = _build_sketches(texts.join(members, "node", "semi"), similarity.shingle)
    members = materialize(members.join(sketches, "node"))

    disconnected = members.where("is_apart").withColumn(
        "tile", explode(sequence(lit(0), col("n_tiles") - 1))
    )
    salted = members.withColumn("tile", pmod(xxhash64("node"), "n_tiles"))
    hamming_distance = reduce(
        operator.add,
        (expr(f"bit_count(a.bits{n} ^ b.bits{n})") for n in range(_SKETCH_WORDS)),
    )
    max_distance = expr("a.size + b.size") * (
        (1 - similarity.threshold) / (1 + similarity.threshold)
    )
    join_condition = expr(
        "a.pivot = b.pivot AND a.tile = b.tile AND a.bands & b.bands != 0"
        " AND (NOT b.is_apart OR a.root < b.root)"
    )
    may_match = greatest(hamming_distance, expr("abs(a.size - b.size)")) <= ceil(
        max_distance
    )
    pairs = disconnected.alias("a").join(salted.alias("b"), join_condition & may_match)
    return pairs.selectExpr("a.node AS a", "b.node AS b").distinct()


def _build_sketches(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Compute each line's shingle set ``size`` and a parity bitmap in which every shingle flips one bit."""
    hashes = _with_shingle_set(texts, "line", shingle_size).select(
        "node", explode_outer("line").alias("hash")
    )
    shingle_bits = hashes.selectExpr(
        "node.*",
        f"pmod(shiftright(hash, 6), {_SKETCH_WORDS}) AS word",
        "shiftleft(1L, int(hash & 63)) AS bit",
    )
    words = (
        expr(f"nvl(bit_xor(bit) FILTER (WHERE word = {n}), 0) AS bits{n}")
        for n in range(_SKETCH_WORDS)
    )
    sketches = shingle_bits.groupBy("doc_id", "line_no").agg(
        count("*").alias("size"), *words
    )
    return sketches.withColumn("node", struct("doc_id", "line_no")).drop(
        "doc_id", "line_no"
    )


def _build_keep_masks(
    distinct_lines: DataFrame, duplicate_lines: DataFrame
) -> DataFrame:
    """Build each document's ``kept`` bitmasks (one per 64 lines) from ``distinct_lines`` minus ``duplicate_lines``."""
    line_ids = union_with_label(
        {False: distinct_lines.select("doc_id", "line_no"), True: duplicate_lines},
        "is_matched",
    )
    bit = "shiftleft(1L, line_no % 64)"
    masks = line_ids.groupBy("doc_id", shiftright("line_no", 6).alias("word")).agg(
        expr(f"bit_or({bit}) & ~bit_or(if(is_matched, {bit}, 0)) AS bits")
    )
    sorted_masks = masks.groupBy("doc_id").agg(
        sort_array(collect_list(struct("word", "bits"))).alias("masks")
    )
    padding = "array_repeat(0L, own.word - nvl(get(masks, at - 1).word, -1) - 1)"
    return sorted_masks.selectExpr(
        "doc_id",
        f"flatten(transform(masks, (own, at) -> {padding} || array(own.bits))) AS kept",
    )


def _rebuild_texts(documents: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the lines whose bits are set in ``kept``."""

    def should_keep(line: Column, line_no: Column) -> Column:
        bit = getbit(get("kept", shiftright(line_no, 6)), line_no.bitwiseAND(63))
        return bit.eqNullSafe(1) | ~has_word(line)

    doc_lines = documents.select(
        "doc_id", "kept", projection_barrier(split("text", "\n")).alias("lines")
    )
    return doc_lines.withColumn(
        "staying", projection_barrier(F.filter("lines", should_keep))
    ).select(
        "doc_id",
        array_join("staying", "\n").alias("text"),
        size("lines").cast("long").alias("n_lines"),
        (size("lines") - size("staying")).cast("long").alias("n_removed"),
    )
