"""Group near-duplicate documents using SimHash fingerprints (Charikar, 2002) indexed in BK-trees.

Querying every tree with every fingerprint would be quadratic. Fingerprints within Hamming distance k
differ in at most k bit blocks (Manku et al., 2007), so each is assigned to one bucket per combination
of matching blocks. Each bucket is split into shards of bounded size, one tree is built per shard,
and a distributed join replicates each tree to the shards of its own bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from shelfrank.functions.arrays import to_lists
from shelfrank.llm.bk_trees import build_trees, search_trees
from shelfrank.llm.components import find_component_roots
from shelfrank.llm.documents import (
    select_id_and_text,
    map_chunks,
    deduplicate_by_doc_id,
)
from shelfrank.llm.ragged import Ragged, lengths_to_offsets
from shelfrank.operators.skew import lookup, repartition_by_keys
from shelfrank.schema import require_positive
from shelfrank.sources.scratch import materialize, materialize_scoped

_BITS = 64
_HASH_SEED = 42
_MAX_AGREEING_BLOCKS = 4
_SHINGLES_PER_BATCH = 2**15


def compute_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return the ``doc_id`` and 64-bit SimHash ``fingerprint`` of every row.

    A bit is set if it is set in the XXH64 of more than half the shingles, after lowercasing A-Z. A
    text with too few words forms a single shingle. Null texts and texts without words hash to zero.
    """
    require_positive(shingle_words=shingle_words)

    def fingerprint_chunk(chunk: pa.RecordBatch) -> list:
        hashes = b"".join(
            _compute_simhash(text, shingle_words)
            for text in chunk["text"].cast(pa.binary()).to_pylist()
        )
        return [chunk["doc_id"], np.frombuffer(hashes, ">i8").astype(np.int64)]

    return map_chunks(
        select_id_and_text(documents),
        fingerprint_chunk,
        "doc_id long, fingerprint long",
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = 512,
) -> DataFrame:
    """Find connected components, linking documents whose fingerprints differ in at most ``max_distance`` bits.

    Returns one row per document with ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id
    in its component. No edge is missed, regardless of ``shard_size``. Texts without words share
    fingerprint zero and are linked like any other. Input is deduplicated with ``deduplicate_by_doc_id``.
    """
    require_positive(shard_size=shard_size)
    if not 0 <= max_distance <= _BITS // 4:
        raise ValueError(
            f"max_distance must be between 0 and {_BITS // 4}, not {max_distance!r}"
        )

    def assign_components() -> DataFrame:
        fingerprints = materialize(
            compute_fingerprints(
                deduplicate_by_doc_id(select_id_and_text(documents)), shingle_words
            )
        )
        nodes = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        roots = find_component_roots(link_fingerprints(nodes, max_distance, shard_size))
        labels = nodes.join(roots, "node", "left").selectExpr(
            "fingerprint", "nvl(root, node) AS component_id"
        )
        return lookup(fingerprints, materialize(labels), "fingerprint")

    return materialize_scoped(documents.sparkSession, assign_components)


def link_fingerprints(
    nodes: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return a sparse edge list with the same connected components as all pairs within ``max_distance``.

    ``nodes`` is a materialized table with one ``node`` per ``fingerprint``.
    """
    masks = lit(_bucket_masks(nodes.count(), max_distance, shard_size))
    members = nodes.select("*", explode(masks).alias("mask"))
    members = members.selectExpr(
        "xxhash64(mask, fingerprint & mask) AS bucket", "node", "fingerprint"
    )
    bucket_sizes = members.groupBy("bucket").count().where("count > 1")
    bucket_sizes = materialize(
        bucket_sizes.select("bucket", ceil(col("count") / shard_size).alias("n_shards"))
    )
    shards = (
        members.join(bucket_sizes, "bucket")
        .groupBy("bucket", pmod(xxhash64("node"), "n_shards").alias("shard"))
        .agg(collect_list(struct("node", "fingerprint")).alias("members"))
        .selectExpr(
            "bucket", "shard", "members.node AS nodes", "members.fingerprint AS prints"
        )
    )
    trees = materialize(
        shards.mapInArrow(
            _build_bk_trees, f"{shards.schema.toDDL()}, parents array<long>"
        )
    )

    replicated_trees = trees.withColumn("shard", explode(sequence(lit(0), "shard")))
    queries = trees.selectExpr(
        "bucket", "shard", "nodes AS query_nodes", "prints AS queries"
    )
    shard_pairs = repartition_by_keys(replicated_trees, "bucket", "shard").join(
        queries, ["bucket", "shard"]
    )
    return shard_pairs.mapInArrow(
        partial(_search_bk_trees, max_distance), "node long, root long"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[start + i : start + i + _SHINGLES_PER_BATCH]
                    for i in range(width)
                )
            ),
        )
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))), np.uint8
        )
        bit_counts += (
            np.unpackbits(hashes).reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _bucket_masks(
    n_fingerprints: int, max_distance: int, shard_size: int
) -> np.ndarray:
    """Build bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    Larger inputs use more and wider masks, so that unrelated fingerprints rarely overflow a shard.
    """
    target_bits = math.log2(max(1, n_fingerprints / shard_size))
    candidates = range(1, _MAX_AGREEING_BLOCKS + 1)
    n_matching = next(
        (n for n in candidates if _BITS * n / (n + max_distance) >= target_bits),
        candidates[-1],
    )
    n_blocks = n_matching + max_distance
    block_masks = [
        sum(1 << bit for bit in range(block, _BITS, n_blocks))
        for block in range(n_blocks)
    ]
    return np.array(
        [sum(subset) for subset in combinations(block_masks, n_matching)], np.uint64
    ).view(np.int64)


def _as_ragged(lists: pa.Array) -> Ragged:
    return Ragged(
        np.asarray(lists.flatten()),
        lengths_to_offsets(np.asarray(pc.list_value_length(lists))),
    )


def _build_bk_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forest = _as_ragged(batch["prints"])
        yield batch.append_column(
            "parents", to_lists(build_trees(forest), forest.lengths)
        )


def _search_bk_trees(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each row's tree for its queries, and reduce a batch's matches to one edge per node."""
    for batch in batches:
        forest = _as_ragged(batch["prints"])
        queries = _as_ragged(batch["queries"])
        all_nodes = np.concatenate(
            [batch["nodes"].flatten(), batch["query_nodes"].flatten()]
        )
        nodes, node_index = np.unique(all_nodes, return_inverse=True)
        roots = np.arange(len(nodes))
        for query, match in search_trees(
            forest, np.asarray(batch["parents"].flatten()), queries, max_distance
        ):
            roots = _union_find(
                roots, node_index[len(forest.values) + query], node_index[match]
            )
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            [nodes[is_non_root], nodes[roots[is_non_root]]], ["node", "root"]
        )


def _union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each ``left`` and ``right`` pair, and return the root of every element."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
