"""Count hashed text windows across a corpus and annotate each occurrence with the result."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, bit_or, collect_list, inline, struct

from shelfrank.functions.arrays import to_lists
from shelfrank.llm.documents import map_chunks
from shelfrank.llm.hashing import mix64
from shelfrank.llm.ragged import Ragged, run_start_mask, utf8_bytes
from shelfrank.operators.skew import shuffle_partitions

_COMBINE_CHUNK_BYTES = 2**22


class Occurrences(NamedTuple):
    """Windows in a batch of texts: the text's ``row``, the window's ``position`` in it, and two content hashes."""

    row: np.ndarray
    position: np.ndarray
    hash: np.ndarray
    routing_hash: np.ndarray


def count_occurrences(
    documents: DataFrame, extractor: Callable[[Ragged], Occurrences]
) -> DataFrame:
    """Return one row per occurrence of each window that ``extractor`` finds in more than one document.

    The columns are ``doc_id``, ``position``, ``hash``, ``is_repeat`` (the window also occurs in a document
    with a smaller id) and the window's ``total`` count. The total is 0 for occurrences identified as
    repeats before the shuffle, and is correct for at least one occurrence of every window.

    Each chunk is pre-aggregated map-side. Only its lowest-id document containing a window goes to that
    window's bucket, along with the count for the others, which are salted to avoid skew from frequent
    windows. Occurrences are shuffled as arrays, which is much cheaper than one row each.
    """
    n_buckets = shuffle_partitions(documents.sparkSession)
    schema = "bucket int, hash array<long>, doc_id array<long>, position array<int>, weight array<int>"
    packed = map_chunks(
        documents,
        lambda chunk: _pack_occurrences(chunk, extractor, n_buckets),
        schema,
        _COMBINE_CHUNK_BYTES,
    )
    occurrences = packed.repartitionById(n_buckets, "bucket").select(
        "bucket", inline(arrays_zip("hash", "doc_id", "position", "weight"))
    )
    window_spec = Window.partitionBy("hash", "bucket")
    # A weight above 1 means the window also occurs in documents with larger ids.
    aggregates = {
        "first": "min(doc_id)",
        "last": f"max(if(weight > 1, {2**63 - 1}, doc_id))",
        "total": "sum(weight)",
    }
    counted = occurrences.withColumns(
        {name: F.expr(expr).over(window_spec) for name, expr in aggregates.items()}
    )
    duplicates = counted.where("weight = 0 OR first < last")
    return duplicates.selectExpr(
        "doc_id",
        "position",
        "hash",
        "weight = 0 OR doc_id > first AS is_repeat",
        "total",
    )


def collect_position_masks(positions: DataFrame) -> DataFrame:
    """Aggregate ``doc_id`` and ``position`` rows into a ``marks`` array of 64-bit position masks per document."""
    bit = F.expr("shiftleft(1L, int(position % 64))")
    masks = positions.groupBy("doc_id", F.expr("position DIV 64").alias("word")).agg(
        bit_or(bit).alias("bits")
    )
    return masks.groupBy("doc_id").agg(
        collect_list(struct("word", "bits")).alias("marks")
    )


def decode_position_masks(mask_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and position of every set bit in a column produced by ``collect_position_masks``."""
    masks = mask_lists.flatten()
    bits = np.unpackbits(
        np.asarray(masks.field("bits")).view(np.uint8), bitorder="little"
    )
    mask_idx, bit = np.divmod(np.flatnonzero(bits), 64)
    return (
        np.asarray(pc.list_parent_indices(mask_lists))[mask_idx],
        64 * np.asarray(masks.field("word"))[mask_idx] + bit,
    )


def _pack_occurrences(
    chunk: pa.RecordBatch, extractor: Callable[[Ragged], Occurrences], n_buckets: int
) -> list:
    occurrences = extractor(utf8_bytes(chunk["text"]))
    doc_id = np.asarray(chunk["doc_id"])[occurrences.row]
    weight = _combined_weights(occurrences.hash, doc_id)
    salt = np.where(weight == 0, mix64(doc_id.view(np.uint64)), 0)
    bucket = ((occurrences.routing_hash + salt) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )

    order = np.argsort(bucket, kind="stable")
    bucket_starts = np.flatnonzero(run_start_mask(bucket[order]))
    sizes = np.diff(bucket_starts, append=len(order))
    columns = (
        occurrences.hash.view(np.int64),
        doc_id,
        occurrences.position.astype(np.int32),
        weight,
    )
    return [
        bucket[order[bucket_starts]].astype(np.int32),
        *(to_lists(column[order], sizes) for column in columns),
    ]


def _combined_weights(hashes: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Return weights that sum to each hash's count and are 0 outside the lowest-id document containing it."""
    group, unique_hashes = pd.factorize(hashes)
    min_doc_id = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_id, group, doc_id)
    in_first_doc = doc_id == min_doc_id[group]
    representative_idx = np.empty(len(unique_hashes), np.int64)
    representative_idx[group[in_first_doc]] = np.flatnonzero(in_first_doc)
    weight = in_first_doc.astype(np.int32)
    weight[representative_idx] += np.bincount(
        group[~in_first_doc], minlength=len(unique_hashes)
    )
    return weight
