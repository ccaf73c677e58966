"""The table of documents, and how its texts reach NumPy code in chunks of a bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    shiftrightunsigned,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.operators.skew import lookup
from shelfrank.schema import (
    filter_not_null,
    require_columns,
    require_integers,
    require_positive,
)
from shelfrank.sources.scratch import materialize

CHUNK_BYTES = 2**20
# Even an empty text costs a task some memory, so each row counts this much more.
_ROW_BYTES = 256


def select_id_and_text(documents: DataFrame, *others: str) -> DataFrame:
    """``doc_id`` as a long, ``text`` with null as the empty string, and the ``others`` unchanged."""
    require_columns(require_integers(documents, ["doc_id"]), ["text", *others])
    text = coalesce(col("text").cast("string"), lit(""))
    return documents.select(col("doc_id").cast("long"), text.alias("text"), *others)


def select_id_and_valid_text(documents: DataFrame, *others: str) -> DataFrame:
    """``id_and_text`` for code that decodes it. Bytes that aren't valid UTF-8 become U+FFFD."""
    return select_id_and_text(documents, *others).withColumn(
        "text", make_valid_utf8("text")
    )


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """One row per ``doc_id``, for the operators that compare documents with each other.

    Rows without an id are left out. Of rows that share one, the row with the greatest text stands.
    Only the id column is read to find out whether there are any.
    """
    documents = filter_not_null(
        require_columns(documents, ["doc_id", "text"]), "doc_id"
    )
    repeated = documents.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return documents
    repeated = materialize(repeated)
    rows = lookup(
        documents.select("doc_id", "text", F.struct("*").alias("row")),
        repeated,
        "doc_id",
        "semi",
    )
    chosen = rows.groupBy("doc_id").agg(
        max_by("row", F.struct("text", to_json("row"))).alias("row")
    )
    return exclude_documents(documents, repeated).union(chosen.select("row.*"))


def exclude_documents(documents: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose ``doc_id`` isn't in ``unwanted``."""
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    return lookup(
        rows, materialize(unwanted.select("doc_id").distinct()), "doc_id", "anti"
    ).select("row.*")


def bounded_sample(rows: DataFrame, max_rows: int, seed: int, *keys: str) -> DataFrame:
    """A sample of at most ``max_rows`` rows, chosen by a hash of their ``keys`` and so the same in any layout.

    Nearly all rows are dropped where they are read, so the final choice is among few.
    """
    require_positive(max_rows=max_rows)
    draw = shiftrightunsigned(xxhash64(lit(seed), *keys), 1)
    return (
        rows.where(draw <= 2.0**64 * max_rows / max(1, rows.count()))
        .orderBy(draw)
        .limit(max_rows)
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    size: int,
    column: str = "text",
    row_bytes: int = _ROW_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows, with at most ``size`` bytes in ``column`` before the last row."""
    for batch in batches:
        lengths = (
            np.asarray(pc.binary_length(batch[column]), dtype=np.int64) + row_bytes
        )
        firsts = np.flatnonzero(
            np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1)
        )
        for first, end in pairwise([*firsts, len(batch)]):
            yield batch.slice(first, end - first)


def map_chunks(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], list],
    schema: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``work`` to ``chunks`` of rows with a ``text``. It returns one array per field of ``schema``."""
    return flat_map_chunks(rows, lambda chunk: [work(chunk)], schema, size)


def flat_map_chunks(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Iterable[list]],
    schema: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``map_chunks``, for ``work`` whose result may be large and so comes in several parts."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def each_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, size):
            yield from (
                pa.record_batch(columns, schema=arrow_schema) for columns in work(chunk)
            )

    return rows.mapInArrow(each_chunk, struct)
