"""Helpers for passing text to Python workers in size-bounded chunks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicprep.llm.expressions import null_to_empty

# Spark sizes batches by row count, so split them into chunks of about this many bytes. One long text may exceed it.
CHUNK_BYTES = 2 << 20


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    return docs.select(
        F.col("doc_id").cast("bigint"),
        F.make_valid_utf8(null_to_empty("text")).alias("text"),
    )


def _row_sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_integer(column.type):
        return column.to_numpy()
    return (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )(column).to_numpy()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of whole rows, sized by a non-null ``column`` of strings, lists or counts."""
    for batch in batches:
        chunk_ids = np.cumsum(_row_sizes(batch[column])) // CHUNK_BYTES
        _, starts, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, counts)


def to_list_array(rows: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array from one or more NumPy arrays."""
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate(rows).astype(dtype, copy=False)
    )
