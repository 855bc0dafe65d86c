"""Apply vectorized functions to a DataFrame in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Vectorized code needs about 20x its input in working memory, and is fastest if it fits in CPU cache.
SLICE_BYTES = 2 << 20

Columns = Mapping[str, Any]


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow form of a Spark column list such as ``"doc_id long, text string"``."""
    return to_arrow_schema(StructType.fromDDL(columns))


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], columns: str
) -> DataFrame:
    """Apply ``func`` to each batch slice. It must return one array per column in ``columns``.

    A slice exceeds ``SLICE_BYTES`` of text by at most one row. Rows are never split.
    """
    schema = arrow_schema(columns)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _iter_slices(batch):
                yield pa.RecordBatch.from_pydict(func(batch_slice), schema=schema)

    apply.__name__ = func.__name__
    return df.mapInArrow(apply, columns)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], columns: str
) -> DataFrame:
    """Call ``func`` with each row's values as arguments. It may yield any number of output rows."""

    def apply(rows: list[tuple]) -> list[tuple]:
        return [output for row in rows for output in func(*row)]

    apply.__name__ = func.__name__
    return map_row_lists(df, apply, columns)


def map_row_lists(
    df: DataFrame, func: Callable[[list[tuple]], list[tuple]], columns: str
) -> DataFrame:
    """Call ``func`` with each batch slice as a list of row tuples. It must return the output rows."""
    names = arrow_schema(columns).names

    def apply(batch: pa.RecordBatch) -> Columns:
        output_rows = func(list(zip(*map(_python_values, batch.columns))))
        return {name: [row[i] for row in output_rows] for i, name in enumerate(names)}

    apply.__name__ = func.__name__
    return map_batches(df, apply, columns)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one element per slice ``values[offsets[i]:offsets[i + 1]]``."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    byte_offsets = (offsets * row_bytes).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_binary_array(array: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets delimiting its elements."""
    array = array.cast(pa.large_binary()).combine_chunks()
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _python_values(column: pa.Array) -> list:
    """Like ``to_pylist``, but convert nested integers in bulk, which is much faster."""
    if column.null_count or not len(column):
        return column.to_pylist()
    if pa.types.is_list(column.type):
        values = _python_values(column.flatten())
        offsets = column.offsets.to_numpy()
        return [
            values[start:end]
            for start, end in pairwise((offsets - offsets[0]).tolist())
        ]
    if pa.types.is_struct(column.type) and column.type.num_fields:
        names = [field.name for field in column.type]
        return [
            dict(zip(names, row)) for row in zip(*map(_python_values, column.flatten()))
        ]
    return (
        column.to_numpy().tolist()
        if pa.types.is_integer(column.type)
        else column.to_pylist()
    )


def _iter_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    row_bytes = np.zeros(batch.num_rows)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        else:
            row_bytes += column.nbytes / max(batch.num_rows, 1)
    slice_ids = (np.cumsum(row_bytes) - row_bytes) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)
