"""Apply Arrow functions to batches of rows of roughly equal byte size."""

import ctypes
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BATCH_BYTES = 4 * 2**20

# Spark's default 64 MB batch is buffered off-heap by the JVM and again by each Python worker.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 2**20


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of ``lists`` into ``lists.flatten()``, treating null lists as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data: np.ndarray | bytes) -> pa.Array:
    """Build a binary array by splitting the bytes of ``data`` at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _byte_offsets(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return _byte_offsets(column.flatten())[list_offsets(column)]
    if column.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())
    return np.arange(len(column) + 1) * (column.nbytes // max(len(column), 1))


def slice_by_bytes(columns: Sequence[pa.Array], batch_bytes: int) -> Iterator[slice]:
    """Split rows into similarly sized slices, each at most ``batch_bytes`` plus its last row."""
    offsets = sum(_byte_offsets(column) for column in columns)
    target_offsets = np.linspace(
        0, offsets[-1], offsets[-1] // batch_bytes + 1, endpoint=False
    )
    bounds = np.union1d(np.searchsorted(offsets, target_offsets), [len(offsets) - 1])
    return (slice(start, end) for start, end in pairwise(bounds.tolist()))


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches while their combined size fits in ``batch_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffer and buffered_bytes + batch.nbytes > batch_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def release_memory() -> None:
    """Release freed memory to the OS so a reused worker does not stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def map_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Sequence[pa.Array | np.ndarray]],
    output_schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace ``input_cols`` with the columns ``func`` computes from them, one row per input row.

    ``output_schema`` is the DDL schema of the new columns. Memory usage scales with ``batch_bytes``
    and the largest row. To ensure this, a small Arrow transfer size is set if the session has none
    configured. Spark reads that setting only at execution time, so it is not restored.
    """
    if df.sparkSession.conf.get(_TRANSFER_SETTING, None) is None:
        df.sparkSession.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
    passthrough_fields = [field for field in df.schema if field.name not in input_cols]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(output_schema)])

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in _coalesce_batches(batches, batch_bytes):
            for row_slice in slice_by_bytes(
                [batch[name] for name in input_cols], batch_bytes
            ):
                output_arrays = func(*(batch[name][row_slice] for name in input_cols))
                passthrough_arrays = [
                    batch[field.name][row_slice] for field in passthrough_fields
                ]
                yield pa.record_batch(
                    [*passthrough_arrays, *output_arrays], names=schema.names
                )
        release_memory()

    return df.mapInArrow(map_batches, schema)
