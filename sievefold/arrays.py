"""Conversions between Arrow columns and NumPy arrays, for code that runs on executors.

Spark has no unsigned integer types, so unsigned values are reinterpreted as signed with the same bits.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array. Nulls become NaN."""
    elements = vectors.flatten().to_numpy(zero_copy_only=False)
    return elements.reshape(len(vectors), len(elements) // max(len(vectors), 1))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array whose element i is `values[offsets[i]:offsets[i + 1]]`, flattened."""
    width = values.shape[1] if values.ndim > 1 else 1
    return pa.ListArray.from_arrays(
        np.asarray(offsets) * width, _view_as_signed(values).ravel()
    )


def to_structured_array(batch: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Convert the columns named in `dtype` to a structured array."""
    records = np.empty(batch.num_rows, dtype)
    for name in dtype.names if len(records) else ():
        records[name] = (
            to_matrix(batch[name]) if dtype[name].shape else batch[name].to_numpy()
        )
    return records


def to_arrow_columns(records: np.ndarray) -> dict[str, pa.Array]:
    """Convert the fields of a structured array to Arrow columns. Subarray fields become list columns."""
    offsets = np.arange(len(records) + 1)
    return {
        name: (
            to_list_array(records[name], offsets)
            if records.dtype[name].shape
            else pa.array(_view_as_signed(records[name]))
        )
        for name in records.dtype.names
    }


def to_schema_string(columns: dict[str, pa.Array]) -> str:
    """Return the Spark DDL schema string for the given Arrow columns."""
    return from_arrow_schema(pa.record_batch(columns).schema).toDDL()


def pack_slices(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose element i holds the bytes of `values[offsets[i]:offsets[i + 1]]`."""
    byte_offsets = (
        np.asarray(offsets) * values.dtype.itemsize * math.prod(values.shape[1:])
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def unpack_slices(packed: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column built by `pack_slices` into its flattened values and slice offsets."""
    _, offsets_buffer, data_buffer = packed.cast(pa.large_binary()).buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, packed.offset + len(packed) + 1
    )[packed.offset :]
    values = np.frombuffer(data_buffer, np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def find_run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by `len(keys)`."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], max_size: int
) -> Iterator[list[T]]:
    """Yield batches of consecutive items totalling at most `max_size`. An oversized item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        if batch and batch_size + size_fn(item) > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += size_fn(item)
    if batch:
        yield batch


def _view_as_signed(values: np.ndarray) -> np.ndarray:
    contiguous = np.ascontiguousarray(values)
    return (
        contiguous.view(f"i{contiguous.itemsize}")
        if contiguous.dtype.kind == "u"
        else contiguous
    )


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `values.take(indices)` for in-range indices. Skipping the bounds check is over twice as fast."""
    return values.take(indices, mode="wrap")
