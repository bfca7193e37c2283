"""Helpers for applying Python functions to size-limited Arrow batches and packing numeric arrays as binary values."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]


def as_arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def apply_batch_udf(
    func: Callable[..., Columns], schema: str, *inputs: Column | str
) -> dict[str, Column]:
    """Compute the columns of ``schema`` with a function that maps Arrow arrays to named columns of the same length."""
    _limit_arrow_batch_size(SparkSession.active())
    arrow_schema = as_arrow_schema(schema)

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.record_batch(
            dict(func(*arrays)), schema=arrow_schema
        ).to_struct_array()

    result = F.arrow_udf(apply, StructType.fromDDL(schema))(*inputs)
    return {name: result[name] for name in arrow_schema.names}


def apply_row_udf(
    func: Callable[..., Columns], schema: str, *inputs: Column | str
) -> dict[str, Column]:
    """Like :func:`apply_batch_udf`, but call ``func`` once per row with Python values."""
    field_names = StructType.fromDDL(schema).names

    def apply(*arrays: pa.Array) -> Columns:
        rows = list(map(func, *(array.to_pylist() for array in arrays)))
        return {name: [row[name] for row in rows] for name in field_names}

    return apply_batch_udf(apply, schema, *inputs)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches and return the columns it yields as a DataFrame."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = as_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(dict(c), schema=arrow_schema) for c in func(batches)
        ),
        schema,
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` between consecutive offsets into one binary value."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Invert :func:`pack_binary` for a binary or string column. Nulls are treated as empty."""
    array = pa.chunked_array(column).cast(pa.binary()).fill_null(b"").combine_chunks()
    byte_offsets = np.frombuffer(
        array.buffers()[1], np.int32, len(array) + 1, 4 * array.offset
    ).astype(np.int64)
    values = np.frombuffer(array.buffers()[2] or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_group_start = np.ones(len(columns[0]), bool)
    is_group_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_group_start


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower Spark's Arrow batch size unless already configured, since processing text uses about 20x its size."""
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))
