"""Run NumPy or Arrow code on the record batches of a DataFrame."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import earshot

# Serialize the few functions each task uses by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(earshot)


def with_computed_columns(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Sequence[pa.Array]],
    added_schema: str,
) -> DataFrame:
    """Append the columns that ``batch_fn`` returns for each batch, as declared in the DDL ``added_schema``."""
    schema = StructType([*df.schema.toNullable(), *StructType.fromDDL(added_schema)])
    names = schema.names

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([*batch.columns, *batch_fn(batch)], names=names)

    return df.mapInArrow(append_columns, schema)


def map_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to each batch and return the rows it yields with the given ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [dict(zip(arrow_schema.names, row)) for row in batch_fn(batch)]
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return df.mapInArrow(transform_batches, schema)


def list_rows(column: pa.ListArray) -> list[np.ndarray]:
    """Convert a numeric list column to one NumPy array per row; null elements become NaN."""
    values = column.values.to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_numpy()
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]


def list_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column; rows with any non-finite value become null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    null_mask = pa.array(~np.isfinite(matrix).all(axis=1))
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=null_mask)


def to_double_array(values: np.ndarray) -> pa.Array:
    """Return an Arrow array of doubles; non-finite values become null."""
    return pa.array(values, mask=~np.isfinite(values))
