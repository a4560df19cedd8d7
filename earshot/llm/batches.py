"""Run NumPy kernels on documents and groups of rows in batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.functions.arrow import list_rows
from earshot.operators.relational import require_columns

BLOCK_BYTES = 2 << 20


def select_text_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and UTF-8 encoded ``text``, replacing null text with empty bytes."""
    require_columns(docs, "doc_id", "text")
    text = coalesce(col("text").cast("binary"), lit(b""))
    return docs.select(col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def map_blocks(
    df: DataFrame, func: Callable[[list[tuple]], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to each block of rows; it must return columns matching ``schema``.

    A block holds about ``BLOCK_BYTES`` of the ``text`` column and never splits a text. Rows are
    passed as tuples, with numeric lists as NumPy arrays and null lists as empty arrays.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // BLOCK_BYTES
            )
            for start, stop in find_run_bounds(block_ids):
                columns = map(
                    _to_python_values, batch.slice(start, stop - start).columns
                )
                yield from _to_record_batches(func(list(zip(*columns))), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_documents(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over each row's values; ``df`` must have a ``text`` column."""
    return map_blocks(
        df,
        lambda block: list(zip(*[out for row in block for out in func(*row)])),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, list[tuple[int, int]]], Sequence],
    schema: str,
    order_by: Sequence = (),
) -> DataFrame:
    """Apply ``func`` to rows grouped by ``keys``; it must return columns matching ``schema``.

    ``func`` receives a batch of complete groups with their start and stop offsets, because the
    overhead of one Python call per small group would exceed the work itself. The caller must bound
    the group size and ensure that keys are not null.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for input_batch in filter(len, batches):
            batch = pa.concat_batches([*pending, input_batch])
            *groups, (last_start, _) = find_run_bounds(
                *[batch[key].to_numpy(zero_copy_only=False) for key in keys]
            )
            if groups:
                yield from _to_record_batches(
                    func(batch.slice(0, last_start), groups), arrow_schema
                )
            pending = [batch.slice(last_start)]
        for batch in pending:
            yield from _to_record_batches(func(batch, [(0, len(batch))]), arrow_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def find_run_bounds(*columns: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and stop of each run of consecutive rows that are equal in all columns."""
    starts = np.flatnonzero(run_start_mask(*columns)).tolist()
    return list(zip(starts, [*starts[1:], len(columns[0])]))


def concat_columns(parts: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Concatenate partial results with the same schema, column by column."""
    return [np.concatenate(column) for column in zip(*parts)]


def _to_python_values(column: pa.Array) -> list:
    return list_rows(column) if pa.types.is_list(column.type) else column.to_pylist()


def _to_record_batches(
    columns: Sequence, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    if len(columns) and len(columns[0]):
        yield pa.record_batch(
            [pa.array(values, dtype) for values, dtype in zip(columns, schema.types)],
            schema,
        )
