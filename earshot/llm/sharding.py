"""Shard a corpus along a Hilbert curve over its metadata columns.

Neighbours on the curve are close in every dimension. Each contiguous segment thus spans a narrow range
of each column, and a reader that filters on any of them can skip most files using their statistics.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_get,
    call_function,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from earshot.llm.steps import store, with_prefix_sums
from earshot.operators.relational import broadcast_if_small, require_columns

# These columns define the global sort order. Rows with the same key are numbered together in one task.
_SORT_KEYS = ["curve", "ticket", "content", "serial"]


def stored_size() -> Column:
    """Return a document's size in a shard: the UTF-8 bytes of its ``text``, plus one for a separator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    size: Column | None = None,
    bits: int = 8,
    spot_rows: int = 1024,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` in that shard, both consecutive from 0 in Hilbert order.

    Each of the ``dimensions``, columns of any orderable type, is bucketed by exact quantiles into up to
    ``2 ** bits`` cells. Shard row counts differ by at most one; if ``size`` is given, each shard's total
    size is instead within one document of an even split. Rows in a cell are ordered by a hash of ``doc_id``,
    which spreads skewed cells over tasks and shards deterministically. Full rows are shuffled once.

    Nulls sort first in every dimension, and rows with a null id are ordered by a hash of all their values.
    Rows with duplicate ids get distinct slots. Up to ``spot_rows`` of them in a cell are treated as one
    document when balancing by ``size``; larger groups are distributed row by row. Existing ``shard``
    and ``slot`` columns are replaced; all others are preserved. Empty input returns no rows.
    """
    require_columns(docs, "doc_id", *dimensions)
    if shards < 1 or not 0 < len(dimensions) * bits < 64:
        raise ValueError(
            f"Cannot cut {shards} shards along {len(dimensions)} dimensions of {bits} bits."
        )
    docs, row_count = docs.drop("shard", "slot"), docs.count()
    fallback_id = when(col("doc_id").isNull(), struct("*").cast("string"))
    keyed_docs = docs.select(
        hilbert_index(_quantile_cells(docs, dimensions, row_count, bits), bits).alias(
            "curve"
        ),
        xxhash64("doc_id", fallback_id).alias("ticket"),
        *[lit(0).cast("long").alias(name) for name in ("content", "serial")],
        coalesce(lit(1) if size is None else size, lit(0)).cast("long").alias("size"),
        struct("*").alias("row"),
    )
    keyed_docs, key_stats = _split_skewed_keys(keyed_docs, spot_rows)
    key_stats = with_prefix_sums(key_stats, _SORT_KEYS, "rows", "size")

    position = col("position")
    if size is None:
        shard = _integer_divide(position * shards, max(row_count, shards))
        first_position = _integer_divide(
            shard * max(row_count, shards) + shards - 1, shards
        )
    else:
        key_stats = _assign_shards_by_size(store(key_stats), shards)
        shard = col("shard")
        first_position = col("first_position")
    rank_in_key = row_number().over(
        Window.partitionBy(*_SORT_KEYS).orderBy(when(col("rows") > 1, _content_hash()))
    )
    return (
        keyed_docs.drop("size")
        .join(key_stats, _SORT_KEYS)
        .withColumn("position", col("rows_before") + rank_in_key - 1)
        .select(
            "row.*",
            shard.cast("int").alias("shard"),
            (position - first_position).alias("slot"),
        )
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` to a new directory; each file is a contiguous range of one shard."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Return the position along the Hilbert curve of a point whose coordinates have ``bits`` bits each.

    Applies the transform from Skilling, "Programming the Hilbert curve" (2004), to interleaved bits.
    Starting from the most significant, each bit either inverts the lower bits of the first axis or
    swaps them with those of its own axis. This yields the position in Gray code, which is then decoded.
    """
    num_axes = len(cells)
    first_axis_mask = lit(
        sum(1 << (level * num_axes + num_axes - 1) for level in range(bits))
    )
    zero = lit(0).cast("long")
    one = lit(1).cast("long")

    def spread_bits(cell: Column) -> Column:
        shifted_bits = [
            shiftleft(cell.bitwiseAND(1 << level), level * (num_axes - 1))
            for level in range(bits)
        ]
        return reduce(operator.add, shifted_bits)

    def invert_or_swap(acc: Column, bit_pos: Column) -> Column:
        axis = num_axes - 1 - bit_pos % num_axes
        lower_mask = first_axis_mask.bitwiseAND(
            _bit_shift("left", one, bit_pos - bit_pos % num_axes) - 1
        )
        diff_bits = acc.bitwiseXOR(_bit_shift("left", acc, axis)).bitwiseAND(lower_mask)
        swap_mask = diff_bits.bitwiseOR(_bit_shift("right", diff_bits, axis))
        return acc.bitwiseXOR(
            when(bit_get(acc, bit_pos) == 1, lower_mask).otherwise(swap_mask)
        )

    point = array(*[cell.cast("long") for cell in cells])
    interleaved = aggregate(
        point, zero, lambda acc, cell: shiftleft(acc, 1) + spread_bits(cell)
    )
    bit_positions = lit(list(range(num_axes * bits - 1, num_axes - 1, -1))).cast(
        "array<int>"
    )
    gray_code = aggregate(bit_positions, interleaved, invert_or_swap)
    return aggregate(
        lit([1, 2, 4, 8, 16, 32]),
        gray_code,
        lambda acc, shift: acc.bitwiseXOR(_bit_shift("right", acc, shift)),
    )


def _quantile_cells(
    docs: DataFrame, dimensions: Sequence[str], row_count: int, bits: int
) -> list[Column]:
    """Return each dimension's quantile cell. Only the lower bound of each cell is collected to the driver."""
    axis = col("axis")
    value_cols = [f"value_{i}" for i in range(len(dimensions))]
    value_counts = (
        docs.select(*dimensions, explode(lit(list(range(len(value_cols))))))
        .toDF(*value_cols, "axis")
        .groupBy(
            axis,
            *[
                when(axis == i, col(name)).alias(name)
                for i, name in enumerate(value_cols)
            ],
        )
        .count()
    )
    mid_rank = (
        col("count_before")
        - axis.cast("long") * row_count
        + _integer_divide(col("count"), 2)
    )
    lower_bounds = (
        with_prefix_sums(value_counts, ["axis", *value_cols], "count")
        .groupBy(
            axis, _integer_divide(mid_rank * 2**bits, max(row_count, 1)).alias("cell")
        )
        .agg(*[F.min(name).alias(name) for name in value_cols])
        .collect()
    )
    return [
        _assign_cell(
            docs,
            dimension,
            sorted(
                (row.cell, row[name]) for row in lower_bounds if row[name] is not None
            ),
        )
        for dimension, name in zip(dimensions, value_cols)
    ]


def _assign_cell(docs: DataFrame, dimension: str, lower_bounds: list[tuple]) -> Column:
    boundaries = array(
        *[lit(value).cast(docs.schema[dimension].dataType) for _, value in lower_bounds]
    )
    bucket_index = F.size(F.filter(boundaries, lambda value: value <= col(dimension)))
    return lit([0, *(cell for cell, _ in lower_bounds)])[bucket_index]


def _content_hash() -> Column:
    return xxhash64(col("row").cast("string"))


def _split_skewed_keys(
    keyed_docs: DataFrame, spot_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows rekeyed to at most ``spot_rows`` per sort key, and each key's ``rows`` and ``size`` totals.

    Each row of a skewed key gets a unique key. The generated ids are materialized so task retries cannot
    change them, and they only break ties between identical rows, so they do not affect the result.
    """

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*_SORT_KEYS).agg(
            count("*").alias("rows"), F.sum("size").alias("size")
        )

    key_stats = store(aggregate_by_key(keyed_docs))
    is_skewed = col("rows") > spot_rows
    skewed_key_count = key_stats.filter(is_skewed).count()
    if not skewed_key_count:
        return keyed_docs, key_stats
    skewed_keys = broadcast_if_small(
        key_stats.filter(is_skewed).select(*_SORT_KEYS), skewed_key_count
    )
    salt_cols = {"content": _content_hash(), "serial": monotonically_increasing_id()}
    salted = store(
        keyed_docs.join(skewed_keys, _SORT_KEYS, "left_semi").withColumns(salt_cols)
    )
    return keyed_docs.join(skewed_keys, _SORT_KEYS, "left_anti").union(
        salted
    ), key_stats.filter(~is_skewed).union(aggregate_by_key(salted))


def _assign_shards_by_size(key_stats: DataFrame, shards: int) -> DataFrame:
    """Add the ``shard`` containing each sort key's start offset, and the ``first_position`` of that shard."""
    total_size = key_stats.agg(F.sum("size")).first()[0] or 1
    shard = least(
        _integer_divide(col("size_before").cast("decimal(20)") * shards, total_size),
        lit(shards - 1),
    )
    key_stats = key_stats.withColumn("shard", shard)
    shard_offsets = key_stats.groupBy("shard").agg(
        F.min("rows_before").alias("first_position")
    )
    return key_stats.join(broadcast_if_small(shard_offsets, shards), "shard")


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _bit_shift(direction: str, value: Column, num_bits: Column) -> Column:
    return call_function(f"shift{direction}", value, num_bits)
