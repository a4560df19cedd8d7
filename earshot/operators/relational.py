"""Join and ranking helpers that stay parallel when keys are heavily skewed."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Assumes narrow rows, for which this keeps a broadcast within tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# Cap the Bloom filter at this many 64-bit words, so it can be broadcast regardless of the key count.
_BLOOM_FILTER_WORDS = 1 << 21
_BLOOM_FILTER_BITS_PER_KEY = 4


def require_columns(rows: DataFrame, *columns: str) -> None:
    """Raise a ``ValueError`` listing any ``columns`` that are missing from ``rows``."""
    missing = [name for name in columns if name not in rows.columns]
    if missing:
        raise ValueError(
            f"The input lacks the column(s) {missing}; it has {rows.columns}."
        )


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to narrow rows if ``max_rows``, their count or an upper bound, is small enough."""
    return broadcast(rows) if max_rows <= MAX_BROADCAST_ROWS else rows


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup table with few rows per key.

    The join is null-safe, which also keeps it eligible for skew join optimization: adaptive query
    execution splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator depends on the join's partitioning. A plain equi-join next to an aggregation
    on the same keys reuses that shuffle and cannot be split; a null-safe join always gets its own.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def apply_bloom_filter(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Prefilter ``rows``, without shuffling them, using a Bloom filter on all columns of ``lookup``.

    Matching is null-safe and has no false negatives, so an exact join can follow. The false positive
    rate is below 1% for up to ten million lookup keys and grows beyond that.
    """
    keys = lookup.select(
        *[col(name).try_cast(rows.schema[name].dataType) for name in lookup.columns]
    )
    digest = xxhash64(*lookup.columns)
    one = lit(1).cast("long")
    offsets = [
        shiftright(digest, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BLOOM_FILTER_BITS_PER_KEY)
    ]
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        [call_function("shiftleft", one, offset) for offset in offsets],
    )
    word_index = pmod(
        shiftright(digest, 6 * _BLOOM_FILTER_BITS_PER_KEY), lit(_BLOOM_FILTER_WORDS)
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def top_per_group(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank: str,
) -> DataFrame:
    """Keep the first ``limit`` rows of each group, numbered from 1 in the column ``rank``.

    Spark pushes a ``row_number`` limit of up to 1,000 below the shuffle, so each map task shuffles
    at most ``limit`` rows per group, even when a group is skewed.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(col(rank) <= limit)
