"""Distribute the pairwise comparisons within a large bucket over tasks of bounded size.

A bucket's rows are partitioned into blocks, and a *tile* is a pair of blocks. Each pair of rows is
assigned to exactly one tile, where a task compares them in memory and emits only the results.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    signum,
)

TILE_KEYS = ("low_block", "high_block")


def block_count(row_count: Column, rows_per_block: int) -> Column:
    """Return the number of blocks needed for ``row_count`` rows at about ``rows_per_block`` each."""
    return ceil(row_count / rows_per_block).cast("int")


def with_tiles(df: DataFrame, block: Column, partners: Column) -> DataFrame:
    """Replicate each row to every tile that pairs its ``block`` with a block numbered below ``partners``.

    Adds the ``TILE_KEYS`` columns and ``side``: -1 in the lower block, 1 in the higher and 0 if they are equal.
    """
    own_block = col("block")
    partner_block = col("partner")
    paired = df.select(
        "*",
        block.alias("block"),
        explode(sequence(lit(0), partners - 1)).alias("partner"),
    )
    tile_cols = dict(
        zip(
            TILE_KEYS,
            (least(own_block, partner_block), greatest(own_block, partner_block)),
        )
    )
    return paired.withColumns(
        {**tile_cols, "side": signum(own_block - partner_block).cast("byte")}
    ).drop("block", "partner")


def should_compare(sides: np.ndarray, other_sides: np.ndarray) -> np.ndarray:
    """Return a mask of the row pairs to compare in this tile, based on their ``side`` values."""
    return sides == -other_sides
