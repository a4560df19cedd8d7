"""Split a recorded feed into batches for incremental or streaming jobs."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

DEFAULT_DELIVERIES = 3


def split_by_range(
    df: DataFrame, split_key: Column, num_batches: int = DEFAULT_DELIVERIES
) -> list[DataFrame]:
    """Split ``df`` into up to ``num_batches`` equal-width, ascending ranges of a non-null integer key."""
    min_key, max_key = df.agg(F.min(split_key), F.max(split_key)).first()
    if min_key is None:
        return [df]
    bounds = [
        min_key + (max_key + 1 - min_key) * index // num_batches
        for index in range(num_batches + 1)
    ]
    return [
        df.filter(split_key.between(low, high - 1))
        for low, high in pairwise(bounds)
        if low < high
    ]


def split_by_arrival(
    feed: DataFrame, num_batches: int = DEFAULT_DELIVERIES
) -> list[DataFrame]:
    """Split a feed into up to ``num_batches`` consecutive ``received_at`` intervals."""
    return split_by_range(feed, unix_micros("received_at"), num_batches)
