"""Fit a Gaussian mixture that separates within-session gaps from between-session gaps."""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor, log, sort_array, struct

from earshot.functions.arrow import map_batches
from earshot.operators.sessions import DEFAULT_GAP_SEC

COMPONENTS = ("within", "between")

_BINS_PER_LOG_UNIT = 1000
_MIN_VARIANCE = 1e-4
_TOLERANCE = 1e-10
_MAX_ITERATIONS = 100_000


def _run_expectation_maximization(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Run expectation-maximization on the binned sums until the parameters converge."""
    bins = batch["bins"].flatten()
    is_long, counts, sums, sum_squares = (
        bins.field(name).to_numpy(zero_copy_only=False).astype(float)
        for name in ("is_long", "count", "total", "squares")
    )
    responsibilities = np.stack([1 - is_long, is_long])
    previous_params = 0.0
    for _ in range(_MAX_ITERATIONS):
        component_counts = responsibilities @ counts
        weight = component_counts / counts.sum()
        mean = responsibilities @ sums / component_counts
        variance = np.maximum(
            responsibilities @ sum_squares / component_counts - mean**2, _MIN_VARIANCE
        )
        params = np.column_stack([weight, mean, np.sqrt(variance)])
        if np.abs(params - previous_params).max() < _TOLERANCE:
            break
        quadratic_term = (sums / counts - mean[:, None]) ** 2 / (2 * variance[:, None])
        log_joint = np.log(weight / np.sqrt(variance))[:, None] - quadratic_term
        responsibilities = np.exp(log_joint - np.logaddexp(*log_joint))
        previous_params = params
    else:
        logging.getLogger(__name__).warning(
            "The gap mixture was still moving after %d steps.", _MAX_ITERATIONS
        )
    for name, values in zip(COMPONENTS, params.tolist()):
        yield name, *values


def fit_gap_mixture(
    gaps: DataFrame, initial_gap_sec: int = DEFAULT_GAP_SEC
) -> DataFrame:
    """Fit two Gaussians to the logarithms of the positive gaps from ``sequences.compute_play_gaps``.

    The components are initialized by splitting the gaps at ``initial_gap_sec``; if either side is
    empty, no rows are returned. One pass aggregates the gaps into log-scale bins of width 0.001, a
    tenth of the minimum standard deviation. Gaps of up to 10,000 years need fewer than 27,000 bins,
    so the iterations never rescan the plays. Counts and moments are exact; only the
    responsibilities are approximated, by evaluating them at each bin's mean.
    """
    log_gap = log("gap_sec")
    count = col("gap_count")
    bins = (
        gaps.filter(col("gap_sec") > 0)
        .groupBy(
            (col("gap_sec") > initial_gap_sec).alias("is_long"),
            floor(log_gap * _BINS_PER_LOG_UNIT).alias("bin"),
        )
        .agg(
            F.sum(count).alias("count"),
            F.sum(count * log_gap).alias("total"),
            F.sum(count * log_gap * log_gap).alias("squares"),
        )
    )
    summary = bins.agg(
        sort_array(collect_list(struct(*bins.columns))).alias("bins"),
        (F.min("is_long") != F.max("is_long")).alias("has_both"),
    )
    schema = "component string, weight double, log_mean double, log_stddev double"
    return map_batches(
        summary.filter("has_both"), _run_expectation_maximization, schema
    )
