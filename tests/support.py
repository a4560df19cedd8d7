"""Helpers for building small inputs and comparing results."""

import datetime
import math
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

UTC = datetime.timezone.utc
START = datetime.datetime(2024, 3, 4, tzinfo=UTC)
SONG_PLAY_SCHEMA = "user_id string, ts timestamp, track_id string, track_name string"
WEEKLY_PATTERN = [1, 2, 1, 3, 4, 6, 5]


class SimulatedStop(Exception):
    """Raised to simulate a job being killed."""


def timestamp_at(seconds: float) -> datetime.datetime:
    """Return the timestamp ``seconds`` after midnight UTC on Monday, 2024-03-04."""
    return START + datetime.timedelta(seconds=seconds)


def day(offset: int) -> datetime.date:
    """Return the date ``offset`` days after Monday, 2024-03-04."""
    return START.date() + datetime.timedelta(days=offset)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame via Arrow so that reading it does not require Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_packed_series(
    spark: SparkSession, series: Mapping[str, Iterable], key: str = "user_id"
) -> DataFrame:
    """Build a DataFrame with one array of daily values per key, each starting on ``day(0)``."""
    histories = {
        name: [float(value) for value in values] for name, values in series.items()
    }
    rows = [
        (name, day(len(history) - 1), history) for name, history in histories.items()
    ]
    return make_df(spark, rows, f"{key} string, last_date date, history array<double>")


def collect_series(
    result: DataFrame | pa.Table, *columns: str, key: str = "user_id"
) -> dict[str, np.ndarray]:
    """Return a matrix per key, with one row per requested column and values ordered by ``date``."""
    pandas_df = (
        result.toArrow() if isinstance(result, DataFrame) else result
    ).to_pandas()
    groups = pandas_df.sort_values("date").groupby(key)
    return {
        name: group[list(columns)].to_numpy(dtype=float).T for name, group in groups
    }


def retry_until_done(step: Callable, *args):
    """Retry ``step`` after each simulated crash, as a scheduler would, and return its result."""
    while True:
        try:
            return step(*args)
        except SimulatedStop:
            continue
        except StreamingQueryException as error:
            if SimulatedStop.__name__ not in str(error):
                raise


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps in UTC and float columns as the last sort keys."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*[column.to_pylist() for column in table.columns])
    column_order = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and allowing a float tolerance of 1e-9."""
    assert actual.schema.names == expected.schema.names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
