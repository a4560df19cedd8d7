"""Test every named query against its reference SQL on realistic, edge-case and empty tables."""

import inspect
import math
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from earshot.plans import all_queries
from tests.support import assert_same_rows, run_sql

QUERIES = all_queries()
SQL = {
    name: getattr(inspect.getmodule(q), f"{name.upper()}_SQL", None)
    for name, q in QUERIES.items()
}
QUERIES_WITH_SQL = [name for name in QUERIES if SQL[name]]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not SQL[name]]


@pytest.fixture(scope="module")
def started(request, spark):
    """Run all selected cases concurrently, since each uses at most one core, and yield their futures."""

    def run_query(name, input_dir):
        return QUERIES[name](spark, input_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "started" in item.fixturenames
    ]
    cases = [(params["name"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(5)
    yield {
        (name, tables): pool.submit(run_query, name, request.getfixturevalue(tables))
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started, name, tables):
    return started[name, tables].result()


@pytest.mark.parametrize("tables", ["awkward_dir", "data_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, result, name, tables):
    assert_same_rows(result, run_sql(SQL[name], request.getfixturevalue(tables)))


@pytest.mark.parametrize("tables", ["awkward_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_model_returns_finite_values(result):
    # naive_mae is null by definition when the seasonal naive forecast lacks a full week of history.
    float_columns = [
        f.name
        for f in result.schema
        if pa.types.is_floating(f.type) and f.name != "naive_mae"
    ]
    assert result.num_rows > 0
    assert all(
        math.isfinite(value)
        for column in float_columns
        for value in result[column].to_pylist()
    )


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_model_returns_no_rows_for_empty_input(result):
    assert result.num_rows == 0


@pytest.mark.parametrize(
    "name",
    [
        "session_table",
        "merge_feed_into_log",
        "reclean_after_profile_changes",
        "stream_clean_plays",
    ],
)
def test_rerun_with_same_output_dir_is_idempotent(spark, awkward_dir, tmp_path, name):
    for _ in range(2):
        assert_same_rows(
            QUERIES[name](spark, awkward_dir, str(tmp_path)),
            run_sql(SQL[name], awkward_dir),
        )
