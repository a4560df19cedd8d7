"""Test the gap limit sweep: session statistics per limit and the rows each task must buffer."""

import re

from earshot import runtime
from earshot.operators import diagnostics
from tests.support import make_df, collect_sorted_rows


def test_reports_session_statistics_per_gap_limit(spark):
    plays = make_df(
        spark,
        [*[("u", second) for second in (0, 0, 10, 21, 51, 200)], ("v", 5)],
        "user_id string, ts long",
    )
    assert collect_sorted_rows(
        diagnostics.sweep_gap_limits(plays, [30, 10, 149, 10])
    ) == [
        (10, 5, 4, 3, 2.0),
        (30, 3, 2, 5, 17.0),
        (149, 2, 1, 6, 100.0),
    ]


def test_task_count_scales_with_input_and_exploded_rows_are_not_buffered(
    spark, monkeypatch
):
    plans = []

    def record_and_materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return runtime.materialize(df)

    monkeypatch.setattr(diagnostics, "materialize", record_and_materialize)
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 100)
    expected_tasks = 2 * spark.sparkContext.defaultParallelism
    default_tasks = runtime.default_task_count(spark)
    plays = spark.range(100 * expected_tasks - 1).selectExpr(
        "id % 50 AS user_id", "id * 10 AS ts"
    )
    assert diagnostics.sweep_gap_limits(plays).count() == len(
        diagnostics.CANDIDATE_GAPS_SEC
    )
    assert set(
        re.findall(r"Exchange hashpartitioning\(user_id.*, (\d+)\)", plans[0])
    ) == {str(expected_tasks)}
    assert not re.search("Sort|Window|user_id", plans[0].split("Generate")[0])
    assert runtime.default_task_count(spark) == default_tasks
