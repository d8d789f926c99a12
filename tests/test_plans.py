"""Shape of the physical plans: no row-at-a-time Python, no single-partition
exchange, filters and columns pushed to the scans, partial top-k before shuffles."""

from __future__ import annotations

import pytest

from stridelake import queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["process_activities", "leaderboard", "trend_report", "weekly_volume_forecast",
                                  "training_plan", "stats_report", "ingest_activities_csv"])
def test_no_python_and_no_single_partition(spark, small, name):
    plan = _plan(getattr(Q, name)(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_leaderboard_limits_before_the_shuffle(spark, small):
    plan = _plan(Q.leaderboard(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_recent_runs_prunes_columns(spark, small):
    df = Q.weekly_volume_forecast(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln and "api_activities" in ln]
    assert scan and all("kudos_count" not in ln and "device_name" not in ln for ln in scan)


def test_forest_fit_is_the_only_python_stage(spark, small):
    from stridelake.context import RunContext
    from stridelake.operators import prediction as P
    split = RunContext(spark, small).prediction.split
    plan = _plan(P.fit_pace_forests(split))
    assert "FlatMapGroupsInPandas" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_efforts_are_filtered_by_name_before_they_are_shuffled(spark, small):
    from stridelake.context import RunContext
    plan = RunContext(spark, small).best_efforts.filter("effort_name = '5k'")._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    grouped = next(i for i, line in enumerate(lines) if "Aggregate" in line and "effort_name" in line)
    assert not any("5k" in line for line in lines[:grouped]) and any("5k" in line for line in lines[grouped:])
