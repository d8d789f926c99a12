"""Hand-worked cases of the per-athlete operators, on small frames built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stridelake.operators import training as tr
from stridelake.operators.impute import knn_impute
from stridelake.operators.records import best_efforts_projected

ACT = ("athlete_id string, activity_id long, distance double, moving_time long, total_elevation_gain double, "
       "pace_min_per_km double, average_heartrate double, max_heartrate double, average_cadence double, "
       "start_date_local timestamp_ntz, start_date timestamp_ntz")


def test_knn_fills_from_five_nearest(spark):
    hrs = [140, 142, None, 146, 148, 150, 170]
    rows = [("a", i, 1000.0 * i, 300 * i, 10.0, 5.0, None if h is None else float(h), None, None, None, None)
            for i, h in zip(range(1, 8), hrs)]
    out = {r.activity_id: r for r in knn_impute(spark.createDataFrame(rows, ACT)).collect()}
    assert out[3].average_heartrate == pytest.approx(145.2)
    assert out[7].average_heartrate == 170.0
    assert out[3].max_heartrate is None


def test_knn_leaves_athletes_with_few_columns(spark):
    rows = [("b", 1, 1000.0, 300, None, None, None, None, None, None, None),
            ("b", 2, None, 600, None, None, None, None, None, None, None)]
    out = {r.activity_id: r for r in knn_impute(spark.createDataFrame(rows, ACT)).collect()}
    assert out[2].distance is None


def test_projection_from_fastest_pace(spark):
    rows = [("a", 1, 10000.0, 3000, None, None, None, None, None, dt.datetime(2024, 5, 1), None),
            ("a", 2, 6000.0, 1680, None, None, None, None, None, dt.datetime(2024, 6, 1), None)]
    got = {r.label: r for r in best_efforts_projected(spark.createDataFrame(rows, ACT)).collect()}
    assert got["5K"].time_seconds == pytest.approx(1400.0)
    assert got["5K"].pace_min_per_km == pytest.approx(4.6667, abs=1e-4)
    assert got["5K"].distance_meters == 6000
    assert got["10K"].time_seconds == pytest.approx(3000.0)
    assert "Half Marathon" not in got


def _weeks(spark, values, metric="distance_km"):
    start = dt.date(2024, 1, 1)
    rows = [("a", start + dt.timedelta(days=7 * i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"athlete_id string, week_start date, {metric} double")


def test_training_plan_example(spark):
    weeks = [("a", dt.date(2024, 1, 1) + dt.timedelta(days=7 * i), km, 3600.0, 3)
             for i, km in enumerate([20.0, 20.0, 20.0, 20.0, 20.0, 40.0])]
    load = spark.createDataFrame(weeks, "athlete_id string, week_start date, distance_km double, time_s double, run_days long")
    ctx = tr.load_context(load)
    c = ctx.first()
    assert (c.base_km, c.acute_km) == (40, 40)
    assert c.chronic_km == pytest.approx(140 / 6)
    assert c.ratio == pytest.approx(1.714, abs=1e-3)
    target = tr.weekly_target(ctx)
    t = target.first()
    assert (t.factor, t.target_km) == (0.9, 36.0)
    sessions = tr.plan_sessions(target, tr.run_day_pattern(ctx)).orderBy("date").collect()
    assert [s.planned_distance_km for s in sessions] == [0.0, 10.3, 0.0, 10.3, 0.0, 15.4, 0.0]
    assert sessions[0].date == dt.date(2024, 12, 30)
    assert [s.type for s in sessions][3] == "Tempo Run" and sessions[3].intensity == "Z3–Z4"


@pytest.mark.parametrize("days,planned", [(2.0, 3), (3.5, 4), (4.5, 4), (6.0, 5)])
def test_run_day_pattern(spark, days, planned):
    ctx = spark.createDataFrame([("a", days)], "athlete_id string, avg_run_days double")
    r = tr.run_day_pattern(ctx).first()
    assert r.planned_run_days == planned
    assert len(r.run_days) == planned


def test_load_defaults_without_distance(spark):
    load = spark.createDataFrame([("a", dt.date(2024, 1, 1), 0.0, 0.0, 1)],
                                 "athlete_id string, week_start date, distance_km double, time_s double, run_days long")
    ctx = tr.load_context(load)
    c = ctx.first()
    assert (c.base_km, c.chronic_km, c.ratio) == (30.0, 30.0, 0.0)
    assert tr.weekly_target(ctx).first().factor == 0.6
