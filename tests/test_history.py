"""Hand-worked cases of records over time, plans of past weeks and errors of predictions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from stridelake.operators.accuracy import monthly_errors, prediction_accuracy
from stridelake.operators.progression import record_progression
from stridelake.operators.training import weekly_load

EFFORT = "athlete_id string, label string, activity_id long, start_date_local timestamp_ntz, elapsed_time long"
RUN = ("athlete_id string, start_date_local timestamp_ntz, start_date timestamp_ntz, distance double, moving_time long, "
       "pace_min_per_km double")


def test_only_faster_efforts_are_records(spark):
    start = dt.datetime(2024, 1, 10, 8)
    times = [1500, 1520, 1480, 1480, 0, None]
    rows = [("a", "5K", k, start + dt.timedelta(days=20 * k, hours=-k), t) for k, t in enumerate(times)]
    got = record_progression(spark.createDataFrame(rows + rows[:1] + [("a", "5K", 9, None, 100)], EFFORT)).orderBy("record_no").collect()
    assert [(r.record_no, r.time_seconds, r.improvement_seconds, r.days_since_previous) for r in got] == [(1, 1500, None, None), (2, 1480, 20, 39)]


def test_predictions_meet_later_runs_of_similar_distance(spark):
    at = dt.datetime(2024, 5, 1, 12)
    runs = [("a", at + dt.timedelta(days=d), None, m, 1, pace) for d, m, pace in
            ((1, 9500.0, 5.0), (2, 10500.0, 6.0), (3, 9499.0, 1.0), (4, 10501.0, 1.0), (0, 10000.0, 1.0), (-1, 10000.0, 1.0))]
    log = [("a", "p1", at, (10.0, "easy"), (5.0,)), ("a", "p1", at, (10.0, "easy"), (5.0,)), ("a", "p1", at, (10.0, "hard"), (None,)),
           ("a", "p2", at, (float("nan"), "easy"), (5.0,)), ("b", "p3", at, (10.0, None), (5.0,))]
    logged = spark.createDataFrame(log, "athlete_id string, prediction_id string, prediction_timestamp timestamp_ntz, "
                                        "inputs struct<distance_km double, effort string>, outputs struct<recommended_pace_decimal double>")
    found = prediction_accuracy(logged, spark.createDataFrame(runs, RUN))
    got = {(r.prediction_id, r.effort): (r.runs_matched, r.actual_pace, r.pace_error) for r in found.collect()}
    assert got == {("p1", "easy"): (2, 5.5, -0.5), ("p1", "hard"): (2, 5.5, None), ("p2", "easy"): (0, None, None), ("p3", None): (0, None, None)}
    month = monthly_errors(found).first()
    assert (month.month, month.n_errors, month.mean_error, month.mean_absolute_error) == (dt.date(2024, 5, 1), 1, -0.5, 0.5)


def test_busy_athletes_predictions_are_not_paired_with_runs(spark):
    rng, start = random.Random(5), dt.datetime(2024, 1, 1)
    at = lambda: start + dt.timedelta(hours=rng.randint(0, 99))
    runs = [("a", at(), None, 1000.0 * rng.choice([9, 9.5, 10, 10.5, 11]), 1, rng.choice([None, 4.0, 5.5, 6.25])) for _ in range(300)]
    log = [("a", f"p{n}", at(), (float(rng.choice([9, 10, 11])), "easy"), (5.0,)) for n in range(80)]
    found = prediction_accuracy(
        spark.createDataFrame(log, "athlete_id string, prediction_id string, prediction_timestamp timestamp_ntz, "
                                   "inputs struct<distance_km double, effort string>, outputs struct<recommended_pace_decimal double>"),
        spark.createDataFrame(runs, RUN))
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert joins and not any(" > " in line or " < " in line for line in joins)
    got = {r.prediction_id: r for r in found.collect()}
    for _, name, asked, (km, _), _ in log:
        met = [r[5] for r in runs if r[1] > asked and km * 1000 * 0.95 <= r[3] <= km * 1000 * 1.05]
        paces = [p for p in met if p is not None]
        assert got[name].runs_matched == len(met)
        assert got[name].actual_pace == (pytest.approx(sum(paces) / len(paces)) if paces else None)
