"""Hand-worked cases of the per-run rules, on small frames built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stridelake.functions import duration_text, finish_text, pace_text, pace_text_truncated, round_even
from stridelake.operators import features as feat
from stridelake.operators.zones import hr_zone_bounds

AS_OF = dt.datetime(2024, 12, 26)


def test_run_metrics_and_calendar(spark):
    df = spark.createDataFrame(
        [("a", 1, 10000.0, 3000, 3300, 10 / 3, 50.0, dt.datetime(2024, 3, 10, 7, 0))],
        "athlete_id string, activity_id long, distance double, moving_time long, elapsed_time long, "
        "average_speed double, total_elevation_gain double, start_date_local timestamp_ntz")
    r = feat.calendar_features(feat.run_metrics(df)).first()
    assert r.pace_min_per_km == pytest.approx(5.0)
    assert r.elevation_per_km == pytest.approx(5.0)
    assert r.moving_efficiency == pytest.approx(12.0)
    assert r.rest_ratio == pytest.approx(1.1)
    assert (r.day_of_week, r.hour_of_day, r.is_weekend, r.month, r.week_of_year) == (6, 7, 1, 3, 10)


def test_run_metrics_zero_divisors_are_null(spark):
    df = spark.createDataFrame([("a", 1, 0.0, 0, 10, 0.0, 5.0)],
                               "athlete_id string, activity_id long, distance double, moving_time long, "
                               "elapsed_time long, average_speed double, total_elevation_gain double")
    r = feat.run_metrics(df).first()
    assert (r.pace_min_per_km, r.elevation_per_km, r.moving_efficiency, r.rest_ratio) == (None, None, None, None)


def test_recency_weights(spark):
    days = [30, 31, 90, 91, 180, 181]
    rows = [("a", i, AS_OF - dt.timedelta(days=d)) for i, d in enumerate(days)] + [("a", 99, None)]
    df = spark.createDataFrame(rows, "athlete_id string, activity_id long, start_date_local timestamp_ntz")
    got = {r.activity_id: (r.days_ago, r.recency_weight) for r in feat.recency_weights(df, AS_OF).collect()}
    assert [got[i][1] for i in range(6)] == [1.0, 0.8, 0.8, 0.5, 0.5, 0.3]
    assert [got[i][0] for i in range(6)] == days
    assert got[99] == (None, 0.3)


def test_recency_floor_counts_fractional_seconds(spark):
    # Half a second short of a whole day is still day 0.
    df = spark.createDataFrame([("a", 1, AS_OF - dt.timedelta(days=1) + dt.timedelta(milliseconds=500))],
                               "athlete_id string, activity_id long, start_date_local timestamp_ntz")
    assert feat.recency_weights(df, AS_OF).first().days_ago == 0


def test_effort_scores_example(spark):
    runs = spark.createDataFrame([("a", 1, 171.0, 5.0)],
                                 "athlete_id string, activity_id long, average_heartrate double, pace_min_per_km double")
    max_hr = spark.createDataFrame([("a", 190.0)], "athlete_id string, max_hr double")
    th = spark.createDataFrame([("a", 4.5)], "athlete_id string, threshold double")
    r = feat.effort_scores(runs, max_hr, th).first()
    assert (r.hr_effort, r.pace_effort, r.effort_score) == pytest.approx((0.9, 0.9, 0.9))


def test_effort_scores_without_heart_rate(spark):
    runs = spark.createDataFrame([("b", 1, None, 9.0), ("b", 2, None, None)],
                                 "athlete_id string, activity_id long, average_heartrate double, pace_min_per_km double")
    max_hr = spark.createDataFrame([("b", 190.0)], "athlete_id string, max_hr double")
    th = spark.createDataFrame([("b", 4.5)], "athlete_id string, threshold double")
    got = {r.activity_id: r for r in feat.effort_scores(runs, max_hr, th).collect()}
    assert got[1].hr_effort == 0.75 and got[1].pace_effort == 0.5 and got[1].effort_score == 0.5
    assert got[2].pace_effort is None and got[2].effort_score is None


def test_zone_bounds_use_binary_doubles(spark):
    df = spark.createDataFrame([("a", 195.0), ("b", 180.0)], "athlete_id string, max_hr double")
    rows = hr_zone_bounds(df).collect()
    for athlete, lows, top in [("a", [97, 117, 136, 156, 175], 195), ("b", [90, 108, 125, 144, 162], 180)]:
        z = sorted((r.zone, r.min_hr, r.max_hr) for r in rows if r.athlete_id == athlete)
        assert [x[1] for x in z] == lows
        assert [x[2] for x in z] == lows[1:] + [top]


def test_report_text(spark):
    df = spark.createDataFrame([(4.999, 4.1, 10.0, 4.53, 2999.6, 4000.0, 3725.0, 10000.0)],
                               "a double, b double, km double, p double, s1 double, d1 double, s2 double, d2 double")
    r = df.select(pace_text(F.col("a")).alias("a"), pace_text(F.col("b")).alias("b"),
                  pace_text_truncated(round_even(F.col("b"), 2)).alias("b_board"),
                  pace_text(F.col("p")).alias("p"), finish_text(F.col("km"), F.col("p")).alias("finish"),
                  duration_text(F.col("s1"), F.col("d1")).alias("short"),
                  duration_text(F.col("s2"), F.col("d2")).alias("long")).first()
    assert (r.a, r.b, r.b_board, r.p, r.finish) == ("5:00", "4:06", "4:05", "4:32", "00:45:18")
    assert (r.short, r.long) == ("50:00", "1:02:05")


def test_round_even_on_the_double_value(spark):
    r = spark.createDataFrame([(2991 / 600, 0.125, 2.5, 3.5)], "a double, b double, c double, d double") \
        .select(round_even("a", 2).alias("a"), round_even("b", 2).alias("b"),
                round_even("c", 0).alias("c"), round_even("d", 0).alias("d")).first()
    assert (r.a, r.b, r.c, r.d) == (4.99, 0.12, 2.0, 4.0)


def test_rolling_means_need_ten_rows_for_the_long_window(spark):
    rows = [("a", i, dt.datetime(2024, 1, 1) + dt.timedelta(days=i), float(i), i, None, None, None) for i in range(12)]
    rows += [("b", i, dt.datetime(2024, 1, 1) + dt.timedelta(days=i), float(i), i, None, None, None) for i in range(4)]
    df = spark.createDataFrame(rows, "athlete_id string, activity_id long, start_date_local timestamp_ntz, "
                                     "distance double, moving_time long, average_heartrate double, "
                                     "pace_min_per_km double, elevation_per_km double")
    got = {(r.athlete_id, r.activity_id): r for r in feat.rolling_features(df).collect()}
    assert got[("a", 11)].distance_rolling_avg_5 == pytest.approx(9.0)
    assert got[("a", 11)].distance_rolling_avg_10 == pytest.approx(6.5)
    assert got[("a", 1)].distance_rolling_avg_10 is None
    assert got[("b", 3)].distance_rolling_avg_10 is None
    assert got[("a", 11)].average_heartrate_rolling_avg_5 is None
