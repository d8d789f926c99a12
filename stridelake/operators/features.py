"""Per-run derived columns: metrics, calendar, recency, rolling means and effort scores.

Every operator maps a DataFrame of activity rows to the same rows with added
columns. Whole-athlete quantities (threshold pace, maximum heart rate) arrive
as small per-athlete frames joined on ``athlete_id``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.constants import AS_OF
from stridelake.functions import clip, positive_ratio

ROLLING_COLUMNS = ["distance", "moving_time", "average_heartrate", "pace_min_per_km",
                   "elevation_per_km"]


def run_metrics(df: DataFrame) -> DataFrame:
    """Pace (min/km), climb per km, moving speed (km/h) and rest ratio; null unless the divisor is > 0."""
    return df.withColumns({
        "pace_min_per_km": F.when(F.col("average_speed") > 0,
                                  F.lit(1000.0) / (F.col("average_speed") * 60.0)),
        "elevation_per_km": F.when(F.col("distance") > 0,
                                   F.col("total_elevation_gain") * 1000.0 / F.col("distance")),
        "moving_efficiency": F.when(F.col("moving_time") > 0,
                                    (F.col("distance") / 1000.0) / (F.col("moving_time") / 3600.0)),
        "rest_ratio": positive_ratio("elapsed_time", "moving_time"),
    })


def calendar_features(df: DataFrame, ts: str = "start_date_local") -> DataFrame:
    """Weekday (Monday 0), hour, weekend flag (0 for a null date), month and ISO week."""
    t = F.col(ts)
    dow = F.weekday(t)
    return df.withColumns({
        "day_of_week": dow,
        "hour_of_day": F.hour(t),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0),
        "month": F.month(t),
        "week_of_year": F.weekofyear(t),
    })


def recency_weights(df: DataFrame, as_of: _dt.datetime = AS_OF,
                    ts: str = "start_date_local") -> DataFrame:
    """``days_ago`` as whole elapsed days before ``as_of`` (floored) and the recency weight."""
    as_of_lit = F.lit(as_of).cast("timestamp_ntz")
    micros = F.unix_micros(as_of_lit.cast("timestamp")) - F.unix_micros(F.col(ts).cast("timestamp"))
    days = F.floor(micros / (86400 * 1_000_000)).cast("bigint")
    weight = (F.when(F.col("days_ago") <= 30, 1.0).when(F.col("days_ago") <= 90, 0.8)
              .when(F.col("days_ago") <= 180, 0.5).otherwise(0.3))
    return (df.withColumn("activity_date", F.col(ts)).withColumn("days_ago", days)
            .withColumn("recency_weight", weight))


def _athlete_order() -> Window:
    return Window.partitionBy("athlete_id").orderBy(F.col("start_date_local").asc_nulls_last(),
                                                    F.col("activity_id"))


def rolling_features(df: DataFrame) -> DataFrame:
    """5-run and 10-run trailing means per athlete in date order, current run included.

    The 5-run mean needs one value; the 10-run mean needs three values and an
    athlete with at least 10 rows. Frames are bounded row frames, so each task
    keeps only ten rows of state per athlete while it streams the sorted rows.
    """
    w = _athlete_order()
    w5, w10 = w.rowsBetween(-4, 0), w.rowsBetween(-9, 0)
    n_rows = F.count(F.lit(1)).over(Window.partitionBy("athlete_id"))
    out = df.withColumn("_n_rows", n_rows)
    cols = {}
    for c in ROLLING_COLUMNS:
        cols[f"{c}_rolling_avg_5"] = F.avg(c).over(w5)
        cols[f"{c}_rolling_avg_10"] = F.when(
            (F.count(c).over(w10) >= 3) & (F.col("_n_rows") >= 10), F.avg(c).over(w10))
    return out.withColumns(cols).drop("_n_rows")


def pace_improvement(df: DataFrame) -> DataFrame:
    """5-run mean pace minus this run's pace; positive is faster than the recent mean."""
    return df.withColumn("pace_improvement",
                         F.col("pace_min_per_km_rolling_avg_5") - F.col("pace_min_per_km"))


def effort_scores(df: DataFrame, max_hr: DataFrame, threshold: DataFrame) -> DataFrame:
    """Heart-rate, pace and combined effort per run.

    ``max_hr`` has (athlete_id, max_hr) and ``threshold`` (athlete_id, threshold);
    both are one row per athlete. An athlete without any heart rate scores on
    pace alone with ``hr_effort`` 0.75.
    """
    has_hr = F.max(F.col("average_heartrate").isNotNull().cast("int")).over(
        Window.partitionBy("athlete_id")) == 1
    joined = (df.join(max_hr.select("athlete_id", F.col("max_hr").alias("_max_hr")), "athlete_id", "left")
              .join(threshold.select("athlete_id", F.col("threshold").alias("_threshold")),
                    "athlete_id", "left")
              .withColumn("_has_hr", has_hr))
    hr_effort = F.when(F.col("_has_hr"), clip(positive_ratio("average_heartrate", "_max_hr"), 0.5, 1.0)) \
        .otherwise(F.lit(0.75))
    pace_effort = clip(positive_ratio("_threshold", "pace_min_per_km"), 0.5, 1.2)
    out = joined.withColumn("hr_effort", hr_effort).withColumn("pace_effort", pace_effort)
    score = F.when(F.col("_has_hr"),
                   clip(0.6 * F.col("hr_effort") + 0.4 * F.col("pace_effort"), 0.5, 1.0)) \
        .otherwise(clip(F.col("pace_effort"), 0.5, 1.0))
    return out.withColumn("effort_score", score).drop("_max_hr", "_threshold", "_has_hr")
