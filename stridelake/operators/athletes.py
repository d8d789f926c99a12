"""Per-athlete settings and statistics: current settings, maximum heart rate,
threshold pace, display names and athlete selection."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.constants import AS_OF, DEFAULT_MAX_HR
from stridelake.sources.activities import latest_per_key

THRESHOLD_WINDOW_DAYS = 60
FAST_HR_FRACTION = 0.85
MIN_FAST_RUNS = 5


def source_of(athlete_id="athlete_id"):
    """'csv' for ids starting with 'csv_', else 'oauth'."""
    return F.when(F.col(athlete_id).startswith("csv_"), F.lit("csv")).otherwise(F.lit("oauth"))


def merge_athlete_settings(settings: DataFrame) -> DataFrame:
    """Each athlete's current settings: the latest update (then greatest id) wins, nulls included."""
    latest = latest_per_key(settings.select("athlete_id", "setting_id", "max_hr", "source", "updated_at"),
                            ["athlete_id"], ["updated_at", "setting_id"])
    return latest.select("athlete_id", "setting_id", "max_hr",
                         F.coalesce("source", source_of()).alias("source"), "updated_at")


def resolve_max_hr(activities: DataFrame, current_settings: DataFrame) -> DataFrame:
    """Maximum heart rate per athlete with activities: supplied, else 220 - median age, else 190."""
    ages = activities.groupBy("athlete_id").agg(F.median("age").alias("_median_age"))
    joined = ages.join(current_settings.select("athlete_id", F.col("max_hr").alias("_supplied")),
                       "athlete_id", "left")
    return joined.select(
        "athlete_id",
        F.coalesce("_supplied", 220.0 - F.col("_median_age"), F.lit(DEFAULT_MAX_HR)).alias("max_hr"),
        F.when(F.col("_supplied").isNotNull(), "supplied")
        .when(F.col("_median_age").isNotNull(), "age").otherwise("default").alias("max_hr_source"))


def _fast_run_flags(df: DataFrame, max_hr: DataFrame, as_of: _dt.datetime,
                    window_days: int = THRESHOLD_WINDOW_DAYS) -> DataFrame:
    """Rows with ``_fast`` marking the athlete's fast recent runs."""
    cutoff = F.lit(as_of - _dt.timedelta(days=window_days)).cast("timestamp_ntz")
    by_athlete = Window.partitionBy("athlete_id")
    rows = (df.select("athlete_id", "activity_id", "average_heartrate", "pace_min_per_km",
                      "activity_date")
            .join(max_hr.select("athlete_id", "max_hr"), "athlete_id", "left")
            .withColumn("_candidate", F.coalesce(F.col("activity_date") >= cutoff, F.lit(False)))
            .withColumn("_has_hr", F.max(F.col("average_heartrate").isNotNull().cast("int"))
                        .over(by_athlete) == 1)
            .withColumn("_n_candidates", F.count_if("_candidate").over(by_athlete)))
    # Without heart rate: the k quickest candidates with a pace, ties by activity id.
    quick_rank = F.row_number().over(
        Window.partitionBy("athlete_id", "_candidate", F.col("pace_min_per_km").isNull())
        .orderBy("pace_min_per_km", "activity_id"))
    k = F.greatest(F.lit(MIN_FAST_RUNS), F.floor(F.col("_n_candidates") / 10))
    fast_hr = F.col("_candidate") & (F.col("average_heartrate") > FAST_HR_FRACTION * F.col("max_hr"))
    fast_pace = F.col("_candidate") & F.col("pace_min_per_km").isNotNull() & (quick_rank <= k)
    return rows.withColumn("_fast", F.coalesce(
        F.when(F.col("_has_hr"), fast_hr).otherwise(fast_pace), F.lit(False)))


def _threshold(df: DataFrame, max_hr: DataFrame, as_of: _dt.datetime, median) -> DataFrame:
    flagged = _fast_run_flags(df, max_hr, as_of)
    agg = flagged.groupBy("athlete_id").agg(
        F.count_if("_fast").alias("fast_runs"),
        median(F.when(F.col("_fast"), F.col("pace_min_per_km"))).alias("_fast_median"),
        median(F.col("pace_min_per_km")).alias("_all_median"))
    use_fast = F.col("fast_runs") >= MIN_FAST_RUNS
    return agg.select("athlete_id",
                      F.when(use_fast, F.col("_fast_median")).otherwise(F.col("_all_median")).alias("threshold"),
                      "fast_runs",
                      F.when(use_fast, "fast").otherwise("all").alias("basis"))


def threshold_pace(df: DataFrame, max_hr: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Exact median pace of recent fast runs when there are at least 5, else of all runs.

    ``df`` holds activity rows with ``pace_min_per_km`` and ``activity_date``.
    """
    return _threshold(df, max_hr, as_of, F.median)


def approx_threshold_pace(df: DataFrame, max_hr: DataFrame, as_of: _dt.datetime = AS_OF,
                          accuracy: int = 10000) -> DataFrame:
    """As ``threshold_pace`` but with mergeable fixed-size quantile sketches for the medians.

    ``percentile_approx`` keeps a bounded sketch per athlete in each task and
    merges them, so an athlete with a huge history never needs all its values
    in one place; the error in rank is at most 1/accuracy of the count.
    """
    return _threshold(df, max_hr, as_of,
                      lambda c: F.percentile_approx(c, 0.5, accuracy))


def scan_athletes(activities: DataFrame, chosen: DataFrame) -> DataFrame:
    """Activity rows of the chosen athlete ids (exact match), tagged with their source by id prefix."""
    ids = chosen.select("athlete_id").distinct()
    return activities.join(ids, "athlete_id", "left_semi").withColumn("source", source_of())


def athlete_names(activities: DataFrame, overrides: DataFrame) -> DataFrame:
    """Display name per athlete: the latest non-empty override, else the id without 'csv_'."""
    latest = latest_per_key(overrides.select("athlete_id", "set_at", "display_name"),
                            ["athlete_id"], ["set_at", "display_name"])
    ids = activities.select("athlete_id").distinct()
    joined = ids.join(latest.select("athlete_id", "display_name"), "athlete_id", "left")
    return joined.select("athlete_id", F.coalesce(
        F.nullif(F.col("display_name"), F.lit("")),
        F.regexp_replace("athlete_id", "^csv_", "")).alias("athlete_name"))
