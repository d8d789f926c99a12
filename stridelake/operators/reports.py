"""Per-athlete reports over processed runs: statistics, dashboard summary, run
feed, prediction history and report text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.constants import PREDICTION_HISTORY_SIZE
from stridelake.functions import (duration_text, finish_text, hours_minutes_text, pace_text,
                                  pace_text_truncated, round_even)


def athlete_stats(processed: DataFrame) -> DataFrame:
    """Runs, km, hours, 'Hh Mm', climb, mean heart rate (0 when none) and mean pace per athlete."""
    agg = processed.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.sum("distance").alias("_m"), F.sum("moving_time").alias("_s"),
        # Exact decimal sum: the total is truncated, so it must not depend on summation order.
        F.sum(F.col("total_elevation_gain").cast("decimal(38,6)")).alias("_gain"),
        F.avg("average_heartrate").alias("_hr"), F.avg("pace_min_per_km").alias("_pace"))
    m, s = F.coalesce("_m", F.lit(0.0)), F.coalesce("_s", F.lit(0.0))
    gain = F.coalesce("_gain", F.lit(0).cast("decimal(38,6)"))
    return agg.select(
        "athlete_id", "total_runs",
        round_even(m / 1000.0, 1).alias("total_km"), round_even(s / 3600.0, 1).alias("total_hours"),
        hours_minutes_text(s).alias("total_time"),
        F.when(gain >= 0, F.floor(gain)).otherwise(F.ceil(gain)).cast("bigint").alias("total_elevation"),
        F.coalesce(round_even("_hr", 0), F.lit(0.0)).cast("bigint").alias("avg_heartrate"),
        pace_text(F.col("_pace")).alias("avg_pace"))


def stats_report(stats: DataFrame, records: DataFrame) -> DataFrame:
    """Statistics with the six personal records as an array in nominal distance order."""
    rec = records.groupBy("athlete_id").agg(F.sort_array(F.collect_list(F.struct(
        "_order", "distance_label", "distance_meters", "time", "pace", "date", "basis"))).alias("_r"))
    rec = rec.select("athlete_id", F.transform("_r", lambda x: F.struct(
        x["distance_label"].alias("distance_label"), x["distance_meters"].alias("distance_meters"),
        x["time"].alias("time"), x["pace"].alias("pace"), x["date"].alias("date"),
        x["basis"].alias("basis"))).alias("records"))
    return stats.join(rec, "athlete_id", "left")


def format_reports(processed: DataFrame) -> DataFrame:
    """Report text of each processed run: pace (rounded and truncated), duration, total, finish."""
    board_pace = round_even("pace_min_per_km", 2)
    return processed.select(
        "athlete_id", "activity_id",
        pace_text(F.col("pace_min_per_km")).alias("pace_text"),
        pace_text_truncated(board_pace).alias("pace_text_board"),
        duration_text(F.col("moving_time"), F.col("distance")).alias("duration_text"),
        hours_minutes_text(F.col("moving_time")).alias("total_text"),
        finish_text(F.col("distance") / 1000.0, F.col("pace_min_per_km")).alias("finish_text"))


def dashboard_summary(processed: DataFrame) -> DataFrame:
    """Dashboard totals and non-zero averages per athlete, rounded half-even."""
    agg = processed.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("total_activities"),
        F.coalesce(F.sum("distance"), F.lit(0.0)).alias("_m"),
        F.coalesce(F.sum("moving_time"), F.lit(0.0)).alias("_s"),
        F.coalesce(F.sum("total_elevation_gain"), F.lit(0.0)).alias("_gain"),
        F.avg(F.nullif(F.col("average_heartrate"), F.lit(0.0))).alias("_hr"),
        F.avg(F.nullif(F.col("pace_min_per_km"), F.lit(0.0))).alias("_pace"))
    return agg.select(
        "athlete_id", "total_activities",
        round_even(F.col("_m") / 1000.0, 2).alias("total_distance_km"),
        round_even(F.col("_s") / 3600.0, 2).alias("total_time_hours"),
        round_even("_gain", 2).alias("total_elevation_m"),
        F.coalesce(round_even("_hr", 1), F.lit(0.0)).alias("avg_heartrate_bpm"),
        F.coalesce(round_even("_pace", 2), F.lit(0.0)).alias("avg_pace_min_per_km"),
        round_even(F.col("_m") / 1000.0 / F.col("total_activities"), 2).alias("avg_distance_per_run_km"))


def activity_feed(processed: DataFrame) -> DataFrame:
    """Each athlete's runs newest first (missing dates last) with the athlete's run count."""
    w = Window.partitionBy("athlete_id").orderBy(F.col("start_date_local").desc_nulls_last(),
                                                 F.col("activity_id"))
    return processed.select(
        "athlete_id", "activity_id", "start_date_local",
        F.row_number().over(w).alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy("athlete_id")).alias("activities_count"))


def prediction_history(log: DataFrame, size: int = PREDICTION_HISTORY_SIZE) -> DataFrame:
    """Each athlete's ``size`` newest stored predictions, position 1 the latest; exact repeats once."""
    rows = log.dropDuplicates().select("athlete_id", "prediction_id", "prediction_timestamp",
                                       F.col("outputs.recommended_pace_decimal").alias("recommended_pace_decimal"))
    w = Window.partitionBy("athlete_id").orderBy(F.col("prediction_timestamp").desc(),
                                                 F.col("prediction_id"),
                                                 F.col("recommended_pace_decimal"))
    ranked = rows.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= size)
    return ranked.select("athlete_id", "position", "prediction_id", "prediction_timestamp",
                         "recommended_pace_decimal")


def dashboard_report(feed: DataFrame, summary: DataFrame, history: DataFrame,
                     kind: str = "all") -> DataFrame:
    """Dashboard per athlete with processed rows or predictions; ``kind`` picks the parts."""
    counts = feed.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("activities_count"))
    act = counts.join(summary.select("athlete_id", "total_distance_km", "total_time_hours",
                                     "avg_heartrate_bpm", "avg_pace_min_per_km"), "athlete_id", "left")
    pred = history.groupBy("athlete_id").agg(
        F.max(F.when(F.col("position") == 1, F.col("prediction_timestamp"))).alias("latest_prediction_timestamp"),
        F.count(F.lit(1)).alias("predictions_shown"))
    cols = ["athlete_id", "activities_count", "total_distance_km", "total_time_hours",
            "avg_heartrate_bpm", "avg_pace_min_per_km", "latest_prediction_timestamp",
            "predictions_shown"]
    if kind == "activities":
        j = act.withColumns({"latest_prediction_timestamp": F.lit(None).cast("timestamp_ntz"),
                             "predictions_shown": F.lit(None).cast("bigint")})
    elif kind == "predictions":
        j = pred.withColumns({c: F.lit(None).cast(t) for c, t in [
            ("activities_count", "bigint"), ("total_distance_km", "double"),
            ("total_time_hours", "double"), ("avg_heartrate_bpm", "double"),
            ("avg_pace_min_per_km", "double")]})
    else:
        j = act.join(pred, "athlete_id", "full_outer")
        j = j.withColumns({"activities_count": F.coalesce("activities_count", F.lit(0)).cast("bigint"),
                           "predictions_shown": F.coalesce("predictions_shown", F.lit(0)).cast("bigint")})
    return j.select(*cols)
