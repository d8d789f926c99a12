"""Load-based weekly training plans: weekly load, acute and chronic load, next
week's target, run days and the seven planned sessions.

Session rows come from a literal seven-element array exploded per athlete,
and run-day shares are renormalised with array higher-order functions, so no
join or window is needed beyond the athlete's few weeks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.constants import (AS_OF, CHRONIC_WEEKS, DEFAULT_BASE_KM, RECENT_WEEKS,
                                  RUN_DAY_PATTERNS, SESSION_TEMPLATE)
from stridelake.functions import monday_of, round_even, run_time


def plan_week_start(as_of: _dt.datetime = AS_OF) -> _dt.date:
    """The Monday after ``as_of``."""
    d = as_of.date()
    return d + _dt.timedelta(days=7 - d.weekday())


def weekly_load(processed: DataFrame) -> DataFrame:
    """Per athlete and Monday week over all history: km, moving seconds and distinct run days."""
    t = run_time()
    rows = processed.filter(t.isNotNull()).select(
        "athlete_id", monday_of(t).alias("week_start"), F.to_date(t).alias("_day"),
        F.coalesce(F.col("distance").cast("double"), F.lit(0.0)).alias("_d"),
        F.coalesce(F.col("moving_time").cast("double"), F.lit(0.0)).alias("_t"))
    agg = rows.groupBy("athlete_id", "week_start").agg(
        F.sum("_d").alias("_d"), F.sum("_t").alias("time_s"),
        F.count_distinct("_day").alias("run_days"))
    return agg.select("athlete_id", "week_start", (F.col("_d") / 1000.0).alias("distance_km"),
                      "time_s", "run_days")


def load_context(load: DataFrame, chronic_weeks: int = CHRONIC_WEEKS,
                 default_base: float = DEFAULT_BASE_KM) -> DataFrame:
    """Base, acute and chronic weekly km, their ratio and mean run days per athlete."""
    rn = F.row_number().over(Window.partitionBy("athlete_id").orderBy(F.col("week_start").desc()))
    w = load.withColumn("_rn", rn)
    d = F.col("distance_km")
    recent = F.col("_rn") <= chronic_weeks
    agg = w.groupBy("athlete_id").agg(
        F.max_by(F.when(d > 0, d), F.when(d > 0, F.col("week_start"))).alias("_base"),
        F.max(F.when(F.col("_rn") == 1, d)).alias("acute_km"),
        F.avg(F.when(recent, d)).alias("_chronic"), F.sum(F.when(recent, d)).alias("_chronic_sum"),
        F.avg(F.when(recent, F.col("run_days"))).alias("avg_run_days"),
        F.count_if(recent).alias("weeks_used"))
    base = F.coalesce("_base", F.lit(default_base))
    chronic = F.when(F.col("_chronic_sum") > 0, F.col("_chronic")).otherwise(base)
    out = agg.select("athlete_id", base.alias("base_km"), "acute_km", chronic.alias("chronic_km"),
                     "avg_run_days", "weeks_used")
    ratio = F.when(F.col("chronic_km") > 0, F.col("acute_km") / F.col("chronic_km")).otherwise(F.lit(1.0))
    return out.select("athlete_id", "base_km", "acute_km", "chronic_km", ratio.alias("ratio"),
                      F.col("avg_run_days").cast("double").alias("avg_run_days"), "weeks_used")


def with_target(context: DataFrame) -> DataFrame:
    """Adds the progression factor from the load ratio and the clamped target km."""
    factor = (F.when((F.col("acute_km") == 0) & (F.col("chronic_km") > 0), 0.6)
              .when(F.col("ratio") > 1.3, 0.9).when(F.col("ratio") < 0.8, 1.08).otherwise(1.03))
    base = F.col("base_km")
    target = F.least(F.greatest(base * F.col("factor"), base * 0.5), base * 1.3)
    return context.withColumn("factor", factor).withColumn("target_km", round_even(target, 1))


def weekly_target(context: DataFrame) -> DataFrame:
    """Progression factor and target km of next week per athlete."""
    return with_target(context).select("athlete_id", "factor", "target_km")


def with_run_days(context: DataFrame) -> DataFrame:
    """Adds the planned run days (rounded half-even, kept within 3-5) and which weekdays they are."""
    planned = F.least(F.greatest(round_even("avg_run_days", 0), F.lit(3.0)), F.lit(5.0)).cast("int")
    patterns = F.create_map(*[x for k, days in RUN_DAY_PATTERNS.items()
                              for x in (F.lit(k), F.array(*[F.lit(d) for d in days]))])
    return context.withColumn("planned_run_days", planned) \
        .withColumn("run_days", F.element_at(patterns, F.col("planned_run_days")))


def run_day_pattern(context: DataFrame) -> DataFrame:
    """Planned run days of next week per athlete and which weekdays they are."""
    return with_run_days(context).select("athlete_id", "planned_run_days", "run_days")


def _template():
    return F.array(*[F.struct(F.lit(i).alias("offset"), F.lit(day).alias("day"),
                              F.lit(kind).alias("type"), F.lit(intensity).alias("intensity"),
                              F.lit(share).alias("share"))
                     for i, day, kind, intensity, share in SESSION_TEMPLATE])


def plan_sessions(target: DataFrame, pattern: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Seven sessions per athlete for the week after ``as_of``; km shared over chosen run days."""
    start = plan_week_start(as_of)
    j = target.join(pattern, "athlete_id")
    chosen = lambda t: F.array_contains(F.col("run_days"), t["day"]) & (t["share"] > 0)
    total = F.aggregate(F.filter(_template(), chosen), F.lit(0.0), lambda acc, t: acc + t["share"])
    rows = j.select("athlete_id", "target_km", "run_days", total.alias("_total"),
                    F.explode(_template()).alias("s"))
    picked = F.array_contains(F.col("run_days"), F.col("s.day")) & (F.col("s.share") > 0)
    km = F.when(picked & (F.col("_total") > 0),
                round_even(F.col("target_km") * F.col("s.share") / F.col("_total"), 1)).otherwise(F.lit(0.0))
    return rows.select("athlete_id", F.date_add(F.lit(start), F.col("s.offset")).alias("date"),
                       F.col("s.day").alias("day"), F.col("s.type").alias("type"),
                       F.col("s.intensity").alias("intensity"), km.alias("planned_distance_km"),
                       F.when(km > 0, F.format_string("%.1f km in zone %s", km, F.col("s.intensity"))).otherwise("No run planned").alias("description"))


def recent_weeks(load: DataFrame, weeks: int = RECENT_WEEKS) -> DataFrame:
    """The last ``weeks`` weeks per athlete, oldest first, km and hours to 1 place."""
    desc = F.row_number().over(Window.partitionBy("athlete_id").orderBy(F.col("week_start").desc()))
    last = load.withColumn("_rn", desc).filter(F.col("_rn") <= weeks)
    pos = F.row_number().over(Window.partitionBy("athlete_id").orderBy("week_start"))
    return last.select("athlete_id", pos.cast("int").alias("pos"), "week_start",
                       round_even("distance_km", 1).alias("distance_km"),
                       round_even(F.col("time_s") / 3600.0, 1).alias("time_hours"))


def training_plan(context: DataFrame, target: DataFrame, pattern: DataFrame, sessions: DataFrame,
                  recent: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """One plan row per athlete with weeks: load figures, target, sessions and recent weeks."""
    sess = sessions.groupBy("athlete_id").agg(F.sort_array(F.collect_list(F.struct(
        "date", "day", "type", "intensity", "planned_distance_km"))).alias("sessions"))
    rec = recent.groupBy("athlete_id").agg(F.sort_array(F.collect_list(F.struct(
        "pos", "week_start", "distance_km", "time_hours"))).alias("_r"))
    rec = rec.select("athlete_id", F.transform("_r", lambda x: F.struct(
        x["week_start"].alias("week_start"), x["distance_km"].alias("distance_km"),
        x["time_hours"].alias("time_hours"))).alias("recent_weeks"))
    j = context.join(target, "athlete_id").join(pattern, "athlete_id") \
        .join(sess, "athlete_id").join(rec, "athlete_id")
    return j.select(
        "athlete_id", F.lit(plan_week_start(as_of)).alias("plan_week_start"),
        round_even("base_km", 1).alias("base_week_distance_km"),
        F.col("target_km").alias("target_week_distance_km"),
        round_even("acute_km", 1).alias("last_week_distance_km"),
        round_even("chronic_km", 1).alias("chronic_distance_6w_km"),
        round_even("ratio", 2).alias("acute_chronic_ratio"),
        round_even("avg_run_days", 2).alias("avg_run_days_per_week"),
        "planned_run_days", "sessions", "recent_weeks")
