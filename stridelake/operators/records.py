"""Personal records: stored best efforts by standard label, band-matched whole
runs, pace projections and the six formatted records per athlete.

Matching a run to the six standard distances is a generator (each run lists
the labels it qualifies for), not a join, so the work stays linear in runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.constants import (BAND_TARGETS, BAND_TOLERANCE, EFFORT_ALIASES, EFFORT_LABELS,
                                  PROJECTION_TARGETS)
from stridelake.functions import duration_text, pace_text, round_even


# Sorts after every real start, so a missing start loses ties.
def _latest():
    return F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")


def label_of(name: Column) -> Column:
    """The standard label of an effort name (exact, case-sensitive), else null."""
    pairs = []
    for label, names in EFFORT_ALIASES.items():
        for n in names:
            pairs += [F.lit(n), F.lit(label)]
    return F.element_at(F.create_map(*pairs), name)


def label_order(label: Column) -> Column:
    """Position of a label in nominal distance order (0 for 400m)."""
    return F.array_position(F.array(*[F.lit(x) for x in EFFORT_LABELS]), label) - 1


def _targets(targets: dict[str, float]) -> Column:
    return F.array(*[F.struct(F.lit(k).alias("label"), F.lit(v).alias("target"))
                     for k, v in targets.items()])


def stored_efforts(api_efforts: DataFrame, band_efforts: DataFrame) -> DataFrame:
    """API best-effort rows and CSV band rows (effort key = effort name) in one frame."""
    api = api_efforts.select("athlete_id", "effort_key", F.lit("oauth").alias("source"),
                             "effort_name", "elapsed_time", "distance", "activity_id",
                             "start_date_local")
    csv = band_efforts.select("athlete_id", F.col("effort_name").alias("effort_key"),
                              F.lit("csv").alias("source"), "effort_name", "elapsed_time",
                              "distance", F.lit(None).cast("bigint").alias("activity_id"),
                              "start_date_local")
    return api.unionByName(csv)


def canonical_efforts(stored: DataFrame) -> DataFrame:
    """Stored efforts whose name is a standard alias, with label and pace (min/km)."""
    out = stored.withColumn("label", label_of(F.col("effort_name"))).filter(F.col("label").isNotNull())
    pace = F.when(F.col("distance") != 0,
                  (F.col("elapsed_time") / 60.0) / (F.col("distance") / 1000.0))
    return out.select("athlete_id", "effort_key", "source", "label", "effort_name",
                      "elapsed_time", "distance", pace.alias("pace_min_per_km"), "activity_id",
                      "start_date_local")


def best_recorded_efforts(canonical: DataFrame) -> DataFrame:
    """Least elapsed time per athlete and label (zero included), ties by smaller effort key."""
    rows = canonical.filter(F.col("elapsed_time").isNotNull() & F.col("distance").isNotNull())
    best = rows.groupBy("athlete_id", "label").agg(F.min_by(
        F.struct("effort_key", "elapsed_time", "distance", "activity_id", "start_date_local"),
        F.struct("elapsed_time", "effort_key")).alias("b"))
    dm = F.when(F.col("b.distance") >= 0, F.floor("b.distance")).otherwise(F.ceil("b.distance")).cast("bigint")
    best = best.withColumn("distance_meters", dm)
    return best.select(
        "athlete_id", "label", F.col("b.effort_key").alias("effort_key"),
        F.col("b.elapsed_time").alias("elapsed_time"), "distance_meters",
        F.when(F.col("distance_meters") != 0,
               (F.col("b.elapsed_time") / 60.0) / (F.col("distance_meters") / 1000.0)).alias("pace_min_per_km"),
        F.col("b.activity_id").alias("activity_id"),
        F.col("b.start_date_local").alias("start_date_local"))


def runs_in_band(processed: DataFrame) -> DataFrame:
    """For CSV athletes: every whole run within 5% of a standard distance, with its ``label``."""
    runs = processed.filter(F.col("athlete_id").startswith("csv_") & (F.col("elapsed_time") > 0)
                            & F.col("distance").isNotNull())
    lo, hi = 1.0 - BAND_TOLERANCE, 1.0 + BAND_TOLERANCE
    matched = F.filter(_targets(BAND_TARGETS),
                       lambda t: (F.col("distance") >= t["target"] * lo) & (F.col("distance") <= t["target"] * hi))
    return runs.select("athlete_id", "activity_id", "distance", "elapsed_time", "moving_time",
                       "start_date_local", F.explode(matched).alias("t")).withColumn("label", F.col("t.label")).drop("t")


def best_efforts_in_band(processed: DataFrame) -> DataFrame:
    """For CSV athletes: the fastest whole run within 5% of each standard distance."""
    best = runs_in_band(processed).groupBy("athlete_id", F.col("label").alias("effort_name")).agg(F.min_by(
        F.struct("distance", "elapsed_time", "moving_time", "start_date_local"),
        F.struct("elapsed_time", F.coalesce("start_date_local", _latest()), "activity_id")).alias("b"))
    return best.select(
        "athlete_id", "effort_name", F.col("b.distance").alias("distance"),
        F.col("b.elapsed_time").alias("elapsed_time"),
        F.col("b.moving_time").cast("double").alias("moving_time"),
        F.col("b.start_date_local").alias("start_date_local"),
        F.concat(F.lit("Best "), F.col("effort_name")).alias("name"),
        round_even((F.col("b.elapsed_time") / 60.0) / (F.col("b.distance") / 1000.0), 2).alias("pace_min_per_km"))


def best_efforts_projected(processed: DataFrame) -> DataFrame:
    """Best time at each standard distance projected from the fastest pace of a run at least as long."""
    runs = processed.filter(F.col("distance").isNotNull() & F.col("moving_time").isNotNull()
                            & (F.col("distance") > 0))
    qualifying = F.filter(_targets(PROJECTION_TARGETS), lambda t: F.col("distance") >= t["target"])
    rows = runs.select("athlete_id", "activity_id", "distance", "moving_time", "start_date_local",
                       (F.col("moving_time") / F.col("distance")).alias("_ratio"),
                       F.explode(qualifying).alias("t"))
    best = rows.groupBy("athlete_id", F.col("t.label").alias("label"), F.col("t.target").alias("target")).agg(
        F.min_by(F.struct("_ratio", "activity_id", "distance", "start_date_local"),
                 F.struct("_ratio", F.coalesce("start_date_local", _latest()), "activity_id")).alias("b"))
    time_s = F.col("b._ratio") * F.col("target")
    return best.select(
        "athlete_id", "label", F.col("b.activity_id").alias("activity_id"),
        time_s.alias("time_seconds"),
        ((time_s / 60.0) / (F.col("target") / 1000.0)).alias("pace_min_per_km"),
        F.floor("b.distance").cast("bigint").alias("distance_meters"),
        F.to_date("b.start_date_local").alias("activity_date"))


def personal_records(athletes: DataFrame, recorded: DataFrame, projected: DataFrame) -> DataFrame:
    """Six rows per athlete: the recorded best, else the projection, else a placeholder."""
    nominal = PROJECTION_TARGETS
    labels = F.array(*[F.struct(F.lit(k).alias("label"), F.lit(int(v)).cast("bigint").alias("nominal"))
                       for k, v in nominal.items()])
    grid = athletes.select("athlete_id").distinct().select("athlete_id", F.explode(labels).alias("l")) \
        .select("athlete_id", F.col("l.label").alias("label"), F.col("l.nominal").alias("nominal"))
    rec = recorded.select("athlete_id", "label", F.struct(
        F.col("elapsed_time").cast("double").alias("seconds"), "distance_meters", "pace_min_per_km",
        F.to_date("start_date_local").alias("day"), F.lit("recorded").alias("basis")).alias("rec"))
    proj = projected.select("athlete_id", "label", F.struct(
        F.col("time_seconds").alias("seconds"), "distance_meters", "pace_min_per_km",
        F.col("activity_date").alias("day"), F.lit("projected").alias("basis")).alias("proj"))
    j = grid.join(rec, ["athlete_id", "label"], "left").join(proj, ["athlete_id", "label"], "left")
    j = j.withColumn("r", F.coalesce("rec", "proj"))
    has = F.col("r").isNotNull()
    time_txt = duration_text(F.col("r.seconds"), F.col("nominal").cast("double"))
    return j.select(
        "athlete_id", F.col("label").alias("distance_label"),
        F.when(has, F.col("r.distance_meters")).otherwise(F.col("nominal")).alias("distance_meters"),
        F.when(has, time_txt).otherwise(F.lit("-")).alias("time"),
        F.when(has, pace_text(F.col("r.pace_min_per_km"))).otherwise(F.lit("-")).alias("pace"),
        F.when(has, F.coalesce(F.date_format("r.day", "yyyy-MM-dd"), F.lit("Unknown")))
        .otherwise(F.lit("-")).alias("date"),
        F.when(has, F.col("r.basis")).otherwise(F.lit("none")).alias("basis"),
        label_order(F.col("label")).alias("_order"))
