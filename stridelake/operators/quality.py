"""Record quality: first-arrival and content de-duplication, normalisation and
plausibility cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.constants import RECORD_DOUBLE_FIELDS
from stridelake.functions import finite, iso_wall_time
from stridelake.sources.activities import earliest_per_key, latest_per_key

CONTENT_KEY = ["athlete_id", "start_date_local", "distance"]


def dedup_by_id(records: DataFrame) -> DataFrame:
    """The first-arrived landed record of each (athlete, activity id)."""
    first = earliest_per_key(records.select("athlete_id", "id", "fetched_at", "name", "kudos_count"),
                             ["athlete_id", "id"], ["fetched_at"])
    return first.select("athlete_id", F.col("id").alias("activity_id"), "fetched_at",
                        "name", "kudos_count")


def dedup_by_content(activities: DataFrame) -> DataFrame:
    """One row per (athlete, start time, distance), the lowest activity id; nulls match nulls.

    Grouping treats nulls as equal, and ``min_by`` combines map-side.
    """
    return earliest_per_key(activities, CONTENT_KEY, ["activity_id"]).select(*activities.columns)


def content_duplicates(activities: DataFrame) -> DataFrame:
    """(athlete_id, activity_id) of rows that content de-duplication drops."""
    kept = dedup_by_content(activities.select("athlete_id", "activity_id", "start_date_local",
                                              "distance"))
    return (activities.select("athlete_id", "activity_id")
            .join(kept.select("athlete_id", "activity_id"), ["athlete_id", "activity_id"], "left_anti"))


def deduplicate(activities: DataFrame) -> DataFrame:
    """API rows are unique by key already; CSV rows are de-duplicated by content."""
    api = activities.filter(~F.col("athlete_id").startswith("csv_"))
    csv = dedup_by_content(activities.filter(F.col("athlete_id").startswith("csv_")))
    return api.unionByName(csv)


def purge_duplicates(activities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept rows, per-athlete counts of rows before, removed and after)."""
    csv_rows = activities.filter(F.col("athlete_id").startswith("csv_"))
    dups = content_duplicates(csv_rows).withColumn("_dup", F.lit(1))
    kept = activities.join(dups.select("athlete_id", "activity_id"), ["athlete_id", "activity_id"],
                           "left_anti")
    counts = (activities.select("athlete_id", "activity_id")
              .join(dups, ["athlete_id", "activity_id"], "left")
              .groupBy("athlete_id")
              .agg(F.count(F.lit(1)).alias("rows_before"),
                   F.coalesce(F.sum("_dup"), F.lit(0)).cast("bigint").alias("duplicates_removed"))
              .withColumn("rows_after", F.col("rows_before") - F.col("duplicates_removed")))
    return kept, counts


def nan_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """NaN and infinity become null in the given double columns."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: finite(c) for c in present})


def normalize_activities(records: DataFrame) -> DataFrame:
    """The latest version of each landed record with non-finite numbers as null and its start time.

    ``start_time`` takes the first non-empty of the local and UTC starts and
    parses only that one.
    """
    latest = latest_per_key(records, ["athlete_id", "id"], ["fetched_at"])
    first_text = F.coalesce(F.nullif("start_date_local", F.lit("")), F.nullif("start_date", F.lit("")))
    out = nan_to_null(latest, RECORD_DOUBLE_FIELDS)
    return out.select("athlete_id", F.col("id").alias("activity_id"),
                      iso_wall_time(first_text).alias("start_time"),
                      "distance", "moving_time", "elapsed_time", "total_elevation_gain",
                      "average_speed", "average_heartrate", "max_heartrate", "average_cadence")


def plausible_run():
    """Moving at least a minute, pace 2-12 min/km, 500 m to 150 km, heart rate null or 60-220."""
    hr = F.col("average_heartrate")
    return F.coalesce(
        (F.col("moving_time") >= 60) & F.col("pace_min_per_km").between(2, 12)
        & F.col("distance").between(500, 150000) & (hr.isNull() | hr.between(60, 220)),
        F.lit(False))


def clean_activities(df: DataFrame) -> DataFrame:
    """Rows passing ``plausible_run``; a null duration, pace or distance drops the row."""
    return df.filter(plausible_run())
