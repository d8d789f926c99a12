"""Ingest of landed activity records and activity detail responses.

Records arrive as the activity API returns them, plus the owner and the landing
time. Mapping gives the store's typed columns and defaults; a record holding
NaN or infinity is quarantined with a reason instead of being stored.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.constants import ACTIVITY_COLUMNS, AS_OF, RECORD_DOUBLE_FIELDS
from stridelake.functions import finite, iso_wall_time

RECENT_DAYS = 365


def _empty_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def rejection_reason(records: DataFrame) -> Column:
    """Why a landed record is rejected: the numeric fields holding NaN or infinity, else null."""
    parts = [F.when(F.col(f).isNotNull() & finite(f).isNull(), F.lit(f)) for f in RECORD_DOUBLE_FIELDS]
    for arr in ("start_latlng", "end_latlng"):
        parts.append(F.when(F.exists(arr, lambda x: F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(arr)))
    listed = F.concat_ws(",", *parts)
    return F.when(listed != "", F.concat(F.lit("non-finite number in "), listed))


# Landed field of each store column where the names differ.
RAW_FIELD = {"activity_id": "id", "activity_name": "name", "activity_type": "type"}


def raw_fields(columns: list[str]) -> list[str]:
    """Landed fields needed to map the given store columns."""
    return sorted({RAW_FIELD.get(c, c) for c in columns if c not in ("source", "age")})


def map_activity_records(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Typed store rows of landed records, one per record, plus ``fetched_at``.

    Null fields take the store's defaults, then empty strings become null; text
    is otherwise kept exactly. Dates parse as ISO wall time, else null. With
    ``columns``, only those store columns are mapped, so a scan reads only
    what the caller needs.
    """
    zero_d, zero_l = F.lit(0.0), F.lit(0).cast("bigint")
    empty_arr = F.array().cast("array<double>")
    text = lambda c, default=None: _empty_to_null(F.coalesce(F.col(c), F.lit(default)) if default else F.col(c))
    cols = {
        "athlete_id": F.col("athlete_id"),
        "activity_id": F.col("id"),
        "activity_name": text("name", "Unnamed"),
        "activity_type": text("type", "Run"),
        "sport_type": text("sport_type", "Run"),
        "start_date": iso_wall_time("start_date"),
        "start_date_local": iso_wall_time("start_date_local"),
        "timezone": text("timezone"),
        "distance": F.coalesce("distance", zero_d),
        "moving_time": F.coalesce("moving_time", zero_l),
        "elapsed_time": F.coalesce("elapsed_time", zero_l),
        "total_elevation_gain": F.coalesce("total_elevation_gain", zero_d),
        "average_speed": F.coalesce("average_speed", zero_d),
        "max_speed": F.coalesce("max_speed", zero_d),
        "average_heartrate": F.col("average_heartrate"),
        "max_heartrate": F.col("max_heartrate"),
        "elev_high": F.col("elev_high"),
        "elev_low": F.col("elev_low"),
        "start_latlng": F.coalesce("start_latlng", empty_arr),
        "end_latlng": F.coalesce("end_latlng", empty_arr),
        "achievement_count": F.coalesce("achievement_count", zero_l),
        "kudos_count": F.coalesce("kudos_count", zero_l),
        "suffer_score": F.col("suffer_score"),
        "average_cadence": F.col("average_cadence"),
        "average_watts": F.col("average_watts"),
        "weighted_average_watts": F.col("weighted_average_watts"),
        "kilojoules": F.col("kilojoules"),
        "device_watts": F.col("device_watts"),
        "has_heartrate": F.coalesce("has_heartrate", F.lit(False)),
        "max_watts": F.col("max_watts"),
        "device_name": text("device_name"),
        "workout_type": F.col("workout_type"),
        "source": F.lit("oauth"),
        "age": F.lit(None).cast("double"),
    }
    wanted = [c for c in ACTIVITY_COLUMNS if columns is None or c in columns]
    return records.select(*[cols[c].alias(c) for c in wanted], "fetched_at")


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row greatest in ``order``.

    A hash aggregate with ``max_by`` combines map-side, so only one candidate
    per key and task crosses the shuffle.
    """
    payload = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*payload), F.struct(*order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])


def earliest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row least in ``order``."""
    payload = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*payload), F.struct(*order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])


def split_rejected(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted records, quarantine) where quarantine holds the rejected ones with a reason."""
    flagged = records.withColumn("_reason", rejection_reason(records))
    accepted = flagged.filter(F.col("_reason").isNull()).drop("_reason")
    quarantine = flagged.filter(F.col("_reason").isNotNull()).select(
        F.lit("api_activities").alias("table"), "athlete_id", F.col("id").alias("record_id"),
        "fetched_at", F.col("_reason").alias("reason"))
    return accepted, quarantine


def ingest_activities(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(activities, quarantine): typed rows, the latest landed version per (athlete, activity)."""
    accepted, quarantine = split_rejected(records)
    latest = latest_per_key(accepted, ["athlete_id", "id"], ["fetched_at"])
    return map_activity_records(latest).drop("fetched_at"), quarantine


def is_recent_run(as_of: _dt.datetime = AS_OF, days: int = RECENT_DAYS) -> Column:
    """Type exactly 'Run' and an ISO UTC start strictly after ``as_of`` minus ``days``."""
    start = iso_wall_time("start_date")
    cutoff = F.lit(as_of - _dt.timedelta(days=days)).cast("timestamp_ntz")
    return F.coalesce((F.col("type") == "Run") & (start > cutoff), F.lit(False))


def recent_runs(records: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Landed records that are runs started within the year before ``as_of``; repeats kept."""
    return records.filter(is_recent_run(as_of)).select(
        "athlete_id", "id", "type", iso_wall_time("start_date").alias("start_date"), "fetched_at")


def _whole_metres(distance: Column) -> Column:
    return F.when(distance >= 0, F.floor(distance)).otherwise(F.ceil(distance)).cast("bigint")


def effort_key(name: Column, activity_id: Column, distance: Column) -> Column:
    """The key of a stored effort: its name, its activity and its whole metres."""
    return F.concat_ws("#", name, activity_id.cast("string"), _whole_metres(distance).cast("string"))


def effort_rows(details: DataFrame) -> DataFrame:
    """One row per usable best-effort element of each detail response."""
    # A response's dates are read before its efforts become rows, so once instead of for every effort.
    dated = details.select("athlete_id", "id", iso_wall_time("start_date").alias("start_date"),
                           iso_wall_time("start_date_local").alias("start_date_local"), "fetched_at", "best_efforts")
    e = dated.select("athlete_id", "id", "start_date", "start_date_local", "fetched_at",
                     F.explode("best_efforts").alias("e"))
    e = e.filter(F.col("e.name").isNotNull() & (F.col("e.name") != "")
                 & F.col("e.elapsed_time").isNotNull() & F.col("e.distance").isNotNull())
    return e.select(
        "athlete_id", effort_key(F.col("e.name"), F.col("id"), F.col("e.distance")).alias("effort_key"),
        F.col("e.name").alias("effort_name"),
        F.col("e.distance").alias("distance"), F.col("e.elapsed_time").alias("elapsed_time"),
        F.col("id").alias("activity_id"), "start_date", "start_date_local", "fetched_at")


def ingest_best_efforts(details: DataFrame) -> DataFrame:
    """The best-efforts store: one row per (athlete, effort key), latest response, then faster."""
    # Grouping by what the key is made of, not by its text, lets Spark drop the efforts that a caller
    # filters out by name or activity before they are shuffled, and keeps the text out of the shuffle.
    whole = _whole_metres(F.col("distance")).alias("_whole")
    kept = effort_rows(details).groupBy("athlete_id", "activity_id", "effort_name", whole).agg(F.max_by(
        F.struct("distance", "elapsed_time", "start_date", "start_date_local"),
        F.struct("fetched_at", -F.col("elapsed_time"))).alias("_row"))
    return kept.select("athlete_id", effort_key(F.col("effort_name"), F.col("activity_id"), F.col("_row.distance")).alias("effort_key"),
                       "effort_name", "_row.distance", "_row.elapsed_time", "activity_id", "_row.start_date", "_row.start_date_local",
                       F.lit("oauth").alias("source"))
