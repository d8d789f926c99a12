"""Sync of API athletes: the last year of runs into the activities store, their
best efforts into the best-efforts store, and per-athlete counts."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.constants import AS_OF
from stridelake.sources.activities import (ingest_best_efforts, is_recent_run, latest_per_key,
                                           map_activity_records, raw_fields, rejection_reason)


@dataclass
class SyncResult:
    counts: DataFrame
    activities: DataFrame
    best_efforts: DataFrame
    quarantine: DataFrame
    athletes: DataFrame


def sync_recent_runs(records: DataFrame, details: DataFrame, as_of: _dt.datetime = AS_OF,
                     columns: list[str] | None = None) -> SyncResult:
    """Recent runs per API athlete: store rows, efforts of saved runs and counts.

    A saved run is the latest accepted recent-run record of its key; counts are
    distinct activity ids fetched, found as recent runs and saved, and distinct
    effort keys stored for saved runs. ``columns`` limits the stored columns.
    """
    flagged = records.withColumn("_recent", is_recent_run(as_of)) \
        .withColumn("_reason", rejection_reason(records))
    saved_records = flagged.filter(F.col("_recent") & F.col("_reason").isNull())
    if columns is not None:
        saved_records = saved_records.select(*raw_fields(list(columns) + ["athlete_id", "activity_id"]), "fetched_at")
    else:
        saved_records = saved_records.drop("_recent", "_reason")
    latest = latest_per_key(saved_records, ["athlete_id", "id"], ["fetched_at"])
    activities = map_activity_records(latest, columns).drop("fetched_at")
    saved_keys = activities.select("athlete_id", "activity_id")
    efforts = ingest_best_efforts(details).join(saved_keys, ["athlete_id", "activity_id"], "left_semi")
    quarantine = flagged.filter(F.col("_recent") & F.col("_reason").isNotNull()).select(
        F.lit("api_activities").alias("table"), "athlete_id", F.col("id").alias("record_id"),
        "fetched_at", F.col("_reason").alias("reason"))
    per_record = flagged.groupBy("athlete_id").agg(
        F.count_distinct("id").alias("activities_fetched"),
        F.count_distinct(F.when(F.col("_recent"), F.col("id"))).alias("runs_found"),
        F.count_distinct(F.when(F.col("_recent") & F.col("_reason").isNull(), F.col("id"))).alias("runs_saved"))
    per_effort = efforts.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("efforts_saved"))
    counts = per_record.join(per_effort, "athlete_id", "left").select(
        "athlete_id", "activities_fetched", "runs_found", "runs_saved",
        F.coalesce("efforts_saved", F.lit(0)).cast("bigint").alias("efforts_saved"))
    athletes = counts.filter(F.col("runs_saved") > 0).select("athlete_id")
    return SyncResult(counts, activities, efforts, quarantine, athletes)
