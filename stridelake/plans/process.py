"""Processing of every athlete's history into the processed store.

Order of steps, per athlete: de-duplication, NaN to null, run metrics,
calendar features, k-NN imputation, rolling means, pace improvement, recency
weights, effort scores, and plausibility cleaning last, so outliers still feed
imputation, rolling means and thresholds. Floats are rounded half-even to six
places on output.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from stridelake.constants import ACTIVITY_COLUMNS, AS_OF
from stridelake.functions import round_even
from stridelake.operators.athletes import resolve_max_hr, threshold_pace
from stridelake.operators.features import (ROLLING_COLUMNS, calendar_features, effort_scores,
                                           pace_improvement, recency_weights, rolling_features,
                                           run_metrics)
from stridelake.operators.impute import knn_impute
from stridelake.operators.quality import clean_activities, nan_to_null, purge_duplicates
from stridelake.operators.records import best_efforts_in_band
from stridelake.sources.athlete_store import AthleteStore

DOUBLE_ACTIVITY_COLUMNS = ["distance", "total_elevation_gain", "average_speed", "max_speed",
                           "average_heartrate", "max_heartrate", "elev_high", "elev_low",
                           "suffer_score", "average_cadence", "average_watts",
                           "weighted_average_watts", "kilojoules", "max_watts", "age"]

PROCESSED_COLUMNS = (
    ACTIVITY_COLUMNS
    + ["pace_min_per_km", "elevation_per_km", "moving_efficiency", "rest_ratio",
       "day_of_week", "hour_of_day", "is_weekend", "month", "week_of_year"]
    + [f"{c}_rolling_avg_{n}" for c in ROLLING_COLUMNS for n in (5, 10)]
    + ["pace_improvement", "activity_date", "days_ago", "recency_weight",
       "hr_effort", "pace_effort", "effort_score"]
)


@dataclass
class ProcessResult:
    processed: DataFrame
    activities: DataFrame
    duplicate_counts: DataFrame
    max_hr: DataFrame


def featured_history(kept: DataFrame, max_hr: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Every step before cleaning, over de-duplicated activity rows."""
    x = nan_to_null(kept, DOUBLE_ACTIVITY_COLUMNS)
    x = calendar_features(run_metrics(x))
    x = knn_impute(x)
    x = pace_improvement(rolling_features(x))
    x = recency_weights(x, as_of)
    threshold = threshold_pace(x, max_hr, as_of)
    return effort_scores(x, max_hr, threshold)


def round_doubles(df: DataFrame, places: int = 6) -> DataFrame:
    """Round every double column half-even to ``places`` decimals."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)]
    return df.withColumns({c: round_even(c, places) for c in doubles})


def process_activities(activities: DataFrame, current_settings: DataFrame,
                       as_of: _dt.datetime = AS_OF) -> ProcessResult:
    """The processed history of every athlete in ``activities``.

    ``current_settings`` has one row per athlete with ``max_hr`` (see
    ``merge_athlete_settings``).
    """
    kept, dup_counts = purge_duplicates(activities)
    max_hr = resolve_max_hr(activities, current_settings)
    featured = featured_history(kept, max_hr, as_of)
    processed = round_doubles(clean_activities(featured).select(*PROCESSED_COLUMNS))
    return ProcessResult(processed, kept, dup_counts, max_hr)


def process_summary(activities: DataFrame, dup_counts: DataFrame,
                    processed: DataFrame, band_efforts: DataFrame) -> DataFrame:
    """Per athlete: rows loaded, duplicates and invalid rows removed, saved rows and their totals."""
    loaded = activities.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("rows_loaded"))
    saved = processed.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("saved"),
        F.min("start_date_local").alias("earliest_start"), F.max("start_date_local").alias("latest_start"),
        F.sum("distance").alias("_m"), F.sum("moving_time").alias("_s"),
        F.avg("pace_min_per_km").alias("avg_pace"), F.avg("average_heartrate").alias("_hr"))
    bands = band_efforts.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("_bands"))
    kept = dup_counts.select("athlete_id", "duplicates_removed", F.col("rows_after").alias("_kept"))
    j = (loaded.join(kept, "athlete_id", "left").join(saved, "athlete_id", "left")
         .join(bands, "athlete_id", "left"))
    saved_n = F.coalesce("saved", F.lit(0)).cast("bigint")
    return j.select(
        "athlete_id", "rows_loaded",
        F.coalesce("duplicates_removed", F.lit(0)).cast("bigint").alias("duplicates_removed"),
        (F.coalesce("_kept", F.lit(0)) - saved_n).cast("bigint").alias("invalid_removed"),
        saved_n.alias("saved"),
        F.coalesce("_bands", F.lit(0)).cast("bigint").alias("best_efforts"),
        "earliest_start", "latest_start",
        (F.coalesce("_m", F.lit(0.0)) / 1000.0).alias("total_km"),
        (F.coalesce("_s", F.lit(0.0)) / 3600.0).alias("total_hours"),
        "avg_pace", F.coalesce("_hr", F.lit(0.0)).alias("avg_heartrate"))


def band_best_efforts(processed: DataFrame) -> DataFrame:
    """The CSV best-efforts store rows derived from processed runs."""
    return best_efforts_in_band(processed)


def purge_stores(activities: DataFrame, stored: AthleteStore, processed: AthleteStore) -> DataFrame:
    """Puts ``activities`` without duplicates in ``stored``, deletes the duplicates from ``processed`` and counts them per athlete."""
    kept, counts = purge_duplicates(activities)
    kept = stored.replace(kept, activities)
    key = ["athlete_id", "activity_id"]
    gone = activities.select(*key).join(kept.select(*key), key, "left_anti")
    rows = processed.read(gone)
    if rows is not None:
        found = rows.join(gone, key, "left_semi").select("athlete_id").distinct()
        if not found.isEmpty():
            processed.replace(rows.join(found, "athlete_id", "left_semi").join(gone, key, "left_anti"), found)
    return counts
