"""Report jobs over the processed store: statistics, trends, training plan,
dashboard and CSV onboarding, for every athlete at once."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.constants import AS_OF
from stridelake.operators.records import (best_efforts_projected, best_recorded_efforts,
                                          canonical_efforts, personal_records, stored_efforts)
from stridelake.operators.reports import athlete_stats, stats_report
from stridelake.operators.training import (load_context, plan_sessions, recent_weeks,
                                           run_day_pattern, training_plan, weekly_load,
                                           weekly_target)
from stridelake.operators.trends import (forecast_series, interpolate_series, trend_report,
                                         weekly_trends)
from stridelake.plans.process import band_best_efforts, process_activities
from stridelake.session import materialize
from stridelake.sources.csv_uploads import ingest_activities_csv


def records_of(processed: DataFrame, canonical: DataFrame) -> DataFrame:
    """Six personal records per athlete with processed rows."""
    return personal_records(processed, best_recorded_efforts(canonical),
                            best_efforts_projected(processed))


def statistics_report(processed: DataFrame, canonical: DataFrame) -> DataFrame:
    """Totals of each athlete's processed history with its six personal records."""
    return stats_report(athlete_stats(processed), records_of(processed, canonical))


def training_trend_report(processed: DataFrame, as_of: _dt.datetime = AS_OF,
                          metrics=None) -> DataFrame:
    """Twelve weeks of interpolated trend values and four forecast weeks per metric."""
    weekly = weekly_trends(processed, as_of)
    kwargs = {"metrics": metrics} if metrics else {}
    interp = interpolate_series(weekly, **kwargs)
    return trend_report(interp, forecast_series(interp))


def next_week_plan(processed: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Next week's plan per athlete with weeks."""
    load = weekly_load(processed)
    context = load_context(load)
    target = weekly_target(context)
    pattern = run_day_pattern(context)
    sessions = plan_sessions(target, pattern, as_of)
    return training_plan(context, target, pattern, sessions, recent_weeks(load), as_of)


def csv_onboarding(uploads: DataFrame, current_settings: DataFrame, as_of: _dt.datetime = AS_OF,
                   checkpoint: bool = True) -> dict[str, DataFrame]:
    """Uploaded files to processed histories, band best efforts and statistics of CSV athletes."""
    activities, quarantine = ingest_activities_csv(uploads)
    if checkpoint:
        activities = materialize(activities)
    result = process_activities(activities, current_settings, as_of)
    processed = materialize(result.processed) if checkpoint else result.processed
    bands = band_best_efforts(processed)
    empty_api = processed.sparkSession.createDataFrame(
        [], "athlete_id string, effort_key string, effort_name string, distance double, "
            "elapsed_time bigint, activity_id bigint, start_date timestamp_ntz, "
            "start_date_local timestamp_ntz, source string")
    canonical = canonical_efforts(stored_efforts(empty_api, bands))
    stats = statistics_report(processed, canonical)
    return {"stats": stats, "activities": result.activities, "processed": processed,
            "best_efforts": bands, "quarantine": quarantine}
