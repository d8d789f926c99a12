"""Named queries over one data folder: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the landed tables as Parquet. Jobs that write stores write
them under the session's shared checkpoint folder; the returned frame is the
job's result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.context import RunContext
from stridelake.operators import accuracy as acc
from stridelake.operators import athletes as ath
from stridelake.operators import features as feat
from stridelake.operators import leaderboard as lb
from stridelake.operators import quality as qual
from stridelake.operators import records as rec
from stridelake.operators import reports as rep
from stridelake.operators import training as tr
from stridelake.operators import prediction as pred
from stridelake.operators import zones
from stridelake.operators.impute import IMPUTE_COLUMNS, knn_impute as _knn
from stridelake.plans import reports as plan_reports
from stridelake.plans.predictions import ANSWER_COLUMNS, prediction_log_rows
from stridelake.plans.process import process_summary as _summary, purge_stores
from stridelake.plans.sync import sync_recent_runs as sync_runs
from stridelake.sources import activities as src
from stridelake.sources.csv_uploads import ingest_activities_csv as _csv
from stridelake.plans.quality_report import quarantine_report as _quarantine_report
from stridelake.session import scratch_path
from stridelake.sources.stores import KeyedStore
from stridelake.sources.tables import Landed, table_path
from stridelake.streaming import jobs as streams


_SHARED: dict | None = None


def share_stores(enabled: bool = True) -> None:
    """Let queries on the same session and folder reuse one set of built stores.

    Off by default, so every query computes from the landed tables alone.
    """
    global _SHARED
    _SHARED = {} if enabled else None


def _ctx(spark: SparkSession, data_dir: str) -> RunContext:
    if _SHARED is None:
        return RunContext(spark, data_dir)
    key = (id(spark), data_dir)
    if key not in _SHARED:
        _SHARED[key] = RunContext(spark, data_dir)
    return _SHARED[key]


def _stored(spark: SparkSession, job: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Writes the tables of a job to a new folder under the shared one and reads them back."""
    root = scratch_path(spark, job)
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}")
    return {name: spark.read.parquet(f"{root}/{name}") for name in tables}


# Ingest and quality -------------------------------------------------------

def ingest_activities(spark, data_dir) -> DataFrame:
    rows, rejected = src.ingest_activities(Landed(spark, data_dir).api_activities)
    return _stored(spark, "ingest", activities=rows, quarantine=rejected)["activities"]


def ingest_best_efforts(spark, data_dir) -> DataFrame:
    return _stored(spark, "ingest", best_efforts=src.ingest_best_efforts(Landed(spark, data_dir).activity_details))["best_efforts"]


def ingest_activities_csv(spark, data_dir) -> DataFrame:
    rows, rejected = _csv(Landed(spark, data_dir).csv_uploads)
    return _stored(spark, "ingest-csv", activities=rows, quarantine=rejected)["activities"]


def recent_runs(spark, data_dir) -> DataFrame:
    return src.recent_runs(Landed(spark, data_dir).api_activities)


def normalize_activities(spark, data_dir) -> DataFrame:
    return qual.normalize_activities(Landed(spark, data_dir).api_activities)


def dedup_by_id(spark, data_dir) -> DataFrame:
    return qual.dedup_by_id(Landed(spark, data_dir).api_activities)


def dedup_by_content(spark, data_dir) -> DataFrame:
    rows = _csv(Landed(spark, data_dir).csv_uploads)[0]
    return qual.dedup_by_content(rows).select("athlete_id", "activity_id", "start_date_local", "distance")


def sync_recent_runs(spark, data_dir) -> DataFrame:
    s = _ctx(spark, data_dir).sync
    return _stored(spark, "sync", activities=s.activities, best_efforts=s.best_efforts, quarantine=s.quarantine,
                   changed_athletes=s.athletes, counts=s.counts)["counts"]


def merge_athlete_settings(spark, data_dir) -> DataFrame:
    return ath.merge_athlete_settings(Landed(spark, data_dir).athlete_settings)


def scan_athletes(spark, data_dir) -> DataFrame:
    c = _ctx(spark, data_dir)
    return ath.scan_athletes(c.activities, c.landed.athlete_settings)


def purge_duplicates(spark, data_dir) -> DataFrame:
    c = _ctx(spark, data_dir)
    return purge_stores(c.activities, c.store("activities"), c.store("processed"))


def clean_activities(spark, data_dir) -> DataFrame:
    c = _ctx(spark, data_dir)
    return qual.clean_activities(feat.run_metrics(c.activities)).select(
        "athlete_id", "activity_id", "distance", "moving_time", "pace_min_per_km", "average_heartrate")


# Per-run features ----------------------------------------------------------

def run_metrics(spark, data_dir) -> DataFrame:
    return feat.run_metrics(_ctx(spark, data_dir).activities).select(
        "athlete_id", "activity_id", "pace_min_per_km", "elevation_per_km", "moving_efficiency",
        "rest_ratio")


def calendar_features(spark, data_dir) -> DataFrame:
    return feat.calendar_features(_ctx(spark, data_dir).activities).select(
        "athlete_id", "activity_id", "day_of_week", "hour_of_day", "is_weekend", "month", "week_of_year")


def recency_weights(spark, data_dir) -> DataFrame:
    return feat.recency_weights(_ctx(spark, data_dir).activities).select(
        "athlete_id", "activity_id", "activity_date", "days_ago", "recency_weight")


def resolve_max_hr(spark, data_dir) -> DataFrame:
    c = _ctx(spark, data_dir)
    return ath.resolve_max_hr(c.activities, c.settings)


def threshold_pace(spark, data_dir) -> DataFrame:
    c = _ctx(spark, data_dir)
    return ath.threshold_pace(c.metrics, ath.resolve_max_hr(c.activities, c.settings))


def approx_threshold_pace(spark, data_dir) -> DataFrame:
    c = _ctx(spark, data_dir)
    return ath.approx_threshold_pace(c.metrics, ath.resolve_max_hr(c.activities, c.settings))


def effort_scores(spark, data_dir) -> DataFrame:
    c = _ctx(spark, data_dir)
    max_hr = ath.resolve_max_hr(c.activities, c.settings)
    scored = feat.effort_scores(c.metrics, max_hr, ath.threshold_pace(c.metrics, max_hr))
    return scored.select("athlete_id", "activity_id", "hr_effort", "pace_effort", "effort_score")


def rolling_features(spark, data_dir) -> DataFrame:
    rolled = feat.rolling_features(feat.run_metrics(_ctx(spark, data_dir).activities))
    return rolled.select("athlete_id", "activity_id",
                         *[f"{c}_rolling_avg_{n}" for c in feat.ROLLING_COLUMNS for n in (5, 10)])


def pace_improvement(spark, data_dir) -> DataFrame:
    rolled = feat.rolling_features(feat.run_metrics(_ctx(spark, data_dir).activities))
    return feat.pace_improvement(rolled).select("athlete_id", "activity_id", "pace_improvement")


def knn_impute(spark, data_dir) -> DataFrame:
    filled = _knn(feat.run_metrics(_ctx(spark, data_dir).activities))
    return filled.select("athlete_id", "activity_id", *IMPUTE_COLUMNS)


# Processing ----------------------------------------------------------------

def process_activities(spark, data_dir) -> DataFrame:
    c = _ctx(spark, data_dir)
    processed = c.reprocess()
    c.store("activities").replace(c.process.activities, c.activities)
    bands = c.use("band_efforts", c.store("best_efforts_csv").replace(c.band_efforts, c.csv_athletes))
    c.store("process_summary").replace(_summary(c.activities, c.process.duplicate_counts, processed, bands))
    return processed


def process_summary(spark, data_dir) -> DataFrame:
    c = _ctx(spark, data_dir)
    return _summary(c.activities, c.process.duplicate_counts, c.processed, c.band_efforts)


def assign_hr_zones(spark, data_dir) -> DataFrame:
    c = _ctx(spark, data_dir)
    return zones.assign_hr_zones(c.processed, c.max_hr)


def hr_zone_bounds(spark, data_dir) -> DataFrame:
    c = _ctx(spark, data_dir)
    return zones.hr_zone_bounds(ath.resolve_max_hr(c.activities, c.settings))


# Records and leaderboard ---------------------------------------------------

def canonical_efforts(spark, data_dir) -> DataFrame:
    return _ctx(spark, data_dir).canonical


def best_recorded_efforts(spark, data_dir) -> DataFrame:
    return rec.best_recorded_efforts(_ctx(spark, data_dir).canonical)


def best_efforts_in_band(spark, data_dir) -> DataFrame:
    c = _ctx(spark, data_dir)
    return c.store("best_efforts_csv").replace(c.band_efforts, c.csv_athletes)


def best_efforts_projected(spark, data_dir) -> DataFrame:
    return rec.best_efforts_projected(_ctx(spark, data_dir).processed)


def personal_records(spark, data_dir) -> DataFrame:
    c = _ctx(spark, data_dir)
    return plan_reports.records_of(c.processed, c.canonical).drop("_order")


def record_progression(spark, data_dir) -> DataFrame:
    """When each athlete broke their own record at each standard distance, and by how much."""
    return _ctx(spark, data_dir).progression


def athlete_stats(spark, data_dir) -> DataFrame:
    return rep.athlete_stats(_ctx(spark, data_dir).processed)


def stats_report(spark, data_dir) -> DataFrame:
    c = _ctx(spark, data_dir)
    return plan_reports.statistics_report(c.processed, c.canonical)


def athlete_names(spark, data_dir) -> DataFrame:
    return _ctx(spark, data_dir).names


def union_efforts(spark, data_dir) -> DataFrame:
    return _ctx(spark, data_dir).efforts


def leaderboard(spark, data_dir) -> DataFrame:
    return lb.leaderboard(_ctx(spark, data_dir).efforts)


def leaderboard_distinct_athletes(spark, data_dir) -> DataFrame:
    return lb.leaderboard_distinct_athletes(_ctx(spark, data_dir).efforts)


# Dashboard -----------------------------------------------------------------

def format_reports(spark, data_dir) -> DataFrame:
    return rep.format_reports(_ctx(spark, data_dir).processed)


def dashboard_summary(spark, data_dir) -> DataFrame:
    return rep.dashboard_summary(_ctx(spark, data_dir).processed)


def activity_feed(spark, data_dir) -> DataFrame:
    return rep.activity_feed(_ctx(spark, data_dir).processed)


def prediction_history(spark, data_dir) -> DataFrame:
    return rep.prediction_history(Landed(spark, data_dir).prediction_log)


def dashboard_report(spark, data_dir) -> DataFrame:
    c = _ctx(spark, data_dir)
    return rep.dashboard_report(rep.activity_feed(c.processed), rep.dashboard_summary(c.processed),
                                rep.prediction_history(c.landed.prediction_log))


def csv_onboarding(spark, data_dir) -> DataFrame:
    landed = Landed(spark, data_dir)
    made = plan_reports.csv_onboarding(landed.csv_uploads, ath.merge_athlete_settings(landed.athlete_settings))
    return _stored(spark, "onboarding", **{k: made[k] for k in ("best_efforts", "quarantine", "stats")})["stats"]


# Trends and plans ----------------------------------------------------------


def trend_report(spark, data_dir) -> DataFrame:
    return plan_reports.training_trend_report(_ctx(spark, data_dir).processed)


VOLUME_COLUMNS = ["athlete_id", "activity_id", "start_date", "start_date_local", "distance", "moving_time", "elapsed_time",
                  "total_elevation_gain", "average_speed", "average_heartrate"]


def weekly_volume_forecast(spark, data_dir) -> DataFrame:
    landed = Landed(spark, data_dir)
    saved = sync_runs(landed.api_activities, landed.activity_details, columns=VOLUME_COLUMNS).activities
    runs = qual.clean_activities(feat.run_metrics(saved))
    return plan_reports.training_trend_report(runs, metrics=[("distance", "distance_km"),
                                                             ("pace", "pace_s_per_km")])


def weekly_load(spark, data_dir) -> DataFrame:
    return tr.weekly_load(_ctx(spark, data_dir).processed)


def load_context(spark, data_dir) -> DataFrame:
    return tr.load_context(tr.weekly_load(_ctx(spark, data_dir).processed))


def recent_weeks(spark, data_dir) -> DataFrame:
    return tr.recent_weeks(tr.weekly_load(_ctx(spark, data_dir).processed))


def weekly_target(spark, data_dir) -> DataFrame:
    return tr.weekly_target(tr.load_context(tr.weekly_load(_ctx(spark, data_dir).processed)))


def run_day_pattern(spark, data_dir) -> DataFrame:
    return tr.run_day_pattern(tr.load_context(tr.weekly_load(_ctx(spark, data_dir).processed)))


def plan_sessions(spark, data_dir) -> DataFrame:
    context = tr.load_context(tr.weekly_load(_ctx(spark, data_dir).processed))
    return tr.plan_sessions(tr.weekly_target(context), tr.run_day_pattern(context))


def training_plan(spark, data_dir) -> DataFrame:
    return plan_reports.next_week_plan(_ctx(spark, data_dir).processed)


# Pace prediction ---------------------------------------------------------------

def validate_requests(spark, data_dir) -> DataFrame:
    return _ctx(spark, data_dir).prediction.validated


def training_rows_by_zone(spark, data_dir) -> DataFrame:
    return _ctx(spark, data_dir).prediction.selected.select(*pred.KEY, "activity_id", "hr_zone", "tier")


def training_rows_by_pace(spark, data_dir) -> DataFrame:
    c = _ctx(spark, data_dir)
    keys = pred.model_keys(c.prediction.validated)
    return pred.training_rows_by_pace(keys, c.processed).select(*pred.KEY, "activity_id", "tier")


def training_matrix(spark, data_dir) -> DataFrame:
    return _ctx(spark, data_dir).prediction.matrix


def train_test_split(spark, data_dir) -> DataFrame:
    return _ctx(spark, data_dir).prediction.split.select(*pred.KEY, "activity_id", "split")


def fit_pace_forests(spark, data_dir) -> DataFrame:
    return _ctx(spark, data_dir).prediction.forests


def model_metrics(spark, data_dir) -> DataFrame:
    return _ctx(spark, data_dir).prediction.metrics


def top_features(spark, data_dir) -> DataFrame:
    return pred.top_features(_ctx(spark, data_dir).prediction.forests)


def scenario_features(spark, data_dir) -> DataFrame:
    return _ctx(spark, data_dir).prediction.scenarios.select(
        "request_id", "distance", "total_elevation_gain", "elevation_per_km", "day_of_week",
        "hour_of_day", "recency_weight", "effort_score")


def predict_pace(spark, data_dir) -> DataFrame:
    return _ctx(spark, data_dir).prediction.predictions.select(
        "request_id", "athlete_id", "recommended_pace", "recommended_pace_decimal",
        "estimated_time", "expected_avg_hr", "expected_max_hr")


def pace_predictions(spark, data_dir) -> DataFrame:
    """Answers every request and adds the answered ones to the lasting prediction log, each once."""
    c = _ctx(spark, data_dir)
    run = c.prediction
    run.answers = _stored(spark, "predictions", answers=run.answers)["answers"]
    answered = prediction_log_rows(run, run.requests).withColumn("day", F.to_date("prediction_timestamp"))
    KeyedStore(spark, c.store_path("prediction_log"), ["request_id"], ["prediction_timestamp"]).upsert_partitioned(answered, "day")
    return run.answers.select(*ANSWER_COLUMNS)


def prediction_accuracy(spark, data_dir) -> DataFrame:
    """Logged predictions against the athlete's later runs; writes the monthly error summary too."""
    c = _ctx(spark, data_dir)
    found = _stored(spark, "accuracy", predictions=acc.prediction_accuracy(c.landed.prediction_log, c.processed))["predictions"]
    _stored(spark, "accuracy", months=acc.monthly_errors(found))
    return found


# Stores, export and incremental jobs -------------------------------------------

def upsert_by_key(spark, data_dir) -> DataFrame:
    """Landed records folded into the keyed store one landing day per batch."""
    accepted, _ = src.split_rejected(Landed(spark, data_dir).api_activities)
    rows = src.map_activity_records(accepted).withColumn("landing_day", F.to_date("fetched_at"))
    store = KeyedStore(spark, scratch_path(spark, "activity-store"), ["athlete_id", "activity_id"],
                       ["fetched_at"])
    store.upsert_partitioned(rows, "landing_day")
    return store.current().select("athlete_id", "activity_id", "activity_name", "kudos_count", "fetched_at")


def stream_ingest_activities(spark, data_dir) -> DataFrame:
    return streams.stream_ingest_activities(spark, table_path(data_dir, "api_activities"),
                                            scratch_path(spark, "stream-ingest"))


def refresh_changed_athletes(spark, data_dir) -> DataFrame:
    landed = Landed(spark, data_dir)
    return streams.refresh_changed_athletes(
        spark, table_path(data_dir, "api_activities"), _csv(landed.csv_uploads)[0],
        ath.merge_athlete_settings(landed.athlete_settings), scratch_path(spark, "refresh"))


def stream_leaderboard(spark, data_dir) -> DataFrame:
    c = _ctx(spark, data_dir)
    return streams.stream_leaderboard(spark, table_path(data_dir, "activity_details"), c.sync.activities, c.band_efforts,
                                      c.landed.name_overrides, scratch_path(spark, "stream-board"))


def stream_weekly_trends(spark, data_dir) -> DataFrame:
    return streams.stream_weekly_trends(spark, table_path(data_dir, "api_activities"),
                                        scratch_path(spark, "stream-weeks"))


def stream_prediction_requests(spark, data_dir) -> DataFrame:
    c = _ctx(spark, data_dir)
    return streams.stream_prediction_requests(spark, table_path(data_dir, "predict_requests"),
                                              c.processed, scratch_path(spark, "stream-predict"))


def quarantine_report(spark, data_dir) -> DataFrame:
    """Rejected landed records, uploads and lines, counted per table and reason."""
    landed = Landed(spark, data_dir)
    return _quarantine_report(src.ingest_activities(landed.api_activities)[1], _csv(landed.csv_uploads)[1])
