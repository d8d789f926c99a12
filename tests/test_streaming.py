"""Incremental jobs equal their batch counterparts however the input is batched or restarted."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from compare import _norm
from landing import split_by_month
from stridelake import queries as Q
from stridelake.operators.athletes import merge_athlete_settings
from stridelake.plans.process import band_best_efforts
from stridelake.context import RunContext
from stridelake.sources.csv_uploads import ingest_activities_csv
from stridelake.streaming import jobs


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def test_stream_ingest_equals_batch_and_survives_restart(spark, small, tmp_path):
    landing = str(tmp_path / "landing")
    parts = split_by_month(f"{small}/api_activities.parquet", str(tmp_path / "all"), "fetched_at")
    os.makedirs(landing)
    half = len(parts) // 2
    for p in parts[:half]:
        shutil.copy2(p, landing)
    root = str(tmp_path / "store")
    first = jobs.stream_ingest_activities(spark, landing, root, max_files_per_trigger=1)
    assert first.count() > 0
    for p in parts[half:]:
        shutil.copy2(p, landing)
    final = jobs.stream_ingest_activities(spark, landing, root, max_files_per_trigger=1)
    batch = Q.ingest_activities(spark, small)
    assert _rows(final) == _rows(batch.select(*final.columns))
    again = jobs.stream_ingest_activities(spark, landing, root, max_files_per_trigger=1)
    assert _rows(again) == _rows(final)


def test_stream_leaderboard_equals_batch(spark, small, tmp_path):
    landing = str(tmp_path / "landing")
    split_by_month(f"{small}/activity_details.parquet", landing, "fetched_at")
    ctx = RunContext(spark, small, checkpoint=False)
    bands = band_best_efforts(ctx.processed)
    overrides = ctx.landed.name_overrides
    got = jobs.stream_leaderboard(spark, landing, ctx.sync.activities, bands, overrides, str(tmp_path / "board"), max_files_per_trigger=3)
    want = Q.leaderboard(spark, small)
    assert _rows(got, want.columns) == _rows(want)


def test_refresh_changed_athletes_equals_full_processing(spark, small, tmp_path):
    landing = str(tmp_path / "landing")
    parts = split_by_month(f"{small}/api_activities.parquet", str(tmp_path / "all"), "fetched_at")
    os.makedirs(landing)
    for p in parts:
        shutil.copy2(p, landing)
    ctx = RunContext(spark, small, checkpoint=False)
    settings = merge_athlete_settings(ctx.landed.athlete_settings)
    csv_rows = ingest_activities_csv(ctx.landed.csv_uploads)[0]
    got = jobs.refresh_changed_athletes(spark, landing, csv_rows, settings, str(tmp_path / "refresh"),
                                        max_files_per_trigger=max(1, len(parts) // 3))
    want = ctx.processed
    assert _rows(got, want.columns) == _rows(want)


def test_stream_predictions_log_each_answer_once(spark, small, tmp_path):
    landing = str(tmp_path / "landing")
    split_by_month(f"{small}/predict_requests.parquet", landing, "requested_at")
    ctx = RunContext(spark, small, checkpoint=False)
    processed = ctx.processed
    root = str(tmp_path / "predict")
    got = jobs.stream_prediction_requests(spark, landing, processed, root, max_files_per_trigger=4)
    want = Q.pace_predictions(spark, small)
    assert _rows(got, want.columns) == _rows(want)
    jobs.stream_prediction_requests(spark, landing, processed, root, max_files_per_trigger=4)
    log = spark.read.parquet(f"{root}/prediction_log")
    answered = want.filter(F.col("error").isNull()).count()
    assert log.count() == answered
    assert log.select("request_id").distinct().count() == answered


@pytest.mark.parametrize("name", ["weeks", "processed"])
def test_a_run_stopped_between_its_writes_loses_nothing(spark, small, tmp_path, monkeypatch, name):
    """The first run dies after it has stored the batch's runs, before it writes what follows from them."""
    ctx, root, source = RunContext(spark, small), str(tmp_path / name), f"{small}/api_activities.parquet"
    none = ctx.csv[0].limit(0)

    def run():
        if name == "weeks":
            return jobs.stream_weekly_trends(spark, source, root)
        return jobs.refresh_changed_athletes(spark, source, none, ctx.settings, root)

    replace = jobs.AthleteStore.replace

    def stopped(self, rows, athletes=None, inputs=None, tag=None):
        if self.root.endswith(f"/{name}") and tag != "-1":
            raise RuntimeError("stopped")
        return replace(self, rows, athletes, inputs, tag)

    monkeypatch.setattr(jobs.AthleteStore, "replace", stopped)
    with pytest.raises(Exception, match="stopped"):
        run()
    monkeypatch.undo()
    again, root = run(), f"{root}-whole"
    assert again.count() > 0 and _rows(again, sorted(again.columns)) == _rows(run(), sorted(again.columns))
