"""Stores that last between runs: replacement by athlete, reruns, and landed files that change."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from stridelake import queries as Q
from stridelake.context import RunContext
from stridelake.sources.athlete_store import AthleteStore
from stridelake.sources.stores import KeyedStore

SCHEMA = "athlete_id string, n int"


def _rows(df) -> list:
    return sorted(map(str, df.collect()))


@pytest.fixture()
def landed(small, tmp_path) -> str:
    """A folder of landed tables that a test may change."""
    folder = tmp_path / "landed"
    shutil.copytree(small, folder, ignore=lambda _, names: [n for n in names if n.split(".")[0] in ("documents", "pages", "lineitem", "orders", "events", "conversations")])
    folder.chmod(0o755)
    return str(folder)


def test_rows_are_replaced_athlete_by_athlete(spark, tmp_path):
    store = AthleteStore(spark, str(tmp_path / "s"), buckets=5)
    table = lambda *rows: spark.createDataFrame(list(rows), SCHEMA)
    assert store.read() is None
    store.replace(table(*[(f"a{k}", k) for k in range(20)], ("a3", 33)))
    store.replace(table(("a3", 1), ("new", 2)))
    store.replace(table(("a5", 55)), table(("a5", 0), ("a6", 0)))
    left = {(f"a{k}", k) for k in range(20) if k not in (3, 5, 6)} | {("a3", 1), ("new", 2), ("a5", 55)}
    assert {tuple(r) for r in store.read().select("athlete_id", "n").collect()} == left and store.read().count() == len(left)
    again = AthleteStore(spark, str(tmp_path / "s"))
    assert again.buckets == 5 and again.made_from() is None
    few = table(("a3", 0), ("nobody", 0))
    assert [r.n for r in again.read(few).collect()] == [1]
    files = again._read_buckets(again._touched(table(("a3", 0)))).inputFiles()
    assert files and len({f.split("bucket=")[1].split("/")[0] for f in files}) == 1
    assert again.replace(table(("only", 1)), inputs="x", tag="t").count() == 1
    assert again.read().count() == 1 and again.made_from() == "x" and again.has_tag("t") and not again.has_tag("u")


def test_each_job_run_twice_keeps_one_copy(spark, landed):
    ctx = RunContext(spark, landed)
    first = _rows(Q.process_activities(spark, landed))
    assert _rows(Q.process_activities(spark, landed)) == first == _rows(ctx.store("processed").read())
    bands = _rows(Q.best_efforts_in_band(spark, landed))
    assert _rows(Q.best_efforts_in_band(spark, landed)) == bands == _rows(ctx.store("best_efforts_csv").read())
    counts = Q.purge_duplicates(spark, landed)
    assert _rows(Q.purge_duplicates(spark, landed)) == _rows(counts)
    assert ctx.store("activities").read().count() == counts.agg(F.sum("rows_after")).first()[0]


def test_purge_deletes_duplicates_from_the_processed_store(spark, landed):
    ctx = RunContext(spark, landed)
    whole = ctx.processed
    kept = _rows(whole)
    key = ["athlete_id", "activity_id"]
    dropped = ctx.activities.join(ctx.process.activities, key, "left_anti").filter(F.col("athlete_id").startswith("csv_")).limit(1)
    one = dropped.select(*key).first()
    copy = whole.filter(F.col("athlete_id") == one.athlete_id).limit(1).withColumn("activity_id", F.lit(one.activity_id))
    athlete = whole.filter(F.col("athlete_id") == one.athlete_id)
    ctx.store("processed").replace(athlete.unionByName(copy))
    assert ctx.store("processed").read().count() == len(kept) + 1
    Q.purge_duplicates(spark, landed)
    assert _rows(ctx.store("processed").read()) == kept


def test_answers_join_the_log_once(spark, landed):
    answers = Q.pace_predictions(spark, landed)
    Q.pace_predictions(spark, landed)
    log = KeyedStore(spark, RunContext(spark, landed).store_path("prediction_log"), ["request_id"], ["prediction_timestamp"])
    answered = answers.filter("error is null").select("request_id").distinct().count()
    assert answered and log.log().select("request_id").distinct().count() == answered == log.current().count()


def test_reports_follow_the_landed_files(spark, landed):
    before = {r.athlete_id: r.total_runs for r in Q.athlete_stats(spark, landed).collect()}
    path = f"{landed}/api_activities.parquet"
    rows = spark.read.parquet(path)
    athlete = next(a for a in sorted(before) if not a.startswith("csv_"))
    left = rows.filter(F.col("athlete_id") != athlete)
    left.coalesce(1).write.parquet(f"{landed}/left")
    shutil.move(path, f"{landed}/old")
    shutil.move(f"{landed}/left", path)
    after = {r.athlete_id: r.total_runs for r in Q.athlete_stats(spark, landed).collect()}
    assert after == {a: n for a, n in before.items() if a != athlete}
