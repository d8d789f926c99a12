"""Keyed stores: replayed batches change nothing and the fold equals the batch ingest."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import _norm
from stridelake import queries as Q
from stridelake.sources.activities import map_activity_records, split_rejected
from stridelake.sources.stores import KeyedStore


def _rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def test_daily_fold_equals_ingest_and_replays_are_no_ops(spark, small, tmp_path):
    accepted, _ = split_rejected(spark.read.parquet(f"{small}/api_activities.parquet"))
    rows = map_activity_records(accepted).withColumn("landing_day", F.to_date("fetched_at"))
    store = KeyedStore(spark, str(tmp_path / "store"), ["athlete_id", "activity_id"], ["fetched_at"])
    store.upsert_partitioned(rows, "landing_day")
    cols = ["athlete_id", "activity_id", "activity_name", "kudos_count"]
    folded = _rows(store.current().select(*cols))
    assert folded == _rows(Q.ingest_activities(spark, small).select(*cols))
    n_batches = len(store.batches())
    store.upsert_partitioned(rows, "landing_day")
    day = rows.select(F.min("landing_day")).first()[0]
    assert store.log().count() == rows.count()
    late = rows.filter(F.col("landing_day") == day).limit(1).withColumn("activity_id", F.lit(-1).cast("bigint"))
    store.upsert_partitioned(late, "landing_day")
    assert store.current().filter("activity_id = -1").count() == 1
    assert len(store.batches()) == n_batches
    assert _rows(store.current().filter("activity_id <> -1").select(*cols)) == folded


def test_out_of_order_batches_keep_the_latest_version(spark, tmp_path):
    schema = "athlete_id string, activity_id long, name string, fetched_at timestamp_ntz"
    new = spark.createDataFrame([("a", 1, "new", "2024-02-01 00:00:00")], schema.replace("timestamp_ntz", "string")) \
        .withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    old = spark.createDataFrame([("a", 1, "old", "2024-01-01 00:00:00"), ("a", 2, "only", "2024-01-01 00:00:00")],
                                schema.replace("timestamp_ntz", "string")) \
        .withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    store = KeyedStore(spark, str(tmp_path / "s"), ["athlete_id", "activity_id"], ["fetched_at"])
    store.upsert(new, 2)
    store.upsert(old, 1)
    got = {r.activity_id: r.name for r in store.current().collect()}
    assert got == {1: "new", 2: "only"}
