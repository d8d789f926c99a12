"""Incremental jobs on Structured Streaming.

Landed tables are read as file streams and each micro-batch is folded into
stores by ``foreachBatch`` with the micro-batch id as the store batch,
so a batch replayed after a restart is a no-op and the query's checkpoint
makes progress exact across stops. What is kept per athlete lies in buckets of
athletes, and a batch reads and writes only the buckets of its athletes. No stateful operator is needed: a new
record can change an athlete's imputed values, rolling means and thresholds,
so changed athletes are recomputed from their stored history instead.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.constants import ACTIVITY_COLUMNS, AS_OF
from stridelake.operators import features as feat
from stridelake.operators import leaderboard as lb
from stridelake.operators import quality as qual
from stridelake.operators.athletes import athlete_names
from stridelake.operators.records import canonical_efforts, stored_efforts
from stridelake.operators.trends import weekly_totals
from stridelake.plans.predictions import ANSWER_COLUMNS, PredictionRun, prediction_log_rows
from stridelake.plans.process import process_activities
from stridelake.operators import prediction as P
from stridelake.sources.activities import (effort_rows, is_recent_run, latest_per_key,
                                           map_activity_records, split_rejected)
from stridelake.session import materialize
from stridelake.sources.athlete_store import AthleteStore
from stridelake.sources.stores import KeyedStore, path_exists

ACTIVITY_KEY = ["athlete_id", "activity_id"]


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a landed table: a folder of Parquet files, or one file.

    The file source needs a folder or a pattern, so a single file is read
    through a pattern matching only that file.
    """
    is_dir = path_exists(spark, path) and _is_dir(spark, path)
    pattern = path if is_dir else f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory())


def run_to_end(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    """Process everything available now through ``handler(batch_df, batch_id)``, then stop."""
    q = (stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _activity_versions(records: DataFrame, recent_only: bool, as_of: _dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(mapped rows with fetched_at, quarantine) of a batch of landed records."""
    if recent_only:
        records = records.filter(is_recent_run(as_of))
    accepted, quarantine = split_rejected(records)
    latest = latest_per_key(accepted, ["athlete_id", "id"], ["fetched_at"])
    return map_activity_records(latest), quarantine


def _written(store: AthleteStore, batch_id: int) -> bool:
    """Whether the store has this batch; batches come in order, and only the last one can come again."""
    tag = store.last_tag()
    return tag is not None and int(tag) >= batch_id


def _take_in(store: AthleteStore, batch: DataFrame, batch_id: int, as_of: _dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Adds a batch's recent runs to ``store``; returns the athletes that they change, with all their stored runs first.

    A run changes its athlete if it is new or newer than its stored version. If an earlier attempt stopped after
    writing the batch's runs, that can't be told any more, and all athletes of the batch count as changed.
    """
    rows = materialize(_activity_versions(batch, True, as_of)[0], "batch")
    athletes = rows.select("athlete_id").distinct()
    if _written(store, batch_id):
        return store.read(athletes), athletes
    old = store.read(athletes)
    if old is not None:
        known = old.select(*ACTIVITY_KEY, F.col("fetched_at").alias("_old"))
        athletes = materialize(rows.join(known, ACTIVITY_KEY, "left").filter(F.col("_old").isNull() | (F.col("fetched_at") > F.col("_old")))
                               .select("athlete_id").distinct(), "changed")
        rows = latest_per_key(old.unionByName(rows), ACTIVITY_KEY, ["fetched_at"]).join(athletes, "athlete_id", "left_semi")
    return store.replace(rows, athletes, tag=str(batch_id)), athletes


def stream_ingest_activities(spark: SparkSession, source: str, root: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed activity records, streamed into the keyed activities store and quarantine.

    Returns the store's current rows: the latest version of each activity.
    """
    schema = spark.read.parquet(source).schema
    store = KeyedStore(spark, f"{root}/activities", ACTIVITY_KEY, ["fetched_at"])
    quarantine = KeyedStore(spark, f"{root}/quarantine", ["athlete_id", "record_id", "fetched_at"], ["reason"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, bad = _activity_versions(batch, False, AS_OF)
        store.upsert(rows, batch_id)
        quarantine.upsert(bad, batch_id)

    run_to_end(stream_source(spark, source, schema, max_files_per_trigger), handle, f"{root}/_checkpoint")
    cur = store.current()
    return cur.select(*ACTIVITY_COLUMNS) if cur is not None else None


def refresh_changed_athletes(spark: SparkSession, source: str, csv_activities: DataFrame,
                             current_settings: DataFrame, root: str, as_of: _dt.datetime = AS_OF,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the processed store current as records stream in.

    Each batch upserts its recent runs as the sync does; every athlete with a
    new or newer row is reprocessed over its whole stored history. CSV
    athletes' stored rows are processed once when the store starts.
    """
    schema = spark.read.parquet(source).schema
    store, processed = AthleteStore(spark, f"{root}/activities"), AthleteStore(spark, f"{root}/processed")
    if processed.last_tag() is None:
        csv_rows = csv_activities.select(*ACTIVITY_COLUMNS)
        processed.replace(process_activities(csv_rows, current_settings, as_of).processed, csv_rows, tag="-1")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not _written(processed, batch_id):
            history, changed = _take_in(store, batch, batch_id, as_of)
            processed.replace(process_activities(history.select(*ACTIVITY_COLUMNS), current_settings, as_of).processed, changed, tag=str(batch_id))

    run_to_end(stream_source(spark, source, schema, max_files_per_trigger), handle, f"{root}/_checkpoint")
    return processed.read()


def stream_leaderboard(spark: SparkSession, source: str, saved_runs: DataFrame, band_efforts: DataFrame,
                       overrides: DataFrame, root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the top-five leaderboard current as detail responses stream in.

    Streamed efforts are upserted by (athlete, effort key); the later
    response, then the faster time, wins. The board is ranked over the efforts
    of ``saved_runs`` (``athlete_id``, ``activity_id``) in the whole store, with
    the CSV athletes' band efforts.
    """
    schema = spark.read.parquet(source).schema
    store = KeyedStore(spark, f"{root}/efforts", ["athlete_id", "effort_key"], ["fetched_at", "_neg_time"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.upsert(effort_rows(batch).withColumn("_neg_time", -F.col("elapsed_time")), batch_id)

    run_to_end(stream_source(spark, source, schema, max_files_per_trigger), handle, f"{root}/_checkpoint")
    cur = store.current()
    if cur is None:
        cur = effort_rows(spark.read.schema(schema).parquet(source)).limit(0).withColumn("_neg_time", -F.col("elapsed_time"))
    cur = cur.join(saved_runs.select(*ACTIVITY_KEY), ACTIVITY_KEY, "left_semi")
    api = cur.drop("_neg_time", "fetched_at").withColumn("source", F.lit("oauth"))
    canonical = canonical_efforts(stored_efforts(api, band_efforts))
    ids = canonical.select("athlete_id").distinct()
    return lb.leaderboard(lb.union_efforts(canonical, athlete_names(ids, overrides)))


def stream_weekly_trends(spark: SparkSession, source: str, root: str, as_of: _dt.datetime = AS_OF,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-athlete Monday-week run totals kept current as records stream in.

    The run set is the recent, accepted, latest version of each run that
    passes cleaning; the weeks of every changed athlete are recomputed from its
    stored runs, so a re-landed activity replaces its old contribution.
    """
    schema = spark.read.parquet(source).schema
    store, weeks = AthleteStore(spark, f"{root}/runs"), AthleteStore(spark, f"{root}/weeks")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not _written(weeks, batch_id):
            runs, changed = _take_in(store, batch, batch_id, as_of)
            weeks.replace(weekly_totals(qual.clean_activities(feat.run_metrics(runs))), changed, tag=str(batch_id))

    run_to_end(stream_source(spark, source, schema, max_files_per_trigger), handle, f"{root}/_checkpoint")
    return weeks.read()


def stream_prediction_requests(spark: SparkSession, source: str, processed: DataFrame, root: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer requests as they stream in; each answer is logged exactly once.

    Forests are kept in a model store keyed by model key and reused by later
    batches; a batch's answers and log rows are written under its batch id,
    so a replayed batch adds nothing.
    """
    schema = spark.read.parquet(source).schema
    # Every micro-batch reads the processed rows; a written copy keeps each batch's plan short.
    processed = materialize(processed, "processed-input")
    models = KeyedStore(spark, f"{root}/models", P.KEY, ["_batch"])
    answers = KeyedStore(spark, f"{root}/answers", ["request_id"], ["_batch"])
    log = KeyedStore(spark, f"{root}/prediction_log", ["request_id"], ["_batch"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        if answers.has_batch(batch_id):
            return
        known = models.current()
        keys = P.model_keys(P.validate_requests(batch, processed))
        missing = keys if known is None else keys.join(known.select(*P.KEY), P.KEY, "left_anti")
        fresh = PredictionRun(batch.join(missing, "athlete_id", "left_semi"), processed).forests
        models.upsert(fresh.withColumn("_batch", F.lit(batch_id)), batch_id)
        forests = models.current().join(keys, P.KEY, "left_semi").drop("_batch")
        result = PredictionRun(batch, processed, forests)
        log.upsert(prediction_log_rows(result, batch).withColumn("_batch", F.lit(batch_id)), batch_id)
        answers.upsert(result.answers.withColumn("_batch", F.lit(batch_id)), batch_id)

    run_to_end(stream_source(spark, source, schema, max_files_per_trigger), handle, f"{root}/_checkpoint")
    cur = answers.current()
    return cur.select(*ANSWER_COLUMNS) if cur is not None else None
