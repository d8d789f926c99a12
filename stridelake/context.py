"""Lazily built stores of one data folder, shared by the jobs of a run.

Each property builds its frame on first use. Activities and the processed history, which
feed most reports, are kept in stores that last between runs. They are read from
there as long as the landed files they were made from are the same, and made anew otherwise.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.constants import AS_OF
from stridelake.operators.athletes import athlete_names, merge_athlete_settings
from stridelake.operators.features import recency_weights, run_metrics
from stridelake.operators.progression import record_progression
from stridelake.operators.records import canonical_efforts, label_of, runs_in_band, stored_efforts
from stridelake.operators.leaderboard import union_efforts
from stridelake.plans.predictions import PredictionRun
from stridelake.plans.process import ProcessResult, band_best_efforts, process_activities
from stridelake.plans.sync import SyncResult, sync_recent_runs
from stridelake.session import lasting_root, materialize
from stridelake.sources.athlete_store import AthleteStore, files_digest
from stridelake.sources.csv_uploads import ingest_activities_csv
from stridelake.sources.tables import Landed, table_path


#: Raise this when ingest or processing gives other rows for the same landed files.
STORE_VERSION = 1


class RunContext:
    """Stores derived from the landed tables of ``data_dir`` at ``as_of``."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF,
                 checkpoint: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self.checkpoint = checkpoint
        self.landed = Landed(spark, data_dir)

    def use(self, name: str, df: DataFrame) -> DataFrame:
        """Serve ``name`` from ``df`` (for example a store already written) from now on."""
        self.__dict__[name] = df
        return df

    def store_path(self, name: str) -> str:
        """The one place of a store of this data folder."""
        return f"{lasting_root(self.spark)}/{hashlib.sha256(self.data_dir.rstrip('/').encode()).hexdigest()[:16]}/{name}"

    def store(self, name: str) -> AthleteStore:
        return AthleteStore(self.spark, self.store_path(name))

    @cached_property
    def inputs(self) -> str:
        """Names the landed files that activities and processed runs are made from."""
        tables = ("api_activities", "activity_details", "csv_uploads", "athlete_settings")
        return files_digest(self.spark, [table_path(self.data_dir, t) for t in tables], self.as_of, STORE_VERSION)

    def _stored(self, name: str, build) -> DataFrame:
        """The rows of a store, which is filled by ``build`` if it was made from other files."""
        if not self.checkpoint:
            return build()
        store = self.store(name)
        if store.made_from() != self.inputs:
            return store.replace(build(), inputs=self.inputs)
        return store.read()

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.checkpoint else df

    @cached_property
    def sync(self) -> SyncResult:
        return sync_recent_runs(self.landed.api_activities, self.landed.activity_details, self.as_of)

    @cached_property
    def csv(self) -> tuple[DataFrame, DataFrame]:
        return ingest_activities_csv(self.landed.csv_uploads)

    @cached_property
    def activities(self) -> DataFrame:
        """Saved API runs and CSV athletes' rows, before duplicates are removed."""
        return self._stored("ingested", lambda: self.sync.activities.unionByName(self.csv[0]))

    @cached_property
    def settings(self) -> DataFrame:
        return merge_athlete_settings(self.landed.athlete_settings)

    @cached_property
    def process(self) -> ProcessResult:
        return process_activities(self.activities, self.settings, self.as_of)

    @cached_property
    def processed(self) -> DataFrame:
        return self._stored("processed", lambda: self.process.processed)

    def reprocess(self) -> DataFrame:
        """Processes every history again, whatever the store holds, and puts the rows in the place of the earlier ones."""
        return self.use("processed", self.store("processed").replace(self.process.processed, inputs=self.inputs))

    @cached_property
    def max_hr(self) -> DataFrame:
        return self.process.max_hr

    @cached_property
    def best_efforts(self) -> DataFrame:
        """Recorded efforts of saved runs."""
        return self.sync.best_efforts

    @cached_property
    def band_efforts(self) -> DataFrame:
        """Best efforts of CSV athletes."""
        return band_best_efforts(self.processed_csv)

    @property
    def csv_athletes(self) -> DataFrame:
        return self.activities.filter(F.col("athlete_id").startswith("csv_")).select("athlete_id").distinct()

    @cached_property
    def processed_csv(self) -> DataFrame:
        """A processed store that holds all CSV athletes. Only their histories are processed, unless all are already."""
        if "processed" in self.__dict__ or self.checkpoint and self.store("processed").made_from() == self.inputs:
            return self.processed
        own = self.activities.filter(F.col("athlete_id").startswith("csv_"))
        return self._keep(process_activities(own, self.settings, self.as_of).processed)

    @cached_property
    def progression(self) -> DataFrame:
        """Records as they were broken: recorded efforts of API athletes, whole runs of CSV athletes."""
        columns = ["athlete_id", "label", "activity_id", "start_date_local", "elapsed_time"]
        recorded = self.best_efforts.withColumn("label", label_of(F.col("effort_name"))).filter("label is not null")
        return record_progression(recorded.select(*columns).unionByName(runs_in_band(self.processed_csv).select(*columns)))

    @cached_property
    def metrics(self) -> DataFrame:
        """Activities with run metrics and recency, as the per-run operators read them."""
        return recency_weights(run_metrics(self.activities), self.as_of)

    @cached_property
    def canonical(self) -> DataFrame:
        return canonical_efforts(stored_efforts(self.best_efforts, self.band_efforts))

    @cached_property
    def names(self) -> DataFrame:
        return athlete_names(self.activities, self.landed.name_overrides)

    @cached_property
    def efforts(self) -> DataFrame:
        return union_efforts(self.canonical, self.names)

    @cached_property
    def prediction(self) -> PredictionRun:
        """Every prediction request answered against the processed store."""
        return PredictionRun(self.landed.predict_requests, self.processed)
