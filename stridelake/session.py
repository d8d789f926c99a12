"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: wall-time arithmetic in UTC, adaptive execution
# for skewed athletes, and Arrow for the pandas-backed operators.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str = "local[8]", app: str = "stridelake",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings above; ``checkpoint_dir`` is applied only when given."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(SESSION_SETTINGS)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    if checkpoint_dir:
        settings["spark.checkpoint.dir"] = checkpoint_dir
    settings.update(extra or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Set the SQL settings the operators rely on for this session."""
    for k, v in SESSION_SETTINGS.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When a local session names none, a fresh private folder is created and
    registered; a cluster session without one is an error, since a folder on
    one machine is not visible to the others.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="stridelake-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def lasting_root(spark: SparkSession) -> str:
    """A folder that stays the same from session to session: ``stores`` in ``spark.checkpoint.dir``.

    In a local session that names none, stores last as long as the session's private folder.
    """
    return f"{(spark.conf.get('spark.checkpoint.dir', None) or checkpoint_root(spark)).rstrip('/')}/stores"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut the lineage of a long plan: write it once as Parquet in the shared
    checkpoint folder and read it back, so later readers and retried tasks
    start from the written table instead of recomputing the plan."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
