"""Readers for the landed tables: one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = ["api_activities", "activity_details", "csv_uploads", "predict_requests",
                 "prediction_log", "athlete_settings", "name_overrides"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table; Parquet column pruning and filter pushdown apply downstream."""
    return spark.read.parquet(table_path(data_dir, name))


class Landed:
    """Lazy access to every landed table of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED_TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
