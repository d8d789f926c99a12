"""When athletes broke their own records at the standard distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _faster_than_before(efforts: DataFrame, *keys: str) -> DataFrame:
    """Efforts with a lower time than every earlier one of the same ``keys``."""
    order = Window.partitionBy(*keys).orderBy("start_date_local", "elapsed_time", "activity_id")
    best = F.min("elapsed_time").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (efforts.withColumn("_best", best).filter(F.col("_best").isNull() | (F.col("elapsed_time") < F.col("_best")))
            .drop("_best"))


def record_progression(efforts: DataFrame) -> DataFrame:
    """One row per record: an effort faster than all earlier ones of its athlete and label.

    ``efforts`` has athlete_id, label, activity_id, start_date_local and
    elapsed_time; efforts without a start or a positive time don't count. The first
    effort is record 1. A record of the whole history is one of its month too, so
    the ordered pass over an athlete's history only reads the few monthly records.
    """
    timed = (efforts.filter((F.col("elapsed_time") > 0) & F.col("start_date_local").isNotNull())
             .select("athlete_id", "label", "activity_id", "start_date_local", "elapsed_time",
                     F.trunc("start_date_local", "month").alias("_month")))
    monthly = _faster_than_before(timed, "athlete_id", "label", "_month").drop("_month")
    records = _faster_than_before(monthly, "athlete_id", "label")
    order = Window.partitionBy("athlete_id", "label").orderBy("start_date_local", "elapsed_time", "activity_id")
    since = F.col("start_date_local") - F.lag("start_date_local").over(order)
    return records.select(
        "athlete_id", "label", F.row_number().over(order).alias("record_no"), "activity_id", "start_date_local",
        F.col("elapsed_time").cast("bigint").alias("time_seconds"),
        (F.lag("elapsed_time").over(order) - F.col("elapsed_time")).cast("bigint").alias("improvement_seconds"),
        F.extract(F.lit("DAY"), since).cast("bigint").alias("days_since_previous"))
