"""The cross-athlete leaderboard of standard-distance efforts.

Ranking is ``row_number`` per label with ``rank <= 5``; Spark plans it as a
partial group limit in every map task followed by a final limit, so only five
rows per label and task cross the shuffle however many efforts exist, and all
six labels are ranked in one pass over the stored efforts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.constants import LEADERBOARD_SIZE
from stridelake.functions import pace_text_truncated, round_even

LEADERBOARD_COLUMNS = ["label", "athlete_id", "athlete_name", "source", "effort_key",
                       "time_seconds", "pace_min_per_km", "start_date_local"]


def _source_order():
    return F.when(F.col("source") == "oauth", 0).otherwise(1)


def union_efforts(canonical: DataFrame, names: DataFrame) -> DataFrame:
    """Canonical efforts with non-zero time and distance, tagged by source and display name."""
    rows = canonical.filter(F.col("elapsed_time").isNotNull() & (F.col("elapsed_time") != 0)
                            & F.col("distance").isNotNull() & (F.col("distance") != 0))
    # One row per athlete, so this join is co-partitioned on athlete_id.
    joined = rows.join(names, "athlete_id", "left")
    return joined.select(
        "label", "athlete_id",
        F.coalesce("athlete_name", F.regexp_replace("athlete_id", "^csv_", "")).alias("athlete_name"),
        "source", "effort_key", F.col("elapsed_time").cast("double").alias("time_seconds"),
        round_even((F.col("elapsed_time") / 60.0) / (F.col("distance") / 1000.0), 2).alias("pace_min_per_km"),
        "start_date_local")


def leaderboard(efforts: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """The ``size`` fastest efforts per label; ties by source (API first), athlete, effort key."""
    w = Window.partitionBy("label").orderBy("time_seconds", _source_order(), "athlete_id", "effort_key")
    ranked = efforts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= size)
    return ranked.select(*LEADERBOARD_COLUMNS, "rank")


def leaderboard_distinct_athletes(efforts: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """The ``size`` fastest athletes per label, each with its first effort in leaderboard order."""
    payload = [c for c in LEADERBOARD_COLUMNS if c not in ("label", "athlete_id")]
    best = efforts.groupBy("label", "athlete_id").agg(F.min_by(
        F.struct(*payload),
        F.struct("time_seconds", _source_order(), "effort_key")).alias("b"))
    best = best.select("label", "athlete_id", *[F.col(f"b.{c}").alias(c) for c in payload])
    return leaderboard(best, size)


def leaderboard_report(board: DataFrame) -> DataFrame:
    """Leaderboard rows with formatted time, pace and date."""
    secs = F.floor("time_seconds").cast("bigint")
    short = F.col("label").isin("400m", "1K")
    time_txt = F.when(short, F.format_string("%d:%02d", F.floor(secs / 60), F.pmod(secs, F.lit(60)))) \
        .otherwise(F.format_string("%d:%02d:%02d", F.floor(secs / 3600),
                                   F.floor(F.pmod(secs, F.lit(3600)) / 60), F.pmod(secs, F.lit(60))))
    return board.select(
        "label", "rank", "athlete_id", "athlete_name", "source", "time_seconds",
        time_txt.alias("time_formatted"), "pace_min_per_km",
        pace_text_truncated(F.col("pace_min_per_km")).alias("pace_formatted"),
        F.coalesce(F.date_format("start_date_local", "yyyy-MM-dd'T'HH:mm:ss"), F.lit("Unknown")).alias("date"))
