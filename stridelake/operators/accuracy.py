"""How far logged pace predictions were from what athletes then ran."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions import run_time

#: A run counts for a prediction if its distance is within this share of the predicted one.
TOLERANCE = 0.05


def _finite(c: Column) -> Column:
    """The number, or null for NaN and infinity."""
    return F.when(F.abs(c) < float("inf"), c)


def _later_runs(asked: DataFrame, runs: DataFrame) -> DataFrame:
    """For each question its runs and their mean pace: those after ``at``, with a distance from ``low`` to ``high``.

    Questions and runs are never paired. An athlete's runs are numbered by time. Those after number r fall into
    ranges of numbers whose lengths are powers of two: one for each binary digit 0 of r. Each run is filed under the
    ranges that such a question can ask for, and in a range sorted by distance, the difference of two running
    totals answers it. So the work grows little faster than runs and questions, however many an athlete has.
    """
    asks, number = F.col("high").isNotNull(), F.col("_number")
    known = runs.join(asked.select("athlete_id").distinct(), "athlete_id", "left_semi")
    rows = asked.withColumn("pace", F.lit(None).cast("double")).unionByName(
        known.select("athlete_id", "at", F.col("distance").alias("low"), F.lit(None).cast("double").alias("high"), "pace"))
    athlete = Window.partitionBy("athlete_id")
    up_to = athlete.orderBy("at", asks).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({"_number": F.count_if(~asks).over(up_to), "_runs": F.count_if(~asks).over(athlete)})
    shifted = lambda digit: F.call_function("shiftright", number, digit)
    digits = F.filter(F.sequence(F.lit(0), F.length(F.bin("_runs")) - 1), lambda d: shifted(d).bitwiseAND(1) == F.when(asks, 0).otherwise(1))
    place = lambda metres, order: F.struct(metres.alias("metres"), F.lit(order).alias("order"))
    places = F.when(asks, F.array(place(F.col("low"), -1), place(F.col("high"), 1))).otherwise(F.array(place(F.col("low"), 0)))
    filed = (rows.withColumn("_digit", F.explode(digits)).withColumn("_range", shifted(F.col("_digit")) + asks.cast("int"))
             .withColumn("_place", F.explode(places)).select("*", "_place.*"))
    # Two parts of few digits each have exact sums, so no rounding of other runs' totals is left in a difference.
    coarse = F.rint(F.col("pace") * (1 << 20)) / (1 << 20)
    so_far = Window.partitionBy("athlete_id", "_digit", "_range").orderBy("metres", "order").rowsBetween(Window.unboundedPreceding, 0)
    totals = filed.withColumns({"_n": F.count_if(~asks).over(so_far), "_paces": F.count("pace").over(so_far),
                                "_coarse": F.coalesce(F.sum(coarse).over(so_far), F.lit(0.0)),
                                "_fine": F.coalesce(F.sum(F.col("pace") - coarse).over(so_far), F.lit(0.0))})
    found = totals.filter(asks).groupBy("athlete_id", "at", "low", "high").agg(
        *[F.sum(F.col("order") * F.col(c)).alias(c) for c in ("_n", "_paces", "_coarse", "_fine")])
    return found.select("athlete_id", "at", "low", "high", F.col("_n").alias("runs_matched"),
                        F.when(F.col("_paces") > 0, (F.col("_coarse") + F.col("_fine")) / F.col("_paces")).alias("actual_pace"))


def prediction_accuracy(log: DataFrame, processed: DataFrame) -> DataFrame:
    """One row per logged prediction with the mean pace of the athlete's later runs of similar distance.

    Rows of the log that are equal in every column count once.
    """
    metres = _finite(F.col("inputs.distance_km")) * 1000
    question = ["athlete_id", "at", "low", "high"]
    asked = log.select("athlete_id", "prediction_id", "prediction_timestamp", "inputs", "outputs").distinct().withColumns(
        {"at": F.col("prediction_timestamp"), "low": metres * (1 - TOLERANCE), "high": metres * (1 + TOLERANCE)})
    runs = processed.filter(F.col("distance") > 0).select(
        "athlete_id", run_time().alias("at"), "distance", _finite(F.col("pace_min_per_km")).alias("pace")).filter("at is not null")
    answers = _later_runs(asked.filter("low > 0 and at is not null").select(*question).distinct(), runs)
    found = asked.join(answers, question, "left").withColumn("runs_matched", F.coalesce("runs_matched", F.lit(0)))
    error = _finite(F.col("predicted_pace")) - F.col("actual_pace")
    return (found.select("athlete_id", "prediction_id", "prediction_timestamp", F.col("inputs.distance_km").alias("distance_km"),
                         F.col("inputs.effort").alias("effort"), F.col("outputs.recommended_pace_decimal").alias("predicted_pace"),
                         "runs_matched", "actual_pace")
            .withColumn("pace_error", error)
            .withColumn("error_pct", F.when(F.col("actual_pace") > 0, 100 * F.abs("pace_error") / F.col("actual_pace"))))


def monthly_errors(accuracy: DataFrame) -> DataFrame:
    """Per calendar month of the prediction: errors known, their mean and their mean size."""
    return (accuracy.groupBy(F.trunc("prediction_timestamp", "month").alias("month"))
            .agg(F.count("pace_error").alias("n_errors"), F.avg("pace_error").alias("mean_error"),
                 F.avg(F.abs("pace_error")).alias("mean_absolute_error")))
