"""Heart-rate zones relative to an athlete's maximum heart rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.constants import HR_ZONES


def zone_of(hr: Column, max_hr: Column) -> Column:
    """'z1'..'z5' by hr/max_hr below .6, .7, .8, .9, else z5; null for null or non-positive hr."""
    f = hr / max_hr
    return (F.when(hr.isNull() | (hr <= 0) | max_hr.isNull() | (max_hr <= 0), F.lit(None))
            .when(f < 0.6, "z1").when(f < 0.7, "z2").when(f < 0.8, "z3").when(f < 0.9, "z4")
            .otherwise("z5"))


def assign_hr_zones(processed: DataFrame, max_hr: DataFrame) -> DataFrame:
    """Each processed run's zone against the athlete's maximum heart rate."""
    j = processed.select("athlete_id", "activity_id", "average_heartrate") \
        .join(max_hr.select("athlete_id", "max_hr"), "athlete_id", "left")
    return j.select("athlete_id", "activity_id",
                    zone_of(F.col("average_heartrate"), F.col("max_hr")).alias("hr_zone"))


def zone_bounds_struct(max_hr: Column) -> Column:
    """Array of the five zones (zone, name, min_hr, max_hr) bounded at floor(trunc(max_hr) * f)."""
    m = F.when(max_hr >= 0, F.floor(max_hr)).otherwise(F.ceil(max_hr)).cast("bigint")
    lows = [F.floor(m.cast("double") * f).cast("bigint") for _, _, f in HR_ZONES]
    highs = lows[1:] + [m]
    return F.array(*[F.struct(F.lit(z).alias("zone"), F.lit(n).alias("name"),
                              lo.alias("min_hr"), hi.alias("max_hr"))
                     for (z, n, _), lo, hi in zip(HR_ZONES, lows, highs)])


def hr_zone_bounds(max_hr: DataFrame) -> DataFrame:
    """Five zone rows per athlete."""
    return max_hr.select("athlete_id", F.explode(zone_bounds_struct(F.col("max_hr"))).alias("z")) \
        .select("athlete_id", "z.zone", "z.name", "z.min_hr", "z.max_hr")
