"""Report text for paces and durations, built from ``format_string``; no UDFs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stridelake.functions.numeric import round_even

DASH = "-"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def pace_text(pace) -> Column:
    """'m:ss' with seconds rounded half-even and 60 carried into the minutes; null is '-'."""
    p = _c(pace)
    minutes = F.floor(p)
    seconds = round_even((p - minutes) * 60.0, 0).cast("bigint")
    carry = seconds >= 60
    m = F.when(carry, minutes + 1).otherwise(minutes)
    s = F.when(carry, F.lit(0)).otherwise(seconds)
    return F.when(p.isNull(), F.lit(DASH)).otherwise(F.format_string("%d:%02d", m, s))


def pace_text_truncated(pace) -> Column:
    """'m:ss' with the seconds truncated (leaderboard style); null is '-'."""
    p = _c(pace)
    minutes = F.floor(p)
    seconds = F.floor((p - minutes) * 60.0)
    return F.when(p.isNull(), F.lit(DASH)).otherwise(F.format_string("%d:%02d", minutes, seconds))


def clock_text(total_seconds, with_hours) -> Column:
    """'h:mm:ss' when ``with_hours`` holds, else 'm:ss', of whole seconds."""
    s = _c(total_seconds)
    wh = _c(with_hours) if not isinstance(with_hours, bool) else F.lit(with_hours)
    return F.when(
        wh,
        F.format_string("%d:%02d:%02d", F.floor(s / 3600), F.floor(F.pmod(s, F.lit(3600)) / 60),
                        F.pmod(s, F.lit(60))),
    ).otherwise(F.format_string("%d:%02d", F.floor(s / 60), F.pmod(s, F.lit(60))))


def duration_text(seconds, distance) -> Column:
    """Seconds rounded half-even; 'm:ss' under 5000 m, else 'h:mm:ss'; null is '-'."""
    s = round_even(_c(seconds), 0).cast("bigint")
    d = _c(distance)
    return F.when(s.isNull() | d.isNull(), F.lit(DASH)).otherwise(clock_text(s, d >= 5000))


def hours_minutes_text(seconds) -> Column:
    """'Hh Mm' of seconds rounded half-even; null is '-'."""
    s = round_even(_c(seconds), 0).cast("bigint")
    return F.when(s.isNull(), F.lit(DASH)).otherwise(
        F.format_string("%dh %dm", F.floor(s / 3600), F.floor(F.pmod(s, F.lit(3600)) / 60)))


def finish_text(distance_km, pace_min_per_km) -> Column:
    """'HH:MM:SS' of t = distance_km * pace minutes: hours, minutes and seconds truncated."""
    t = _c(distance_km) * _c(pace_min_per_km)
    return F.when(t.isNull(), F.lit(DASH)).otherwise(
        F.format_string("%02d:%02d:%02d", F.floor(t / 60), F.floor(F.pmod(t, F.lit(60.0))),
                        F.floor((t - F.floor(t)) * 60)))
