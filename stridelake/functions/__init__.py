"""Column expressions used across the operators; all are Spark built-ins."""

from stridelake.functions.numeric import clip, finite, positive_ratio, round_even
from stridelake.functions.timeparse import iso_wall_time, monday_of, run_time
from stridelake.functions.text import (
    duration_text, finish_text, hours_minutes_text, pace_text, pace_text_truncated,
)

__all__ = [
    "clip", "finite", "positive_ratio", "round_even", "iso_wall_time", "monday_of",
    "run_time", "duration_text", "finish_text", "hours_minutes_text", "pace_text",
    "pace_text_truncated",
]
