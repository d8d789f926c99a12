"""Null-safe numeric expressions.

Spark runs with ANSI mode on, so divisions are guarded with ``when``; and
``least``/``greatest`` skip nulls, so clipping keeps a null explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def finite(x) -> Column:
    """The value when it is a finite number, else null (NaN and infinity become null)."""
    c = _c(x)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def clip(x, lo: float, hi: float) -> Column:
    """Clamp into [lo, hi]; a null stays null."""
    c = _c(x)
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def positive_ratio(num, den) -> Column:
    """num / den when den > 0, else null."""
    n, d = _c(num), _c(den)
    return F.when(d > 0, n.cast("double") / d)


def round_even(x, places: int = 0) -> Column:
    """Round half to even at ``places`` decimals, on the double value itself.

    ``rint(x * 10^places) / 10^places`` rounds the binary value as NumPy,
    pandas and DuckDB do (4.985 is stored just above the tie and gives 4.99),
    where ``bround`` would round its shortest decimal form instead.
    """
    scale = float(10 ** places)
    c = _c(x).cast("double")
    return F.rint(c) if places == 0 else F.rint(c * scale) / scale
