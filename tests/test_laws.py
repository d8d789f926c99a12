"""Laws of queries whose exact output is open: approximate medians and exported documents."""

from __future__ import annotations

import json
import math

from stridelake import queries as Q
from stridelake.context import RunContext
from stridelake.operators import athletes as ath


def test_approx_threshold_is_a_pace_near_the_middle(spark, data_root):
    folder = f"{data_root}/sf0.01"
    ctx = RunContext(spark, folder)
    max_hr = ath.resolve_max_hr(ctx.activities, ctx.settings)
    exact = {r.athlete_id: r for r in ath.threshold_pace(ctx.metrics, max_hr).collect()}
    approx = {r.athlete_id: r for r in ath.approx_threshold_pace(ctx.metrics, max_hr).collect()}
    assert set(exact) == set(approx)
    flagged = ath._fast_run_flags(ctx.metrics, max_hr, ctx.as_of).collect()
    for athlete, a in approx.items():
        e = exact[athlete]
        assert (a.fast_runs, a.basis) == (e.fast_runs, e.basis)
        pool = sorted(r.pace_min_per_km for r in flagged if r.athlete_id == athlete
                      and r.pace_min_per_km is not None and (a.basis == "all" or r._fast))
        if not pool:
            assert a.threshold is None
            continue
        assert a.threshold in pool
        middle = (len(pool) - 1) / 2
        allowed = math.ceil(0.01 * len(pool))
        positions = [i for i, v in enumerate(pool) if v == a.threshold]
        assert min(abs(i - middle) for i in positions) <= allowed + 0.5


def test_quarantine_report_counts_every_rejection(spark, small):
    import duckdb
    path = f"{small}/api_activities.parquet"
    doubles = ["distance", "total_elevation_gain", "average_speed", "max_speed", "average_heartrate",
               "max_heartrate", "elev_high", "elev_low", "suffer_score", "average_cadence", "average_watts",
               "weighted_average_watts", "kilojoules", "max_watts"]
    cond = " OR ".join(f"coalesce(NOT isfinite({c}), false)" for c in doubles)
    want = duckdb.sql(f"SELECT count(*) FROM '{path}' WHERE {cond}").fetchall()[0][0]
    report = Q.quarantine_report(spark, small).collect()
    got = sum(r.rejected for r in report if r.table == "api_activities")
    assert got == want
    assert all(r.rejected >= r.athletes for r in report)
