"""Gap filling: runs cut into many blocks get the fills of a look at all runs."""

from __future__ import annotations

import math
import random

from stridelake.operators import impute
from stridelake.operators.impute import IMPUTE_COLUMNS, knn_impute, with_blocks

SCHEMA = "athlete_id string, activity_id bigint, " + ", ".join(f"{c} double" for c in IMPUTE_COLUMNS)


def _filled(runs: list[tuple]) -> dict:
    """Every run with its gaps filled by the plain definition, for runs whose columns all have values somewhere."""
    found = {}
    for athlete, own, *values in runs:
        mine = [r for r in runs if r[0] == athlete and sum(v is None for v in r[2:]) * 2 < len(IMPUTE_COLUMNS)]
        if not any(r[1] == own for r in mine):
            found[athlete, own] = values
            continue
        far = []
        for _, other, *theirs in mine:
            both = [(a - b) ** 2 for a, b in zip(values, theirs) if a is not None and b is not None]
            if both and other != own:
                far.append((math.sqrt(len(IMPUTE_COLUMNS) / len(both) * sum(both)), other, theirs))
        far.sort(key=lambda x: x[:2])
        new = list(values)
        for c, v in enumerate(values):
            if v is None:
                near = [t[c] for *_, t in far if t[c] is not None][:5] or [r[c + 2] for r in mine if r[c + 2] is not None]
                new[c] = sum(near) / len(near)
        found[athlete, own] = new
    return found


def test_blocks_change_no_fill(spark):
    rng = random.Random(8)
    def run(athlete: str, k: int) -> tuple:
        km = rng.choice([5, 5, 10, 21]) * 1000 + rng.randint(-40, 40)
        values = [150.0 + rng.randint(-9, 9), 180.0, 85.0, 5.0 + rng.random(), km * 0.3, float(km), 10.0 * rng.randint(0, 9)]
        return athlete, k, *[None if rng.random() < 0.15 else v for v in values]

    runs = [run("club", k) for k in range(400)] + [run("one", k) for k in range(12)]
    table = spark.createDataFrame(runs, SCHEMA)
    assert with_blocks(table, 40).filter("athlete_id = 'club'").select("block").distinct().count() > 5
    want = _filled(runs)
    for rows in (40, 2000):
        found = {(r[0], r[1]): list(r[2:]) for r in knn_impute(table, block_rows=rows).collect()}
        assert set(found) == set(want)
        assert all(math.isclose(a, b, rel_tol=1e-9) if a is not None and b is not None else a is b for k in want for a, b in zip(found[k], want[k]))


def test_small_athletes_are_searched_together(spark, monkeypatch):
    """Athletes handed to Python together get only neighbours of their own, and there are far fewer calls than athletes."""
    rng = random.Random(3)
    runs = [(f"a{n}", k, *[None if rng.random() < 0.15 else float(rng.randint(1, 9)) for _ in IMPUTE_COLUMNS]) for n in range(60) for k in range(8)]
    calls = spark.sparkContext.accumulator(0)
    make = impute._neighbours

    def counted(k):
        search = make(k)
        def call(receivers, donors):
            calls.add(1)
            return search(receivers, donors)
        return call

    monkeypatch.setattr(impute, "_neighbours", counted)
    want = _filled(runs)
    found = {(r[0], r[1]): list(r[2:]) for r in knn_impute(spark.createDataFrame(runs, SCHEMA)).collect()}
    assert all(math.isclose(a, b, rel_tol=1e-9) if a is not None and b is not None else a is b for k in want for a, b in zip(found[k], want[k]))
    assert 0 < calls.value < 10
