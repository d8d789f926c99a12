"""Laws of the per-key regression forest and of the hold-out metrics."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id
from stridelake.operators import prediction as P
from stridelake.operators.forest import Forest, _draws, fit_forest


def _planted(n=200, seed=1):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, 7))
    y = 5.0 + 0.6 * X[:, 0] - 0.4 * X[:, 2] + 0.05 * rng.normal(size=n)
    return X, y


def test_forest_repeats_under_seed():
    X, y = _planted()
    assert fit_forest(X, y).to_bytes() == fit_forest(X, y).to_bytes()
    assert fit_forest(X, y, seed=1).to_bytes() != fit_forest(X, y, seed=2).to_bytes()


def test_forest_beats_the_mean_and_stays_in_range():
    X, y = _planted(300)
    f = fit_forest(X[:220], y[:220])
    p = f.predict(X[220:])
    assert np.mean((p - y[220:]) ** 2) < 0.5 * np.mean((y[:220].mean() - y[220:]) ** 2)
    assert p.min() >= y[:220].min() and p.max() <= y[:220].max()


def test_importances_are_a_distribution():
    X, y = _planted()
    imp = fit_forest(X, y).importances
    assert np.all(imp >= 0) and imp.sum() == pytest.approx(1.0)
    assert np.argmax(imp) == 0


def test_serialisation_round_trip():
    X, y = _planted(50)
    f = fit_forest(X, y, n_trees=10)
    g = Forest.from_bytes(f.to_bytes())
    assert np.allclose(f.predict(X), g.predict(X))


def test_constant_label_gives_constant_prediction():
    X, _ = _planted(20)
    f = fit_forest(X, np.full(20, 4.2), n_trees=5)
    assert np.allclose(f.predict(X), 4.2) and np.all(f.importances == 0)


def test_draws_are_those_of_each_trees_own_numbers():
    for n in (5, 70):
        own = [np.bincount(np.random.default_rng((42, t)).integers(0, n, n), minlength=n) for t in range(3, 6)]
        assert (_draws(n, range(3, 6), 42) == own).all()


def test_large_keys_share_their_trees_among_a_few_groups(spark):
    keys = spark.range(100_000).selectExpr("if(id < 60, 'small', 'large') athlete_id", "'easy' effort", "190.0D max_hr")
    for samples, most in ((P.SAMPLES_AT_ONCE, 2), (1, P.MOST_GROUPS)):
        groups = {}
        for r in P._tree_groups(keys, samples).collect():
            groups.setdefault(r.athlete_id, []).append((r._first, r._end))
        assert len(groups["large"]) == most
        for found in groups.values():
            assert sorted(t for a, b in found for t in range(a, b)) == list(range(150))


def test_split_is_exact_and_order_free(spark):
    rows = [("a", "easy", 190.0, i) for i in range(41)]
    m = spark.createDataFrame(rows, "athlete_id string, effort string, max_hr double, activity_id long")
    s1 = {r.activity_id: r.split for r in P.train_test_split(m).collect()}
    s2 = {r.activity_id: r.split for r in P.train_test_split(m.repartition(5).orderBy("activity_id")).collect()}
    assert s1 == s2
    assert sum(1 for v in s1.values() if v == "test") == 11
    s3 = {r.activity_id: r.split for r in P.train_test_split(m, seed=7).collect()}
    assert s3 != s1


def test_metric_formulas(spark):
    # Labels 4, 5, 6 against predictions 4.5, 5, 5.5.
    rows = [("a", "easy", 190.0, i, float(lab), float(pr)) for i, (lab, pr) in enumerate([(4, 4.5), (5, 5), (6, 5.5)])]
    pred = spark.createDataFrame(rows, "athlete_id string, effort string, max_hr double, row_id long, _y double, prediction double")
    r = P.holdout_metrics(pred).first()
    assert (r.mae, r.rmse, r.r2, r.mape) == (0.33, 0.41, 0.75, 6.9)
