"""Pace prediction for a table of requests, one forest per model key.

A model key is (athlete_id, effort, max_hr) of a valid request; distance and
terrain enter only when scoring, so every request of a key shares its model.
Row selection, features, the train/test split, metrics and the blend are
DataFrame expressions; only the forest fit and scoring run in Python, one
group per model key through ``applyInPandas``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.constants import (EFFORT_SCORE, EFFORT_ZONES, FEATURES, FOREST_MAX_DEPTH,
                                  FOREST_MIN_LEAF, FOREST_MIN_SPLIT, FOREST_SEED, FOREST_TREES,
                                  LABEL, MIN_TRAINING_ROWS, NO_HR_FILL_FRACTION, RELAXED_ZONES,
                                  TERRAIN_GAIN_PER_10KM, TEST_FRACTION)
from stridelake.functions import clip, finish_text, pace_text, positive_ratio, round_even
from stridelake.operators.forest import Forest, fit_forest
from stridelake.operators.zones import zone_of

KEY = ["athlete_id", "effort", "max_hr"]
DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _literal_map(d: dict) -> Column:
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])


def validate_requests(requests: DataFrame, processed: DataFrame) -> DataFrame:
    """Each request with its parsed numbers and the first failed rule as ``error`` (null if valid)."""
    # The pattern keeps out what a cast would take but nobody writes as a number, such as "10d".
    bare = lambda c: F.regexp_replace(c, r"^\s+|\s+$", "")
    num = lambda c: F.when(bare(c).rlike(DECIMAL), bare(c).try_cast("double"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    r = requests.select("request_id", "athlete_id", "distance_km", "effort", "terrain", "max_hr",
                        num("distance_km").alias("_d"), num("max_hr").alias("_hr"),
                        F.lower("effort").alias("_effort"), F.lower("terrain").alias("_terrain"))
    athletes = processed.select("athlete_id").distinct().withColumn("_has_data", F.lit(True))
    r = r.join(athletes, "athlete_id", "left")
    missing = F.lit(False)
    for c in ("athlete_id", "distance_km", "effort", "terrain", "max_hr"):
        missing = missing | F.col(c).isNull() | (F.col(c) == "")
    numeric = finite(F.col("_d")) & finite(F.col("_hr"))
    error = (F.when(missing, "missing").when(~numeric, "not_numeric")
             .when(~F.col("_hr").between(180, 210), "max_hr_range")
             .when(~F.col("_d").between(1, 100), "distance_range")
             .when(~F.col("_effort").isin(*EFFORT_ZONES), "effort")
             .when(~F.col("_terrain").isin(*TERRAIN_GAIN_PER_10KM), "terrain")
             .when(F.col("_has_data").isNull(), "no_data"))
    return r.select("request_id", "athlete_id",
                    F.when(numeric, F.col("_d")).alias("distance_km"), F.col("_effort").alias("effort"),
                    F.col("_terrain").alias("terrain"), F.when(numeric, F.col("_hr")).alias("max_hr"),
                    error.alias("error"))


def model_keys(validated: DataFrame) -> DataFrame:
    """Distinct model keys of valid requests."""
    return validated.filter(F.col("error").isNull()).select(*KEY).distinct()


#: Tasks at most over which the rows of one athlete or model key are dealt in a join.
DEALT_OVER = 16


def _with_facts(rows: DataFrame, facts: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` joined to the small table ``facts`` by ``on``, an athlete's or key's many rows dealt over several tasks."""
    part = F.pmod(F.xxhash64("activity_id"), F.lit(DEALT_OVER)).cast("int")
    facts = facts.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(DEALT_OVER - 1))))
    return facts.join(rows.withColumn("_part", part), [*on, "_part"]).drop("_part")


def training_rows_by_zone(keys: DataFrame, processed: DataFrame) -> DataFrame:
    """Each key's runs in the effort's target zones, relaxed to z2-z4, then all, when under 10.

    Returns the key, the processed columns of each kept run, ``_hr`` (heart
    rate used for zoning, filled when the athlete has none), ``hr_zone`` and ``tier``.
    Runs are counted first, so that only kept ones are written out for each key.
    """
    has_hr = processed.groupBy("athlete_id").agg(
        F.max(F.col("average_heartrate").isNotNull().cast("int")).alias("_has_hr"))
    target_map = F.create_map(*[x for k, v in EFFORT_ZONES.items()
                                for x in (F.lit(k), F.array(*[F.lit(z) for z in v]))])
    in_target = F.array_contains(F.element_at(target_map, F.col("effort")), F.col("hr_zone"))
    in_relaxed = in_target | F.col("hr_zone").isin(*RELAXED_ZONES)
    hr = F.when(F.col("_has_hr") == 1, F.col("average_heartrate")) \
        .otherwise(F.lit(NO_HR_FILL_FRACTION) * F.col("max_hr"))

    def zoned(facts: DataFrame, runs: DataFrame) -> DataFrame:
        rows = _with_facts(runs.filter(F.col("pace_min_per_km").isNotNull()), facts, ["athlete_id"]).withColumn("_hr", hr)
        rows = rows.filter(F.col("_hr").isNotNull()).withColumn("hr_zone", zone_of(F.col("_hr"), F.col("max_hr")))
        return rows.withColumn("_t", F.coalesce(in_target, F.lit(False))) \
            .withColumn("_r", F.coalesce(in_relaxed, F.lit(False)))

    keys = keys.join(has_hr, "athlete_id")
    counts = zoned(keys, processed.select("athlete_id", "activity_id", "average_heartrate", "pace_min_per_km")) \
        .groupBy(*KEY, "_has_hr").agg(F.count_if("_t").alias("_nt"), F.count_if("_r").alias("_nr"))
    tier = (F.when(F.col("_nt") >= MIN_TRAINING_ROWS, "target")
            .when(F.col("_nr") >= MIN_TRAINING_ROWS, "relaxed").otherwise("all"))
    rows = zoned(counts.select(*KEY, "_has_hr", tier.alias("tier")), processed)
    keep = (F.when(F.col("tier") == "target", F.col("_t"))
            .when(F.col("tier") == "relaxed", F.col("_r")).otherwise(F.lit(True)))
    return rows.filter(keep).drop("_t", "_r", "_has_hr")


def training_rows_by_pace(keys: DataFrame, processed: DataFrame) -> DataFrame:
    """For keys of athletes without heart rate: runs at most 1.2 x the median pace, else all."""
    has_hr = processed.groupBy("athlete_id").agg(
        F.max(F.col("average_heartrate").isNotNull().cast("int")).alias("_has_hr"))
    rows = (keys.join(has_hr.filter(F.col("_has_hr") == 0), "athlete_id")
            .join(processed.filter(F.col("pace_min_per_km").isNotNull()), "athlete_id"))
    med = rows.groupBy(*KEY).agg(F.median("pace_min_per_km").alias("_median"))
    rows = rows.join(med, KEY).withColumn("_fast", F.col("pace_min_per_km") <= 1.2 * F.col("_median"))
    n_fast = rows.groupBy(*KEY).agg(F.count_if("_fast").alias("_nf"))
    rows = rows.join(n_fast, KEY)
    rows = rows.withColumn("tier", F.when(F.col("_nf") >= MIN_TRAINING_ROWS, "fast").otherwise("all"))
    return rows.filter((F.col("tier") == "all") | F.col("_fast")).drop("_fast", "_nf", "_median", "_has_hr")


def training_matrix(selected: DataFrame) -> DataFrame:
    """Features and label of each key's selected runs, effort recomputed over the selection.

    The threshold is the median pace of selected runs above 85% of max heart
    rate when there are at least five, else of all selected runs. Rows with a
    null are dropped, and keys left with under 10 rows have no rows.
    """
    fast = F.col("_hr") > 0.85 * F.col("max_hr")
    th = selected.groupBy(*KEY).agg(
        F.count_if(fast).alias("_nfast"),
        F.median(F.when(fast, F.col("pace_min_per_km"))).alias("_fast_med"),
        F.median("pace_min_per_km").alias("_all_med"))
    th = th.select(*KEY, F.when(F.col("_nfast") >= 5, F.col("_fast_med")).otherwise(F.col("_all_med")).alias("_th"))
    rows = _with_facts(selected, th, KEY)
    hr_effort = clip(positive_ratio("_hr", "max_hr"), 0.5, 1.0)
    pace_effort = clip(positive_ratio("_th", "pace_min_per_km"), 0.5, 1.2)
    rows = rows.withColumn("effort_score", clip(0.6 * hr_effort + 0.4 * pace_effort, 0.5, 1.0))
    m = rows.select(*KEY, "activity_id", *[F.col(c).cast("double").alias(c) for c in FEATURES],
                    F.col(LABEL).cast("double").alias(LABEL)).dropna()
    n = m.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"))
    return _with_facts(m, n.filter(F.col("_n") >= MIN_TRAINING_ROWS), KEY).drop("_n")


def train_test_split(matrix: DataFrame, seed: int = FOREST_SEED,
                     test_fraction: float = TEST_FRACTION) -> DataFrame:
    """ceil(test_fraction * n) test rows per key, chosen by a seeded hash of the row's activity id.

    The order depends only on the seed and the row, so the split is the same
    however the input is partitioned or ordered. Hashes fall into 4,096 ranges: counts
    tell in which range a key's last test row lies, and rows are ranked within ranges alone.
    """
    hashed = matrix.withColumn("_hash", F.xxhash64(F.lit(seed), "activity_id")).withColumn("_range", F.shiftright("_hash", 52))
    w = Window.partitionBy(*KEY)
    ranges = hashed.groupBy(*KEY, "_range").agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn("_before", F.sum("_n").over(w.orderBy("_range")) - F.col("_n")) \
        .withColumn("_left", F.ceil(F.sum("_n").over(w) * test_fraction) - F.col("_before"))
    last = ranges.filter((F.col("_left") > 0) & (F.col("_left") <= F.col("_n"))).select(*KEY, F.col("_range").alias("_last"), "_left")
    rank = F.row_number().over(Window.partitionBy(*KEY, "_range").orderBy("_hash", "activity_id"))
    test = (F.col("_range") < F.col("_last")) | (F.col("_range") == F.col("_last")) & (F.col("_rank") <= F.col("_left"))
    ranked = _with_facts(hashed, last, KEY).withColumn("_rank", rank)
    return ranked.select(*matrix.columns, F.when(test, "test").otherwise("train").alias("split"))


#: Sampled rows that one group grows trees on; a key with more has its trees dealt over several groups.
SAMPLES_AT_ONCE = 8_000_000
#: Groups at most that a key's trees are dealt over. Each of them reads all of the key's rows.
MOST_GROUPS = 8


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Trees number ``_first`` to ``_end`` of one key."""
    pdf = pdf.sort_values("activity_id", kind="mergesort")
    first, end = int(pdf["_first"].iloc[0]), int(pdf["_end"].iloc[0])
    forest = fit_forest(pdf[FEATURES].to_numpy(np.float64), pdf[LABEL].to_numpy(np.float64),
                        n_trees=end - first, max_depth=FOREST_MAX_DEPTH, min_split=FOREST_MIN_SPLIT,
                        min_leaf=FOREST_MIN_LEAF, seed=FOREST_SEED, first_tree=first)
    return pd.DataFrame({"athlete_id": [pdf["athlete_id"].iloc[0]], "effort": [pdf["effort"].iloc[0]],
                         "max_hr": [float(pdf["max_hr"].iloc[0])], "first": [first], "trees_model": [forest.to_bytes()],
                         "train_rows": [len(pdf)], "grown": [forest.n_trees]})


_TREES_SCHEMA = "athlete_id string, effort string, max_hr double, first int, trees_model binary, train_rows bigint, grown int"


def _tree_groups(train: DataFrame, samples_at_once: int = SAMPLES_AT_ONCE) -> DataFrame:
    """Which of a key's trees grow together, from ``_first`` up to ``_end``: the fewer, the more rows the key has."""
    fewest = -(-FOREST_TREES // MOST_GROUPS)
    each = F.greatest(F.least(F.floor(F.lit(samples_at_once) / F.count(F.lit(1))), F.lit(FOREST_TREES)), F.lit(fewest))
    parts = train.groupBy(*KEY).agg(each.cast("int").alias("_each"))
    return parts.select(*KEY, "_each", F.explode(F.sequence(F.lit(0), F.lit(FOREST_TREES - 1), "_each")).alias("_first")) \
        .select(*KEY, "_first", F.least(F.col("_first") + F.col("_each"), F.lit(FOREST_TREES)).alias("_end"))


def fit_pace_forests(split: DataFrame, samples_at_once: int = SAMPLES_AT_ONCE) -> DataFrame:
    """One forest per model key over its 'train' rows.

    Each group of ``applyInPandas`` grows some of a key's trees: all of them for most keys, fewer the more rows
    the key has. The forest doesn't depend on how the trees are dealt.
    """
    train = split.filter(F.col("split") == "train").select(*KEY, "activity_id", *FEATURES, LABEL)
    parts = _tree_groups(train, samples_at_once)
    # Without a shuffle of their own, all groups of a key would stay in the task that joined its rows.
    # Several tasks for each core even out that some get more of the large groups than others.
    spark = split.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 8 * spark.sparkContext.defaultParallelism)
    dealt = _with_facts(train, parts, KEY).repartition(tasks, *KEY, "_first")
    grown = dealt.groupBy(*KEY, "_first").applyInPandas(_fit_group, _TREES_SCHEMA)
    trees = F.sort_array(F.collect_list(F.struct("first", "trees_model")))
    return grown.groupBy(*KEY).agg(
        F.aggregate(trees, F.lit(b""), lambda done, t: F.concat(done, t["trees_model"])).alias("model"),
        F.max("train_rows").alias("train_rows"), F.sum("grown").cast("int").alias("trees"))


def _score_group(models: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    if models.empty or rows.empty:
        return pd.DataFrame({"athlete_id": [], "effort": [], "max_hr": [], "row_id": [],
                             "prediction": []})
    forest = Forest.from_bytes(bytes(models["model"].iloc[0]))
    pred = forest.predict(rows[FEATURES].to_numpy(np.float64))
    return pd.DataFrame({"athlete_id": rows["athlete_id"], "effort": rows["effort"],
                         "max_hr": rows["max_hr"].astype(float), "row_id": rows["row_id"],
                         "prediction": pred})


SCORE_SCHEMA = "athlete_id string, effort string, max_hr double, row_id bigint, prediction double"


def score_rows(forests: DataFrame, rows: DataFrame) -> DataFrame:
    """Predictions of each key's forest for ``rows`` (key, ``row_id`` and the seven features).

    The model and the rows of a key meet in one cogroup, so a model is shipped
    once per key, never once per row.
    """
    m = forests.select(*KEY, "model")
    r = rows.select(*KEY, "row_id", *[F.col(c).cast("double").alias(c) for c in FEATURES])
    return m.groupBy(*KEY).cogroup(r.groupBy(*KEY)).applyInPandas(_score_group, SCORE_SCHEMA)


def holdout_metrics(pred: DataFrame) -> DataFrame:
    """MAE and RMSE (2 places), R squared (3; 0 for constant labels) and MAPE in percent (1) per key.

    ``pred`` holds the key, ``prediction`` and the label ``_y`` of each test row.
    """
    e = F.col("prediction") - F.col("_y")
    agg = pred.groupBy(*KEY).agg(
        F.avg(F.abs(e)).alias("_mae"), F.sqrt(F.avg(e * e)).alias("_rmse"),
        F.sum(e * e).alias("_sse"), F.var_pop("_y").alias("_var"), F.count(F.lit(1)).alias("_n"),
        F.avg(F.abs(e / F.col("_y"))).alias("_mape"))
    r2 = F.when(F.col("_var") > 0, 1 - F.col("_sse") / (F.col("_var") * F.col("_n"))).otherwise(F.lit(0.0))
    return agg.select(*KEY, round_even("_mae", 2).alias("mae"), round_even("_rmse", 2).alias("rmse"),
                      round_even(r2, 3).alias("r2"), round_even(F.col("_mape") * 100, 1).alias("mape"))


def model_metrics(forests: DataFrame, split: DataFrame, selected: DataFrame) -> DataFrame:
    """Hold-out metrics per key with train, test and selected (zone-filtered) row counts."""
    test = split.filter(F.col("split") == "test").withColumn("row_id", F.col("activity_id"))
    pred = score_rows(forests, test).join(
        test.select(*KEY, "row_id", F.col(LABEL).alias("_y")), KEY + ["row_id"])
    counts = split.groupBy(*KEY).agg(F.count_if(F.col("split") == "train").alias("training_samples"),
                                     F.count_if(F.col("split") == "test").alias("test_samples"))
    zone_rows = selected.groupBy(*KEY).agg(F.count(F.lit(1)).alias("zone_filtered_rows"))
    out = (forests.select(*KEY).join(holdout_metrics(pred), KEY, "left")
           .join(counts, KEY, "left").join(zone_rows, KEY, "left"))
    return out.select(*KEY, "mae", "rmse", "r2", "mape", "training_samples", "test_samples",
                      "zone_filtered_rows")


def top_features(forests: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest impurity importances of each key's forest, rounded to 3 places."""
    def imp(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in pdf.itertuples(index=False):
            vals = Forest.from_bytes(bytes(row.model)).importances
            for name, v in zip(FEATURES, vals):
                out.append((row.athlete_id, row.effort, float(row.max_hr), name, float(v)))
        return pd.DataFrame(out, columns=["athlete_id", "effort", "max_hr", "feature", "importance"])

    long = forests.select(*KEY, "model").mapInPandas(
        lambda it: (imp(p) for p in it),
        "athlete_id string, effort string, max_hr double, feature string, importance double")
    w = Window.partitionBy(*KEY).orderBy(F.col("importance").desc(), "feature")
    ranked = long.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(*KEY, F.col("rank").cast("int").alias("rank"), "feature",
                         round_even("importance", 3).alias("importance"))


def scenario_features(validated: DataFrame, selected: DataFrame, matrix: DataFrame) -> DataFrame:
    """The feature row each valid request with a trained key is scored on."""
    typical = selected.groupBy(*KEY).agg(
        F.median("day_of_week").alias("day_of_week"), F.median("hour_of_day").alias("hour_of_day"))
    trained = matrix.select(*KEY).distinct()
    r = validated.filter(F.col("error").isNull()).join(trained, KEY).join(typical, KEY, "left")
    gain = F.element_at(_literal_map(TERRAIN_GAIN_PER_10KM), F.col("terrain")) * F.col("distance_km") / 10.0
    return r.select(
        "request_id", *KEY, (F.col("distance_km") * 1000.0).alias("distance"),
        gain.alias("total_elevation_gain"),
        (gain / F.greatest(F.col("distance_km"), F.lit(0.000001))).alias("elevation_per_km"),
        F.col("day_of_week").cast("double").alias("day_of_week"),
        F.col("hour_of_day").cast("double").alias("hour_of_day"),
        F.lit(1.0).alias("recency_weight"),
        F.element_at(_literal_map(EFFORT_SCORE), F.col("effort")).alias("effort_score"),
        "distance_km")


def predict_pace(scenarios: DataFrame, forests: DataFrame, selected: DataFrame) -> DataFrame:
    """Forest prediction blended 70/30 with the selected runs' mean pace, with time and heart rates."""
    scored = score_rows(forests, scenarios.withColumn("row_id", F.col("request_id")))
    mean_pace = selected.groupBy(*KEY).agg(F.avg("pace_min_per_km").alias("_mean_pace"))
    j = scenarios.join(scored.select(*KEY, F.col("row_id").alias("request_id"), "prediction"),
                       KEY + ["request_id"]).join(mean_pace, KEY, "left")
    final = 0.7 * F.col("prediction") + 0.3 * F.col("_mean_pace")
    fraction = F.element_at(_literal_map(EFFORT_SCORE), F.col("effort"))
    avg_hr = F.floor(fraction * F.col("max_hr"))
    return j.select(
        "request_id", "athlete_id", pace_text(final).alias("recommended_pace"),
        round_even(final, 2).alias("recommended_pace_decimal"),
        finish_text(F.col("distance_km"), final).alias("estimated_time"),
        avg_hr.cast("bigint").alias("expected_avg_hr"),
        F.floor(F.least(avg_hr + 15, F.col("max_hr"))).cast("bigint").alias("expected_max_hr"),
        *KEY[1:], "distance_km", final.alias("_final"))
