"""The pace-prediction job: every request of a table answered in one run.

Validation gives error rows instead of failures; one forest is fitted per
model key and serves all requests of that key; answered requests are
appended to the prediction log with their inputs and outputs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.constants import FEATURES, LABEL
from stridelake.operators import prediction as P
from stridelake.operators.zones import zone_bounds_struct
from stridelake.session import materialize

ANSWER_COLUMNS = ["request_id", "athlete_id", "recommended_pace", "recommended_pace_decimal",
                  "estimated_time", "expected_avg_hr", "expected_max_hr", "error", "mae", "rmse",
                  "r2", "mape", "training_samples", "test_samples", "zone_filtered_rows"]


class PredictionRun:
    """Every request of a table answered against the processed store.

    Each part is built when first asked for, so validating requests or selecting
    training rows fits no forest. What several parts read is written once.
    """

    def __init__(self, requests: DataFrame, processed: DataFrame, forests: DataFrame | None = None):
        self.requests, self.processed = requests, processed
        if forests is not None:
            self.forests = forests

    @cached_property
    def validated(self) -> DataFrame:
        return P.validate_requests(self.requests, self.processed)

    @cached_property
    def selected(self) -> DataFrame:
        runs = self.processed.select("athlete_id", "activity_id", "average_heartrate", *[c for c in FEATURES if c != "effort_score"], LABEL)
        return materialize(P.training_rows_by_zone(P.model_keys(self.validated), runs), "training-rows")

    @cached_property
    def matrix(self) -> DataFrame:
        return materialize(P.training_matrix(self.selected), "training-matrix")

    @cached_property
    def split(self) -> DataFrame:
        return materialize(P.train_test_split(self.matrix), "training-split")

    @cached_property
    def forests(self) -> DataFrame:
        return materialize(P.fit_pace_forests(self.split), "forests")

    @cached_property
    def metrics(self) -> DataFrame:
        return P.model_metrics(self.forests, self.split, self.selected)

    @cached_property
    def scenarios(self) -> DataFrame:
        return P.scenario_features(self.validated, self.selected, self.matrix)

    @cached_property
    def predictions(self) -> DataFrame:
        return P.predict_pace(self.scenarios, self.forests, self.selected)

    @cached_property
    def answers(self) -> DataFrame:
        """One row per request: the prediction with its model's metrics, or the error."""
        trained = self.matrix.select(*P.KEY).distinct().withColumn("_trained", F.lit(True))
        v = self.validated.join(trained, P.KEY, "left")
        error = F.coalesce(F.col("error"), F.when(F.col("_trained").isNull(), F.lit("not_enough_data")))
        v = v.select("request_id", *P.KEY, error.alias("error"))
        ok = F.col("error").isNull()
        pred_cols, metric_cols = ANSWER_COLUMNS[2:7], ANSWER_COLUMNS[8:]
        j = (v.join(self.predictions.select("request_id", *pred_cols), "request_id", "left")
             .join(self.metrics, P.KEY, "left"))
        return j.select("request_id", "athlete_id", *[F.when(ok, F.col(c)).alias(c) for c in pred_cols], "error",
                        *[F.when(ok, F.col(c)).alias(c) for c in metric_cols])


def prediction_log_rows(run: PredictionRun, requests: DataFrame) -> DataFrame:
    """Log rows of answered requests, shaped like the stored prediction log.

    The prediction time is the request time, so a replayed request logs the
    same row.
    """
    tops = P.top_features(run.forests)
    top = tops.groupBy(*P.KEY).agg(F.sort_array(F.collect_list(F.struct(
        "rank", "feature", "importance"))).alias("_top"))
    answered = run.answers.filter(F.col("error").isNull()).select("request_id", *ANSWER_COLUMNS[2:7],
                                                                  *ANSWER_COLUMNS[8:])
    j = (run.validated.join(answered, "request_id")
         .join(requests.select("request_id", "requested_at"), "request_id")
         .join(top, P.KEY, "left"))
    zones = zone_bounds_struct(F.col("max_hr"))
    hr_zones = F.struct(*[F.struct(zones[i]["min_hr"].alias("min"), zones[i]["max_hr"].alias("max"),
                                   zones[i]["name"].alias("name")).alias(f"z{i + 1}") for i in range(5)])
    return j.select(
        "athlete_id",
        F.concat_ws("_", "athlete_id", F.unix_timestamp(F.col("requested_at").cast("timestamp")).cast("string"))
        .alias("prediction_id"),
        F.col("requested_at").alias("prediction_timestamp"),
        F.struct("distance_km", "effort", "terrain", "max_hr").alias("inputs"),
        F.struct("recommended_pace", "recommended_pace_decimal", "estimated_time",
                 "expected_avg_hr", "expected_max_hr", hr_zones.alias("hr_zones"),
                 F.struct("mae", "rmse", "r2", "mape", "training_samples", "test_samples",
                          "zone_filtered_rows").alias("model_metrics"),
                 F.transform("_top", lambda t: F.struct(t["feature"].alias("feature"),
                                                        t["importance"].alias("importance")))
                 .alias("top_features")).alias("outputs"),
        "request_id")
