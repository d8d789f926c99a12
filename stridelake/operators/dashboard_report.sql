-- uses: _processed
act AS (
  SELECT athlete_id, count(*) AS activities_count,
    round_even(coalesce(sum(distance), 0) / 1000.0, 2) AS total_distance_km,
    round_even(coalesce(sum(moving_time), 0) / 3600.0, 2) AS total_time_hours,
    coalesce(round_even(avg(nullif(average_heartrate, 0)), 1), 0.0) AS avg_heartrate_bpm,
    coalesce(round_even(avg(nullif(pace_min_per_km, 0)), 2), 0.0) AS avg_pace_min_per_km
  FROM processed GROUP BY athlete_id
),
hist AS (
  SELECT athlete_id, max(prediction_timestamp) AS latest_prediction_timestamp, least(count(*), 10) AS predictions_shown
  FROM (SELECT DISTINCT athlete_id, prediction_id, prediction_timestamp, outputs.recommended_pace_decimal FROM prediction_log)
  GROUP BY athlete_id
)
SELECT coalesce(a.athlete_id, h.athlete_id) AS athlete_id, coalesce(a.activities_count, 0) AS activities_count,
  a.total_distance_km, a.total_time_hours, a.avg_heartrate_bpm, a.avg_pace_min_per_km, h.latest_prediction_timestamp,
  coalesce(h.predictions_shown, 0) AS predictions_shown
FROM act a FULL OUTER JOIN hist h ON a.athlete_id = h.athlete_id
