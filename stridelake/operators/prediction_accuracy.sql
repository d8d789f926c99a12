-- uses: _processed
asked AS (
  SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM prediction_log)
),
matched AS (
  SELECT a.n, count(*) AS runs_matched, avg(p.pace_min_per_km) AS actual_pace
  FROM asked a JOIN processed p ON p.athlete_id = a.athlete_id
    AND coalesce(p.start_date_local, p.start_date) > a.prediction_timestamp
    AND p.distance >= a.inputs.distance_km * 1000 * 0.95 AND p.distance <= a.inputs.distance_km * 1000 * 1.05
  WHERE isfinite(a.inputs.distance_km)
  GROUP BY a.n
)
SELECT athlete_id, prediction_id, prediction_timestamp, inputs.distance_km AS distance_km, inputs.effort AS effort,
  outputs.recommended_pace_decimal AS predicted_pace, coalesce(runs_matched, 0) AS runs_matched, actual_pace,
  outputs.recommended_pace_decimal - actual_pace AS pace_error,
  100 * abs(outputs.recommended_pace_decimal - actual_pace) / actual_pace AS error_pct
FROM asked LEFT JOIN matched USING (n)
