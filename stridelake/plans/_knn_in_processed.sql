-- uses: _metrics
-- Processing input: de-duplicated activities, non-finite numbers as null, run metrics and calendar.
proc_kept AS (
  SELECT * FROM activities
  QUALIFY NOT starts_with(athlete_id, 'csv_')
       OR row_number() OVER (PARTITION BY athlete_id, start_date_local, distance ORDER BY activity_id) = 1
),
proc_finite AS (
  SELECT * REPLACE (
    CASE WHEN isfinite(distance) THEN distance END AS distance,
    CASE WHEN isfinite(total_elevation_gain) THEN total_elevation_gain END AS total_elevation_gain,
    CASE WHEN isfinite(average_speed) THEN average_speed END AS average_speed,
    CASE WHEN isfinite(max_speed) THEN max_speed END AS max_speed,
    CASE WHEN isfinite(average_heartrate) THEN average_heartrate END AS average_heartrate,
    CASE WHEN isfinite(max_heartrate) THEN max_heartrate END AS max_heartrate,
    CASE WHEN isfinite(average_cadence) THEN average_cadence END AS average_cadence,
    CASE WHEN isfinite(age) THEN age END AS age)
  FROM proc_kept
),
knn_in AS (
  SELECT *,
    CASE WHEN average_speed > 0 THEN 1000.0 / (average_speed * 60) END AS pace_min_per_km,
    CASE WHEN distance > 0 THEN total_elevation_gain * 1000.0 / distance END AS elevation_per_km,
    CASE WHEN moving_time > 0 THEN (distance / 1000.0) / (moving_time / 3600.0) END AS moving_efficiency,
    CASE WHEN moving_time > 0 THEN elapsed_time::DOUBLE / moving_time END AS rest_ratio,
    CAST(isodow(start_date_local) - 1 AS INTEGER) AS day_of_week, CAST(hour(start_date_local) AS INTEGER) AS hour_of_day,
    CASE WHEN isodow(start_date_local) >= 6 THEN 1 ELSE 0 END AS is_weekend,
    CAST(month(start_date_local) AS INTEGER) AS month, CAST(weekofyear(start_date_local) AS INTEGER) AS week_of_year
  FROM proc_finite
)
