WITH latest AS (
  SELECT * FROM api_activities
  QUALIFY row_number() OVER (PARTITION BY athlete_id, id ORDER BY fetched_at DESC) = 1
), picked AS (
  SELECT *, coalesce(nullif(start_date_local, ''), nullif(start_date, '')) AS first_start FROM latest
)
SELECT athlete_id, id AS activity_id,
  CASE WHEN regexp_full_match(first_start, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?')
       THEN try_cast(regexp_replace(first_start, 'Z$', '') AS TIMESTAMP) END AS start_time,
  CASE WHEN isfinite(distance) THEN distance END AS distance, moving_time, elapsed_time,
  CASE WHEN isfinite(total_elevation_gain) THEN total_elevation_gain END AS total_elevation_gain,
  CASE WHEN isfinite(average_speed) THEN average_speed END AS average_speed,
  CASE WHEN isfinite(average_heartrate) THEN average_heartrate END AS average_heartrate,
  CASE WHEN isfinite(max_heartrate) THEN max_heartrate END AS max_heartrate,
  CASE WHEN isfinite(average_cadence) THEN average_cadence END AS average_cadence
FROM picked
