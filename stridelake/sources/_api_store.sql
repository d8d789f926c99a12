-- Saved API runs: recent runs typed 'Run', no NaN or infinite number, latest landed version per key.
api_flagged AS (
  SELECT *,
    CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?')
         THEN try_cast(regexp_replace(start_date, 'Z$', '') AS TIMESTAMP) END AS start_ts,
    CASE WHEN regexp_full_match(start_date_local, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?')
         THEN try_cast(regexp_replace(start_date_local, 'Z$', '') AS TIMESTAMP) END AS start_local_ts,
    coalesce(isnan(distance) OR isinf(distance), false) OR coalesce(isnan(total_elevation_gain) OR isinf(total_elevation_gain), false)
    OR coalesce(isnan(average_speed) OR isinf(average_speed), false) OR coalesce(isnan(max_speed) OR isinf(max_speed), false)
    OR coalesce(isnan(average_heartrate) OR isinf(average_heartrate), false) OR coalesce(isnan(max_heartrate) OR isinf(max_heartrate), false)
    OR coalesce(isnan(elev_high) OR isinf(elev_high), false) OR coalesce(isnan(elev_low) OR isinf(elev_low), false)
    OR coalesce(isnan(suffer_score) OR isinf(suffer_score), false) OR coalesce(isnan(average_cadence) OR isinf(average_cadence), false)
    OR coalesce(isnan(average_watts) OR isinf(average_watts), false) OR coalesce(isnan(weighted_average_watts) OR isinf(weighted_average_watts), false)
    OR coalesce(isnan(kilojoules) OR isinf(kilojoules), false) OR coalesce(isnan(max_watts) OR isinf(max_watts), false)
    OR coalesce(list_bool_or(list_transform(start_latlng, lambda x: isnan(x) OR isinf(x))), false)
    OR coalesce(list_bool_or(list_transform(end_latlng, lambda x: isnan(x) OR isinf(x))), false) AS rejected
  FROM api_activities
),
api_mapped AS (
  SELECT athlete_id, id AS activity_id,
    nullif(coalesce(name, 'Unnamed'), '') AS activity_name, nullif(coalesce(type, 'Run'), '') AS activity_type,
    nullif(coalesce(sport_type, 'Run'), '') AS sport_type, start_ts AS start_date, start_local_ts AS start_date_local,
    nullif(timezone, '') AS timezone, coalesce(distance, 0.0) AS distance, coalesce(moving_time, 0) AS moving_time,
    coalesce(elapsed_time, 0) AS elapsed_time, coalesce(total_elevation_gain, 0.0) AS total_elevation_gain,
    coalesce(average_speed, 0.0) AS average_speed, coalesce(max_speed, 0.0) AS max_speed,
    average_heartrate, max_heartrate, elev_high, elev_low,
    coalesce(start_latlng, []::DOUBLE[]) AS start_latlng, coalesce(end_latlng, []::DOUBLE[]) AS end_latlng,
    coalesce(achievement_count, 0) AS achievement_count, coalesce(kudos_count, 0) AS kudos_count,
    suffer_score, average_cadence, average_watts, weighted_average_watts, kilojoules, device_watts,
    coalesce(has_heartrate, false) AS has_heartrate, max_watts, nullif(device_name, '') AS device_name, workout_type,
    'oauth' AS source, CAST(NULL AS DOUBLE) AS age, fetched_at, type AS raw_type, start_ts AS raw_start, rejected
  FROM api_flagged
),
api_store AS (
  SELECT * EXCLUDE (fetched_at, raw_type, raw_start, rejected) FROM api_mapped
  WHERE raw_type = 'Run' AND raw_start > TIMESTAMP '2024-12-26 00:00:00' - INTERVAL 365 DAY AND NOT rejected
  QUALIFY row_number() OVER (PARTITION BY athlete_id, activity_id ORDER BY fetched_at DESC) = 1
)
