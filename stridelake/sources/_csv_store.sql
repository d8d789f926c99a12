-- CSV athletes' rows: decoded uploads with valid names, 14-field lines with integer ids, latest upload per key.
csv_decoded AS (
  SELECT upload_id, uploaded_at, 'csv_' || lower(trim(athlete_name)) AS athlete_id,
    coalesce(regexp_full_match(lower(trim(athlete_name)), '[a-z]+'), false) AS name_ok,
    decode(from_base64(csv_data)) AS raw_text
  FROM csv_uploads
),
csv_records AS (
  SELECT upload_id, uploaded_at, athlete_id,
    list_filter(regexp_extract_all(CASE WHEN starts_with(raw_text, chr(65279)) THEN substr(raw_text, 2) ELSE raw_text END,
                                   '((?:"(?:[^"]|"")*"|[^"\r\n]|")*)(?:\r?\n|\r|$)', 1),
                lambda r: trim(r) <> '') AS recs
  FROM csv_decoded WHERE name_ok
),
csv_lines AS (
  SELECT upload_id, uploaded_at, athlete_id,
    list_transform(regexp_extract_all(',' || recs[1], ',("(?:[^"]|"")*"|[^,]*)', 1), lambda h: trim(h)) AS header,
    unnest(recs[2:]) AS rec, generate_subscripts(recs[2:], 1) AS line
  FROM csv_records
),
csv_fields AS (
  SELECT upload_id, uploaded_at, athlete_id, header, line,
    list_transform(regexp_extract_all(',' || rec, ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                     THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
  FROM csv_lines
),
csv_cells AS (
  SELECT upload_id, uploaded_at, athlete_id, line, len(fields) AS n_fields,
    fields[list_position(header, 'activity_id')] AS c_id, fields[list_position(header, 'activity_name')] AS c_name,
    fields[list_position(header, 'activity_type')] AS c_type, fields[list_position(header, 'start_date_local')] AS c_start,
    fields[list_position(header, 'distance')] AS c_distance, fields[list_position(header, 'moving_time')] AS c_moving,
    fields[list_position(header, 'elapsed_time')] AS c_elapsed, fields[list_position(header, 'total_elevation_gain')] AS c_gain,
    fields[list_position(header, 'average_speed')] AS c_speed, fields[list_position(header, 'max_speed')] AS c_max_speed,
    fields[list_position(header, 'average_heartrate')] AS c_hr, fields[list_position(header, 'max_heartrate')] AS c_max_hr,
    fields[list_position(header, 'average_cadence')] AS c_cadence, fields[list_position(header, 'age')] AS c_age
  FROM csv_fields
),
csv_typed AS (
  SELECT athlete_id,
    CASE WHEN regexp_full_match(trim(c_id), '-?\d+') THEN CAST(trim(c_id) AS BIGINT) END AS activity_id,
    c_name AS activity_name, c_type AS activity_type,
    CASE WHEN regexp_full_match(c_start, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(c_start AS TIMESTAMP) END AS start_date_local,
    try_cast(trim(c_distance) AS DOUBLE) AS distance,
    CASE WHEN regexp_full_match(trim(c_moving), '-?\d+') THEN CAST(trim(c_moving) AS BIGINT) END AS moving_time,
    CASE WHEN regexp_full_match(trim(c_elapsed), '-?\d+') THEN CAST(trim(c_elapsed) AS BIGINT) END AS elapsed_time,
    try_cast(trim(c_gain) AS DOUBLE) AS total_elevation_gain, try_cast(trim(c_speed) AS DOUBLE) AS average_speed,
    try_cast(trim(c_max_speed) AS DOUBLE) AS max_speed, try_cast(trim(c_hr) AS DOUBLE) AS average_heartrate,
    try_cast(trim(c_max_hr) AS DOUBLE) AS max_heartrate, try_cast(trim(c_cadence) AS DOUBLE) AS average_cadence,
    try_cast(trim(c_age) AS DOUBLE) AS age, uploaded_at, upload_id, line, n_fields
  FROM csv_cells
),
csv_store AS (
  SELECT athlete_id, activity_id, activity_name, activity_type, CAST(NULL AS VARCHAR) AS sport_type,
    CAST(NULL AS TIMESTAMP) AS start_date, start_date_local, CAST(NULL AS VARCHAR) AS timezone,
    distance, moving_time, elapsed_time, total_elevation_gain, average_speed, max_speed,
    average_heartrate, max_heartrate, CAST(NULL AS DOUBLE) AS elev_high, CAST(NULL AS DOUBLE) AS elev_low,
    CAST(NULL AS DOUBLE[]) AS start_latlng, CAST(NULL AS DOUBLE[]) AS end_latlng,
    CAST(NULL AS BIGINT) AS achievement_count, CAST(NULL AS BIGINT) AS kudos_count, CAST(NULL AS DOUBLE) AS suffer_score,
    average_cadence, CAST(NULL AS DOUBLE) AS average_watts, CAST(NULL AS DOUBLE) AS weighted_average_watts,
    CAST(NULL AS DOUBLE) AS kilojoules, CAST(NULL AS BOOLEAN) AS device_watts, CAST(NULL AS BOOLEAN) AS has_heartrate,
    CAST(NULL AS DOUBLE) AS max_watts, CAST(NULL AS VARCHAR) AS device_name, CAST(NULL AS BIGINT) AS workout_type,
    'csv' AS source, age
  FROM csv_typed
  WHERE n_fields = 14 AND activity_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY athlete_id, activity_id ORDER BY uploaded_at DESC, upload_id DESC, line ASC) = 1
)
