WITH e AS (
  SELECT athlete_id, id, start_date, start_date_local, fetched_at, unnest(best_efforts) AS e FROM activity_details
), rows AS (
  SELECT athlete_id, e.name || '#' || CAST(id AS VARCHAR) || '#' || CAST(CAST(trunc(e.distance) AS BIGINT) AS VARCHAR) AS effort_key,
    e.name AS effort_name, e.distance AS distance, e.elapsed_time AS elapsed_time, id AS activity_id,
    CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?')
         THEN try_cast(regexp_replace(start_date, 'Z$', '') AS TIMESTAMP) END AS start_date,
    CASE WHEN regexp_full_match(start_date_local, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?')
         THEN try_cast(regexp_replace(start_date_local, 'Z$', '') AS TIMESTAMP) END AS start_date_local,
    fetched_at
  FROM e WHERE e.name IS NOT NULL AND e.name <> '' AND e.elapsed_time IS NOT NULL AND e.distance IS NOT NULL
)
SELECT athlete_id, effort_key, effort_name, distance, elapsed_time, activity_id, start_date, start_date_local, 'oauth' AS source
FROM rows
QUALIFY row_number() OVER (PARTITION BY athlete_id, effort_key ORDER BY fetched_at DESC, elapsed_time ASC) = 1
