-- uses: _processed
-- Stored efforts (API efforts of saved runs and CSV band efforts) mapped to standard labels.
rec_api AS (
  SELECT athlete_id, effort_key, effort_name, distance, elapsed_time, activity_id, start_date_local FROM (
    SELECT athlete_id, e.name || '#' || CAST(id AS VARCHAR) || '#' || CAST(CAST(trunc(e.distance) AS BIGINT) AS VARCHAR) AS effort_key,
      e.name AS effort_name, e.distance AS distance, e.elapsed_time AS elapsed_time, id AS activity_id,
      CASE WHEN regexp_full_match(start_date_local, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?')
           THEN try_cast(regexp_replace(start_date_local, 'Z$', '') AS TIMESTAMP) END AS start_date_local, fetched_at
    FROM (SELECT athlete_id, id, start_date_local, fetched_at, unnest(best_efforts) AS e FROM activity_details)
    WHERE e.name IS NOT NULL AND e.name <> '' AND e.elapsed_time IS NOT NULL AND e.distance IS NOT NULL)
  WHERE (athlete_id, activity_id) IN (SELECT (athlete_id, activity_id) FROM api_store)
  QUALIFY row_number() OVER (PARTITION BY athlete_id, effort_key ORDER BY fetched_at DESC, elapsed_time ASC) = 1
),
rec_targets AS (
  SELECT * FROM (VALUES ('400m', 400.0, 400.0, 400, 0), ('1K', 1000.0, 1000.0, 1000, 1), ('5K', 5000.0, 5000.0, 5000, 2),
                        ('10K', 10000.0, 10000.0, 10000, 3), ('Half Marathon', 21097.5, 21097.0, 21097, 4),
                        ('Marathon', 42195.0, 42195.0, 42195, 5)) t(label, band_target, proj_target, nominal, ord)
),
band AS (
  SELECT p.athlete_id, t.label AS effort_name, p.distance, p.elapsed_time, CAST(p.moving_time AS DOUBLE) AS moving_time,
    p.start_date_local, 'Best ' || t.label AS name,
    round_even((p.elapsed_time / 60.0) / (p.distance / 1000.0), 2) AS pace_min_per_km
  FROM processed p JOIN rec_targets t
    ON p.distance >= t.band_target * 0.95 AND p.distance <= t.band_target * 1.05
  WHERE starts_with(p.athlete_id, 'csv_') AND p.elapsed_time > 0
  QUALIFY row_number() OVER (PARTITION BY p.athlete_id, t.label ORDER BY p.elapsed_time, p.start_date_local ASC NULLS LAST, p.activity_id) = 1
),
rec_stored AS (
  SELECT athlete_id, effort_key, 'oauth' AS source, effort_name, elapsed_time, distance, activity_id, start_date_local FROM rec_api
  UNION ALL
  SELECT athlete_id, effort_name, 'csv', effort_name, elapsed_time, distance, CAST(NULL AS BIGINT), start_date_local FROM band
),
canonical AS (
  SELECT athlete_id, effort_key, source,
    CASE WHEN effort_name = '400m' THEN '400m' WHEN effort_name IN ('1k', '1K', '1 km') THEN '1K'
         WHEN effort_name IN ('5k', '5K', '5 km') THEN '5K' WHEN effort_name IN ('10k', '10K', '10 km') THEN '10K'
         WHEN effort_name IN ('Half-Marathon', 'Half Marathon') THEN 'Half Marathon' WHEN effort_name = 'Marathon' THEN 'Marathon' END AS label,
    effort_name, elapsed_time, distance,
    CASE WHEN distance IS NOT NULL AND distance <> 0 THEN (elapsed_time / 60.0) / (distance / 1000.0) END AS pace_min_per_km,
    activity_id, start_date_local
  FROM rec_stored
  WHERE effort_name IN ('400m', '1k', '1K', '1 km', '5k', '5K', '5 km', '10k', '10K', '10 km', 'Half-Marathon', 'Half Marathon', 'Marathon')
),
recorded AS (
  SELECT athlete_id, label, effort_key, elapsed_time, CAST(trunc(distance) AS BIGINT) AS distance_meters,
    CASE WHEN CAST(trunc(distance) AS BIGINT) <> 0 THEN (elapsed_time / 60.0) / (CAST(trunc(distance) AS BIGINT) / 1000.0) END AS pace_min_per_km,
    activity_id, start_date_local
  FROM canonical WHERE elapsed_time IS NOT NULL AND distance IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY athlete_id, label ORDER BY elapsed_time, effort_key) = 1
),
projected AS (
  SELECT p.athlete_id, t.label, p.activity_id, p.moving_time / p.distance * t.proj_target AS time_seconds,
    (p.moving_time / p.distance * t.proj_target / 60.0) / (t.proj_target / 1000.0) AS pace_min_per_km,
    CAST(floor(p.distance) AS BIGINT) AS distance_meters, CAST(p.start_date_local AS DATE) AS activity_date
  FROM processed p JOIN rec_targets t ON p.distance >= t.proj_target
  WHERE p.distance IS NOT NULL AND p.moving_time IS NOT NULL AND p.distance > 0
  QUALIFY row_number() OVER (PARTITION BY p.athlete_id, t.label ORDER BY p.moving_time / p.distance, p.start_date_local ASC NULLS LAST, p.activity_id) = 1
),
names AS (
  SELECT a.athlete_id, coalesce(nullif(l.display_name, ''), regexp_replace(a.athlete_id, '^csv_', '')) AS athlete_name
  FROM (SELECT DISTINCT athlete_id FROM activities) a
  LEFT JOIN (SELECT athlete_id, display_name FROM name_overrides
             QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY set_at DESC, display_name DESC NULLS LAST) = 1) l USING (athlete_id)
),
efforts AS (
  SELECT c.label, c.athlete_id, coalesce(n.athlete_name, regexp_replace(c.athlete_id, '^csv_', '')) AS athlete_name, c.source,
    c.effort_key, CAST(c.elapsed_time AS DOUBLE) AS time_seconds,
    round_even((c.elapsed_time / 60.0) / (c.distance / 1000.0), 2) AS pace_min_per_km, c.start_date_local
  FROM canonical c LEFT JOIN names n USING (athlete_id)
  WHERE c.elapsed_time IS NOT NULL AND c.elapsed_time <> 0 AND c.distance IS NOT NULL AND c.distance <> 0
),
board AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY label ORDER BY time_seconds, CASE WHEN source = 'oauth' THEN 0 ELSE 1 END, athlete_id, effort_key) AS INTEGER) AS rank
  FROM efforts QUALIFY rank <= 5
)
