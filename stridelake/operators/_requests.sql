-- uses: _processed
-- Validated prediction requests and their model keys.
req AS (
  SELECT *, try_cast(trim(distance_km) AS DOUBLE) AS d, try_cast(trim(max_hr) AS DOUBLE) AS h,
    lower(effort) AS e, lower(terrain) AS t FROM predict_requests
),
req_flags AS (
  SELECT *, coalesce(isfinite(d), false) AND coalesce(isfinite(h), false) AS numeric,
    athlete_id IN (SELECT DISTINCT athlete_id FROM processed) AS has_data
  FROM req
),
validated AS (
  SELECT request_id, athlete_id, CASE WHEN numeric THEN d END AS distance_km, e AS effort, t AS terrain,
    CASE WHEN numeric THEN h END AS max_hr,
    CASE WHEN athlete_id IS NULL OR athlete_id = '' OR distance_km IS NULL OR distance_km = '' OR effort IS NULL OR effort = ''
              OR terrain IS NULL OR terrain = '' OR max_hr IS NULL OR max_hr = '' THEN 'missing'
         WHEN NOT numeric THEN 'not_numeric'
         WHEN NOT (h BETWEEN 180 AND 210) THEN 'max_hr_range'
         WHEN NOT (d BETWEEN 1 AND 100) THEN 'distance_range'
         WHEN e NOT IN ('easy', 'moderate', 'tempo', 'hard', 'race') THEN 'effort'
         WHEN t NOT IN ('flat', 'rolling', 'hilly') THEN 'terrain'
         WHEN NOT coalesce(has_data, false) THEN 'no_data' END AS error
  FROM req_flags
),
model_keys AS (SELECT DISTINCT athlete_id, effort, max_hr FROM validated WHERE error IS NULL),
key_rows AS (
  SELECT k.athlete_id, k.effort, k.max_hr, p.*  EXCLUDE (athlete_id, max_heartrate),
    CASE WHEN hh.has_hr THEN p.average_heartrate ELSE 0.72 * k.max_hr END AS hr
  FROM model_keys k
  JOIN (SELECT athlete_id, bool_or(average_heartrate IS NOT NULL) AS has_hr FROM processed GROUP BY athlete_id) hh USING (athlete_id)
  JOIN processed p USING (athlete_id)
),
zoned AS (
  SELECT *, CASE WHEN hr <= 0 THEN NULL WHEN hr / max_hr < 0.6 THEN 'z1' WHEN hr / max_hr < 0.7 THEN 'z2'
                 WHEN hr / max_hr < 0.8 THEN 'z3' WHEN hr / max_hr < 0.9 THEN 'z4' ELSE 'z5' END AS hr_zone
  FROM key_rows WHERE hr IS NOT NULL AND pace_min_per_km IS NOT NULL
),
zone_flags AS (
  SELECT *, coalesce(list_contains(CASE effort WHEN 'easy' THEN ['z1', 'z2'] WHEN 'moderate' THEN ['z2', 'z3']
                                   WHEN 'tempo' THEN ['z3', 'z4'] WHEN 'hard' THEN ['z4', 'z5'] ELSE ['z5'] END, hr_zone), false) AS in_t
  FROM zoned
),
zone_counts AS (
  SELECT *, in_t OR coalesce(hr_zone IN ('z2', 'z3', 'z4'), false) AS in_r,
    count(*) FILTER (WHERE in_t) OVER (PARTITION BY athlete_id, effort, max_hr) AS nt,
    count(*) FILTER (WHERE in_t OR coalesce(hr_zone IN ('z2', 'z3', 'z4'), false)) OVER (PARTITION BY athlete_id, effort, max_hr) AS nr
  FROM zone_flags
),
selected AS (
  SELECT *, CASE WHEN nt >= 10 THEN 'target' WHEN nr >= 10 THEN 'relaxed' ELSE 'all' END AS tier FROM zone_counts
  WHERE (nt >= 10 AND in_t) OR (nt < 10 AND nr >= 10 AND in_r) OR (nt < 10 AND nr < 10)
)
