-- uses: _activities
-- Activities with run metrics and recency, as the per-run operators read them.
metrics AS (
  SELECT *,
    CASE WHEN average_speed > 0 THEN 1000.0 / (average_speed * 60) END AS pace_min_per_km,
    CASE WHEN distance > 0 THEN total_elevation_gain * 1000.0 / distance END AS elevation_per_km,
    CASE WHEN moving_time > 0 THEN (distance / 1000.0) / (moving_time / 3600.0) END AS moving_efficiency,
    CASE WHEN moving_time > 0 THEN elapsed_time::DOUBLE / moving_time END AS rest_ratio,
    start_date_local AS activity_date,
    CAST(floor((epoch_us(TIMESTAMP '2024-12-26 00:00:00') - epoch_us(start_date_local)) / 86400000000.0) AS BIGINT) AS days_ago
  FROM activities
),
settings AS (
  SELECT athlete_id, max_hr FROM athlete_settings
  QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY updated_at DESC, setting_id DESC) = 1
),
max_hr AS (
  SELECT a.athlete_id, coalesce(s.max_hr, 220 - median(a.age), 190.0) AS max_hr,
    CASE WHEN s.max_hr IS NOT NULL THEN 'supplied' WHEN median(a.age) IS NOT NULL THEN 'age' ELSE 'default' END AS max_hr_source
  FROM activities a LEFT JOIN settings s USING (athlete_id)
  GROUP BY a.athlete_id, s.max_hr
),
fast_flags AS (
  SELECT m.*, h.max_hr,
    coalesce(m.activity_date >= TIMESTAMP '2024-12-26 00:00:00' - INTERVAL 60 DAY, false) AS candidate,
    bool_or(m.average_heartrate IS NOT NULL) OVER (PARTITION BY m.athlete_id) AS has_hr
  FROM metrics m JOIN max_hr h USING (athlete_id)
),
fast_ranked AS (
  SELECT *,
    count(*) FILTER (WHERE candidate) OVER (PARTITION BY athlete_id) AS n_candidates,
    CASE WHEN candidate AND pace_min_per_km IS NOT NULL THEN
      row_number() OVER (PARTITION BY athlete_id, candidate AND pace_min_per_km IS NOT NULL ORDER BY pace_min_per_km, activity_id) END AS quick_rank
  FROM fast_flags
),
fast AS (
  SELECT *, CASE WHEN has_hr THEN coalesce(candidate AND average_heartrate > 0.85 * max_hr, false)
                 ELSE coalesce(quick_rank <= greatest(5, floor(n_candidates / 10)), false) END AS is_fast
  FROM fast_ranked
),
threshold AS (
  SELECT athlete_id,
    CASE WHEN count(*) FILTER (WHERE is_fast) >= 5 THEN median(pace_min_per_km) FILTER (WHERE is_fast)
         ELSE median(pace_min_per_km) END AS threshold,
    count(*) FILTER (WHERE is_fast) AS fast_runs,
    CASE WHEN count(*) FILTER (WHERE is_fast) >= 5 THEN 'fast' ELSE 'all' END AS basis
  FROM fast GROUP BY athlete_id
)
