-- uses: _requests
nohr AS (SELECT athlete_id FROM processed GROUP BY athlete_id HAVING NOT bool_or(average_heartrate IS NOT NULL)),
pace_rows AS (
  SELECT k.athlete_id, k.effort, k.max_hr, p.activity_id, p.pace_min_per_km
  FROM model_keys k JOIN nohr USING (athlete_id) JOIN processed p USING (athlete_id)
  WHERE p.pace_min_per_km IS NOT NULL
),
pace_med AS (SELECT athlete_id, effort, max_hr, median(pace_min_per_km) AS m FROM pace_rows GROUP BY ALL),
pace_fast AS (
  SELECT r.*, r.pace_min_per_km <= 1.2 * m.m AS fast FROM pace_rows r JOIN pace_med m USING (athlete_id, effort, max_hr)
),
pace_counts AS (SELECT *, count(*) FILTER (WHERE fast) OVER (PARTITION BY athlete_id, effort, max_hr) AS nf FROM pace_fast)
SELECT athlete_id, effort, max_hr, activity_id, CASE WHEN nf >= 10 THEN 'fast' ELSE 'all' END AS tier
FROM pace_counts WHERE nf < 10 OR fast
