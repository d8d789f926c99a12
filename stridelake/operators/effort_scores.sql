-- uses: _metrics
scored AS (
  SELECT m.athlete_id, m.activity_id,
    bool_or(m.average_heartrate IS NOT NULL) OVER (PARTITION BY m.athlete_id) AS has_hr,
    CASE WHEN m.average_heartrate IS NOT NULL AND h.max_hr > 0 THEN least(greatest(m.average_heartrate / h.max_hr, 0.5), 1.0) END AS hr_raw,
    CASE WHEN m.pace_min_per_km > 0 AND t.threshold IS NOT NULL THEN least(greatest(t.threshold / m.pace_min_per_km, 0.5), 1.2) END AS pace_effort
  FROM metrics m JOIN max_hr h USING (athlete_id) JOIN threshold t USING (athlete_id)
)
SELECT athlete_id, activity_id,
  CASE WHEN has_hr THEN hr_raw ELSE 0.75 END AS hr_effort, pace_effort,
  CASE WHEN has_hr AND hr_raw IS NOT NULL AND pace_effort IS NOT NULL
         THEN least(greatest(0.6 * hr_raw + 0.4 * pace_effort, 0.5), 1.0)
       WHEN NOT has_hr AND pace_effort IS NOT NULL THEN least(greatest(pace_effort, 0.5), 1.0) END AS effort_score
FROM scored
