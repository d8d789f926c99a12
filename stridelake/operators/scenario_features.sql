-- uses: _requests
typical AS (
  SELECT athlete_id, effort, max_hr, median(day_of_week) AS dow, median(hour_of_day) AS hod FROM selected GROUP BY ALL
),
th AS (
  SELECT athlete_id, effort, max_hr, CASE WHEN count(*) FILTER (WHERE hr > 0.85 * max_hr) >= 5
    THEN median(pace_min_per_km) FILTER (WHERE hr > 0.85 * max_hr) ELSE median(pace_min_per_km) END AS th
  FROM selected GROUP BY ALL
),
complete AS (
  SELECT s.athlete_id, s.effort, s.max_hr FROM selected s JOIN th t USING (athlete_id, effort, max_hr)
  WHERE s.distance IS NOT NULL AND s.total_elevation_gain IS NOT NULL AND s.elevation_per_km IS NOT NULL
    AND s.day_of_week IS NOT NULL AND s.hour_of_day IS NOT NULL AND s.recency_weight IS NOT NULL
    AND s.max_hr > 0 AND s.pace_min_per_km > 0 AND t.th IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 10
),
g AS (
  SELECT v.*, (CASE v.terrain WHEN 'flat' THEN 15.0 WHEN 'rolling' THEN 60.0 ELSE 150.0 END) * v.distance_km / 10.0 AS gain
  FROM validated v JOIN complete c USING (athlete_id, effort, max_hr) WHERE v.error IS NULL
)
SELECT g.request_id, g.distance_km * 1000.0 AS distance, g.gain AS total_elevation_gain,
  g.gain / greatest(g.distance_km, 0.000001) AS elevation_per_km, CAST(t.dow AS DOUBLE) AS day_of_week,
  CAST(t.hod AS DOUBLE) AS hour_of_day, 1.0 AS recency_weight,
  CASE g.effort WHEN 'easy' THEN 0.62 WHEN 'moderate' THEN 0.72 WHEN 'tempo' THEN 0.82 WHEN 'hard' THEN 0.90 ELSE 0.96 END AS effort_score
FROM g LEFT JOIN typical t USING (athlete_id, effort, max_hr)
