-- uses: _requests
th AS (
  SELECT athlete_id, effort, max_hr,
    CASE WHEN count(*) FILTER (WHERE hr > 0.85 * max_hr) >= 5 THEN median(pace_min_per_km) FILTER (WHERE hr > 0.85 * max_hr)
         ELSE median(pace_min_per_km) END AS th
  FROM selected GROUP BY ALL
),
scored AS (
  SELECT s.*, CASE WHEN s.max_hr > 0 THEN least(greatest(s.hr / s.max_hr, 0.5), 1.0) END AS he,
    CASE WHEN s.pace_min_per_km > 0 AND t.th IS NOT NULL THEN least(greatest(t.th / s.pace_min_per_km, 0.5), 1.2) END AS pe
  FROM selected s JOIN th t USING (athlete_id, effort, max_hr)
),
m AS (
  SELECT athlete_id, effort, max_hr, activity_id, CAST(distance AS DOUBLE) AS distance,
    CAST(total_elevation_gain AS DOUBLE) AS total_elevation_gain, CAST(elevation_per_km AS DOUBLE) AS elevation_per_km,
    CAST(day_of_week AS DOUBLE) AS day_of_week, CAST(hour_of_day AS DOUBLE) AS hour_of_day,
    CAST(recency_weight AS DOUBLE) AS recency_weight,
    CASE WHEN he IS NOT NULL AND pe IS NOT NULL THEN least(greatest(0.6 * he + 0.4 * pe, 0.5), 1.0) END AS effort_score,
    CAST(pace_min_per_km AS DOUBLE) AS pace_min_per_km
  FROM scored
),
complete AS (
  SELECT * FROM m WHERE distance IS NOT NULL AND total_elevation_gain IS NOT NULL AND elevation_per_km IS NOT NULL
    AND day_of_week IS NOT NULL AND hour_of_day IS NOT NULL AND recency_weight IS NOT NULL AND effort_score IS NOT NULL
    AND pace_min_per_km IS NOT NULL
)
SELECT * FROM complete
QUALIFY count(*) OVER (PARTITION BY athlete_id, effort, max_hr) >= 10
