-- uses: _trend_in_volume
SELECT athlete_id, CAST(date_trunc('week', coalesce(start_date_local, start_date)) AS DATE) AS week_start,
  count(*) AS runs, sum(coalesce(distance, 0)) / 1000.0 AS distance_km, CAST(sum(coalesce(moving_time, 0)) AS DOUBLE) AS moving_time_s,
  CASE WHEN sum(coalesce(moving_time, 0)) > 0 AND sum(coalesce(distance, 0)) > 0
       THEN sum(coalesce(moving_time, 0)) / (sum(coalesce(distance, 0)) / 1000.0) END AS pace_s_per_km
FROM vol_clean WHERE coalesce(start_date_local, start_date) IS NOT NULL
GROUP BY ALL
