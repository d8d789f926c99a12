-- uses: _api_store
-- Trend series input: distance and pace of saved API runs that pass cleaning, last 12 weeks.
vol_runs AS (
  SELECT *, CASE WHEN average_speed > 0 THEN 1000.0 / (average_speed * 60) END AS pace_min_per_km FROM api_store
),
vol_clean AS (
  SELECT * FROM vol_runs WHERE moving_time >= 60 AND pace_min_per_km BETWEEN 2 AND 12 AND distance BETWEEN 500 AND 150000
    AND (average_heartrate IS NULL OR average_heartrate BETWEEN 60 AND 220)
),
vol_weeks AS (
  SELECT athlete_id, CAST(date_trunc('week', coalesce(start_date_local, start_date)) AS DATE) AS week_start,
    sum(coalesce(distance, 0)) AS d, sum(coalesce(moving_time, 0)) AS t
  FROM vol_clean WHERE coalesce(start_date_local, start_date) >= TIMESTAMP '2024-12-26 00:00:00' - INTERVAL 84 DAY
  GROUP BY ALL
),
trend_series_in AS (
  SELECT athlete_id, week_start, m.metric AS metric, m.value AS value FROM (
    SELECT athlete_id, week_start, unnest([{'metric': 'distance', 'value': CASE WHEN d > 0 THEN d / 1000.0 END},
                                           {'metric': 'pace', 'value': CASE WHEN t > 0 AND d > 0 THEN t / (d / 1000.0) END}]) AS m
    FROM vol_weeks)
)
