-- uses: _metrics
SELECT athlete_id, activity_id, distance, moving_time, pace_min_per_km, average_heartrate FROM metrics
WHERE moving_time >= 60 AND pace_min_per_km BETWEEN 2 AND 12 AND distance BETWEEN 500 AND 150000
  AND (average_heartrate IS NULL OR average_heartrate BETWEEN 60 AND 220)
