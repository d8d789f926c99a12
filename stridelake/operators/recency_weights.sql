-- uses: _metrics
SELECT athlete_id, activity_id, activity_date, days_ago,
  CASE WHEN days_ago <= 30 THEN 1.0 WHEN days_ago <= 90 THEN 0.8 WHEN days_ago <= 180 THEN 0.5 ELSE 0.3 END AS recency_weight
FROM metrics
