-- uses: _activities
SELECT athlete_id, activity_id, CAST(isodow(start_date_local) - 1 AS INTEGER) AS day_of_week,
  CAST(hour(start_date_local) AS INTEGER) AS hour_of_day,
  CASE WHEN isodow(start_date_local) >= 6 THEN 1 ELSE 0 END AS is_weekend,
  CAST(month(start_date_local) AS INTEGER) AS month, CAST(weekofyear(start_date_local) AS INTEGER) AS week_of_year
FROM activities
