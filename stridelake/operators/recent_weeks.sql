-- uses: _weekly
SELECT athlete_id, CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY week_start) AS INTEGER) AS pos, week_start,
  round_even(distance_km, 1) AS distance_km, round_even(time_s / 3600.0, 1) AS time_hours
FROM load_ranked WHERE rn <= 4
