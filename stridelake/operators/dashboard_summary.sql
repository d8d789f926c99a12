-- uses: _processed
SELECT athlete_id, count(*) AS total_activities,
  round_even(coalesce(sum(distance), 0) / 1000.0, 2) AS total_distance_km,
  round_even(coalesce(sum(moving_time), 0) / 3600.0, 2) AS total_time_hours,
  round_even(coalesce(sum(total_elevation_gain), 0), 2) AS total_elevation_m,
  coalesce(round_even(avg(nullif(average_heartrate, 0)), 1), 0.0) AS avg_heartrate_bpm,
  coalesce(round_even(avg(nullif(pace_min_per_km, 0)), 2), 0.0) AS avg_pace_min_per_km,
  round_even(coalesce(sum(distance), 0) / 1000.0 / count(*), 2) AS avg_distance_per_run_km
FROM processed GROUP BY athlete_id
