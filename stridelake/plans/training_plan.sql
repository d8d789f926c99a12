-- uses: _sessions
sess AS (
  SELECT athlete_id, list({'date': date, 'day': day, 'type': type, 'intensity': intensity,
                           'planned_distance_km': planned_distance_km} ORDER BY date) AS sessions
  FROM sessions GROUP BY athlete_id
),
recent AS (
  SELECT athlete_id, list({'week_start': week_start, 'distance_km': round_even(distance_km, 1),
                           'time_hours': round_even(time_s / 3600.0, 1)} ORDER BY week_start) AS recent_weeks
  FROM load_ranked WHERE rn <= 4 GROUP BY athlete_id
)
SELECT l.athlete_id, DATE '2024-12-30' AS plan_week_start, round_even(l.base_km, 1) AS base_week_distance_km,
  t.target_km AS target_week_distance_km, round_even(l.acute_km, 1) AS last_week_distance_km,
  round_even(l.chronic_km, 1) AS chronic_distance_6w_km, round_even(l.ratio, 2) AS acute_chronic_ratio,
  round_even(l.avg_run_days, 2) AS avg_run_days_per_week, p.planned_run_days, s.sessions, r.recent_weeks
FROM load_final l JOIN target_final t USING (athlete_id) JOIN pattern_final p USING (athlete_id)
  JOIN sess s USING (athlete_id) JOIN recent r USING (athlete_id)
