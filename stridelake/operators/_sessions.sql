-- uses: _weekly
-- The seven planned sessions of the week after as_of.
tmpl AS (
  SELECT * FROM (VALUES
    (0, 'Monday', 'Rest', 'Off', 0.0),
    (1, 'Tuesday', 'Intervals', 'Z4', 0.20),
    (2, 'Wednesday', 'Easy Run', 'Z2', 0.15),
    (3, 'Thursday', 'Tempo Run', 'Z3–Z4', 0.20),
    (4, 'Friday', 'Rest / Cross-training', 'Off/Z1', 0.0),
    (5, 'Saturday', 'Long Run', 'Z2', 0.30),
    (6, 'Sunday', 'Recovery Run', 'Z1–Z2', 0.15)) t(off, day, type, intensity, share)
),
plan_in AS (SELECT t.athlete_id, t.target_km, p.run_days FROM target_final t JOIN pattern_final p USING (athlete_id)),
plan_total AS (
  SELECT j.athlete_id, sum(m.share) FILTER (WHERE list_contains(j.run_days, m.day) AND m.share > 0) AS total
  FROM plan_in j CROSS JOIN tmpl m GROUP BY j.athlete_id
),
sessions AS (
  SELECT j.athlete_id, CAST(DATE '2024-12-30' + m.off AS DATE) AS date, m.day, m.type, m.intensity,
    CASE WHEN list_contains(j.run_days, m.day) AND m.share > 0 AND pt.total > 0
         THEN round_even(j.target_km * m.share / pt.total, 1) ELSE 0.0 END AS planned_distance_km,
    CASE WHEN planned_distance_km > 0 THEN printf('%.1f km in zone %s', planned_distance_km, m.intensity)
         ELSE 'No run planned' END AS description
  FROM plan_in j CROSS JOIN tmpl m JOIN plan_total pt USING (athlete_id)
)
