-- uses: _processed
SELECT p.athlete_id, p.activity_id,
  CASE WHEN p.average_heartrate IS NULL OR p.average_heartrate <= 0 THEN NULL
       WHEN p.average_heartrate / h.max_hr < 0.6 THEN 'z1' WHEN p.average_heartrate / h.max_hr < 0.7 THEN 'z2'
       WHEN p.average_heartrate / h.max_hr < 0.8 THEN 'z3' WHEN p.average_heartrate / h.max_hr < 0.9 THEN 'z4' ELSE 'z5' END AS hr_zone
FROM processed p JOIN max_hr h USING (athlete_id)
