-- uses: _adherence, _progression
SELECT a.athlete_id, a.week_start,
  (SELECT count(*) FROM processed p WHERE p.athlete_id = a.athlete_id
     AND CAST(coalesce(p.start_date_local, p.start_date) AS DATE) BETWEEN DATE '2024-12-16' AND DATE '2024-12-22') AS runs,
  a.actual_km AS distance_km, coalesce(l.distance_km, 0) AS previous_km, a.target_km, a.adherence,
  coalesce(r.records, []) AS records
FROM adherence a
LEFT JOIN weekly_load l ON l.athlete_id = a.athlete_id AND l.week_start = DATE '2024-12-09'
LEFT JOIN (
  SELECT g.athlete_id, list({'label': g.label, 'record_no': g.record_no, 'time_seconds': g.time_seconds,
                             'improvement_seconds': g.improvement_seconds} ORDER BY t.ord, g.record_no) AS records
  FROM progression g JOIN rec_targets t USING (label)
  WHERE CAST(g.start_date_local AS DATE) BETWEEN DATE '2024-12-16' AND DATE '2024-12-22'
  GROUP BY g.athlete_id
) r ON r.athlete_id = a.athlete_id
WHERE a.week_start = DATE '2024-12-16'
