-- uses: _stats, _personal
recs AS (
  SELECT athlete_id, list({'distance_label': distance_label, 'distance_meters': distance_meters, 'time': time,
                           'pace': pace, 'date': date, 'basis': basis} ORDER BY ord) AS records
  FROM personal GROUP BY athlete_id
)
SELECT s.*, r.records FROM stats s LEFT JOIN recs r USING (athlete_id) WHERE starts_with(s.athlete_id, 'csv_')
