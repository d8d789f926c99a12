-- uses: _processed
SELECT athlete_id, activity_id, start_date_local,
  CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY start_date_local DESC NULLS LAST, activity_id ASC) AS INTEGER) AS position,
  count(*) OVER (PARTITION BY athlete_id) AS activities_count
FROM processed
