-- uses: _activities
flagged AS (
  SELECT athlete_id, activity_id,
    CASE WHEN starts_with(athlete_id, 'csv_') AND activity_id <> min(activity_id) OVER (PARTITION BY athlete_id, start_date_local, distance)
         THEN 1 ELSE 0 END AS dup
  FROM activities
)
SELECT athlete_id, count(*) AS rows_before, sum(dup) AS duplicates_removed, count(*) - sum(dup) AS rows_after
FROM flagged GROUP BY athlete_id
