-- uses: _activities
SELECT * REPLACE (CASE WHEN starts_with(athlete_id, 'csv_') THEN 'csv' ELSE 'oauth' END AS source)
FROM activities WHERE athlete_id IN (SELECT athlete_id FROM athlete_settings)
