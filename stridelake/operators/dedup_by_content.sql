-- uses: _csv_store
SELECT athlete_id, activity_id, start_date_local, distance FROM csv_store
QUALIFY row_number() OVER (PARTITION BY athlete_id, start_date_local, distance ORDER BY activity_id) = 1
