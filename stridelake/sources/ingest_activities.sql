-- uses: _api_store
SELECT * EXCLUDE (fetched_at, raw_type, raw_start, rejected) FROM api_mapped
WHERE NOT rejected
QUALIFY row_number() OVER (PARTITION BY athlete_id, activity_id ORDER BY fetched_at DESC) = 1
