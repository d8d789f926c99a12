-- uses: _api_store
SELECT athlete_id, activity_id, activity_name, kudos_count, fetched_at FROM api_mapped
WHERE NOT rejected
QUALIFY row_number() OVER (PARTITION BY athlete_id, activity_id ORDER BY fetched_at DESC) = 1
