SELECT athlete_id, id AS activity_id, fetched_at, name, kudos_count FROM api_activities
QUALIFY row_number() OVER (PARTITION BY athlete_id, id ORDER BY fetched_at ASC) = 1
