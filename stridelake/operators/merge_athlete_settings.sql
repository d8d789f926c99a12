SELECT athlete_id, setting_id, max_hr,
  coalesce(source, CASE WHEN starts_with(athlete_id, 'csv_') THEN 'csv' ELSE 'oauth' END) AS source, updated_at
FROM athlete_settings
QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY updated_at DESC, setting_id DESC) = 1
