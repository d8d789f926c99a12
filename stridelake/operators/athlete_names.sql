-- uses: _activities
latest AS (
  SELECT athlete_id, display_name FROM name_overrides
  QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY set_at DESC, display_name DESC NULLS LAST) = 1
)
SELECT a.athlete_id, coalesce(nullif(l.display_name, ''), regexp_replace(a.athlete_id, '^csv_', '')) AS athlete_name
FROM (SELECT DISTINCT athlete_id FROM activities) a LEFT JOIN latest l USING (athlete_id)
