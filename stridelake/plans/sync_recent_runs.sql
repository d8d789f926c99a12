-- uses: _api_store
efforts AS (
  SELECT athlete_id, id, e.name || '#' || CAST(id AS VARCHAR) || '#' || CAST(CAST(trunc(e.distance) AS BIGINT) AS VARCHAR) AS effort_key
  FROM (SELECT athlete_id, id, unnest(best_efforts) AS e FROM activity_details)
  WHERE e.name IS NOT NULL AND e.name <> '' AND e.elapsed_time IS NOT NULL AND e.distance IS NOT NULL
),
saved_efforts AS (
  SELECT s.athlete_id, count(DISTINCT f.effort_key) AS n
  FROM api_store s JOIN efforts f ON f.athlete_id = s.athlete_id AND f.id = s.activity_id
  GROUP BY s.athlete_id
),
counts AS (
  SELECT athlete_id, count(DISTINCT activity_id) AS activities_fetched,
    count(DISTINCT activity_id) FILTER (WHERE raw_type = 'Run' AND raw_start > TIMESTAMP '2024-12-26 00:00:00' - INTERVAL 365 DAY) AS runs_found,
    count(DISTINCT activity_id) FILTER (WHERE raw_type = 'Run' AND raw_start > TIMESTAMP '2024-12-26 00:00:00' - INTERVAL 365 DAY AND NOT rejected) AS runs_saved
  FROM api_mapped GROUP BY athlete_id
)
SELECT c.athlete_id, c.activities_fetched, c.runs_found, c.runs_saved, coalesce(e.n, 0) AS efforts_saved
FROM counts c LEFT JOIN saved_efforts e USING (athlete_id)
