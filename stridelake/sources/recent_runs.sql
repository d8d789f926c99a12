-- uses: _api_store
SELECT athlete_id, id, type, start_ts AS start_date, fetched_at FROM api_flagged
WHERE type = 'Run' AND start_ts > TIMESTAMP '2024-12-26 00:00:00' - INTERVAL 365 DAY
