-- uses: _api_store, _csv_store
-- The activities store: saved API runs and CSV athletes' rows.
activities AS (SELECT * FROM api_store UNION ALL SELECT * FROM csv_store)
