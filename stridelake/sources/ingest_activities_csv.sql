-- uses: _csv_store
SELECT * FROM csv_store
