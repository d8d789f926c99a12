-- uses: _records
SELECT * FROM recorded
